"""Sampling towards a target against a plain version of its formulas."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

from starloom.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _plain(docs, target):
    def totals(texts):
        counts = [0] * 10000
        for text in texts:
            for feature in _features(text)[1]:
                counts[crc32(feature.encode()) % 10000] += 1
        return counts
    source, wanted = totals(t for _, t in docs), totals(target)
    many, few = sum(source) + 10000, sum(wanted) + 10000
    gain = [math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few))) for s, t in zip(source, wanted)]
    out = {}
    for k, text in docs:
        words, features = _features(text)
        weight = sum(gain[crc32(f.encode()) % 10000] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words]
    order = sorted((k for k in out if out[k][3] >= 20), key=lambda k: (-out[k][2], k))
    ranks = {k: r for r, k in enumerate(order[:len(order) // 4], 1)}
    return {k: (*row[:3], ranks.get(k)) for k, row in out.items()}


def test_sampling_follows_the_plain_formulas(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "PIECE", 3000)
    monkeypatch.setattr(target_sampling, "HEAD_PAIRS", 50)
    rng = random.Random(2)
    words = ["Alpha", "beta", "GAMMA9", "straße", "ÉTÉ", "数据", "x", "omega-3", " ", "é", "🙂"] + [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) + rng.choice(["", ".", "\t!"]) for _ in range(400)]
    docs = list(enumerate(texts)) + list(enumerate(["", None, "...", "数" * 30000, "one", "a" * 40 + " b"], 1000))
    target = [" ".join(rng.choices(words[:15], k=30)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "'x' AS word").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in target_sampling.resample_towards(table, wanted).collect()}
    assert got == _plain(docs, target)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    none = spark.createDataFrame([], schema)
    assert target_sampling.resample_towards(none, none).count() == 0
    text = " ".join(f"w{k}" for k in range(30))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "")], schema)
    got = [tuple(r) for r in target_sampling.resample_towards(rows, none, percent=100).collect()]
    assert sorted(r[4] for r in got if r[1]) == [1, 2, 3] and [r[1:3] for r in got if r[0] == 2] == [(0, 0)]
