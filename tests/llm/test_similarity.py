"""Fingerprints, nearest neighbours and near duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from starloom.llm import fingerprints, near_duplicates, neighbours
from starloom.llm.common import stored


def _words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_similar_documents_equal_all_pairs_compared(spark):
    rng = random.Random(1)
    texts = {}
    for group in range(12):
        base = _words(rng, rng.randrange(6, 120))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    texts |= {len(texts) + k: t for k, t in enumerate(["", None, "   ", "one two", "One  two", "one two three"])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' AS key", "7 AS id")
    sets = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links, root = dict.fromkeys(texts, 0), {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.join_similar(docs).collect()}
    assert got == {k: (root[k], links[k]) for k in texts}
    assert near_duplicates.join_similar(docs.where("doc_id < 0")).count() == 0


def test_texts_that_share_an_id_are_compared_each(spark):
    rng = random.Random(9)
    one, two = _words(rng, 60), _words(rng, 60)
    near = lambda words: " ".join(words[:-1] + ["changed"])
    rows = [(5, " ".join(one)), (5, " ".join(two)), (5, ""), (6, near(one)), (7, near(two)), (8, near(two)), (9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in near_duplicates.join_similar(docs).collect())
    assert got == [(5, 5, 0), (5, 5, 1), (5, 5, 2), (6, 5, 1), (7, 5, 2), (8, 5, 2), (9, 9, 0)]


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(10)
    one, two, three = (" ".join(_words(rng, 60)) for _ in range(3))
    rows = [(4, one + " end"), (3, one), (3, one), (None, one), (3, two), (None, three), (None, three), (8, ""), (8, ""), (9, ""),
            (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("'x' AS row", "*")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(
        [("3", one), ("3", two), ("None", three), ("8", ""), ("9", ""), ("None", "")])


def test_large_clusters_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base = _words(random.Random(5), 200)
    rows = [(k, " ".join(base[:100] + [f"own{k}"] + base[100:])) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r["class_id"], r["n_links"]) for r in near_duplicates.join_similar(docs).collect()} == {(0, 29)}


def test_buckets_that_queries_look_into_are_not_sent_to_every_task(spark):
    rng = np.random.default_rng(3)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(40, 4)))],
                                    "vec_id bigint, embedding array<double>")
    points = stored(neighbours.in_parts(vectors.withColumnRenamed("embedding", "vector"), 2, 5), "points")
    asked = stored(vectors.selectExpr("vec_id AS query", "embedding AS vector"), "asked")
    found = neighbours.candidates(points, asked, neighbours.Hashing(4, 6, 1.0, 50), 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.select("query").distinct().count() == 40


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    data = centres[rng.integers(0, 8, 1500)] + 0.3 * rng.normal(size=(1500, 16))
    data[700] = data[701] = data[0]
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] + [1.0] * 15), (2030, [None] + [1.0] * 15), (2040, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS key", "2 AS score")
    found = {}
    for r in sorted(neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 1500, 10):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        nearest = np.lexsort((np.arange(1500), distance))[:5]
        assert [rank for rank, _, _ in found[query]] == [1, 2, 3, 4, 5]
        assert all(abs(score - distance[k]) < 1e-12 for _, k, score in found[query])
        hits += len(set(nearest) & {k for _, k, _ in found[query]})
    assert set(found) == set(range(0, 1500, 10)) and hits >= 0.9 * 5 * 150
    assert [k for _, k, _ in found[0]][:2] == [700, 701]
    few = vectors.where("vec_id < 3 OR vec_id > 1999")
    assert neighbours.nearest(few, few, 5).count() == 6
    assert neighbours.nearest(vectors.where("vec_id < 0"), vectors, 5).count() == 0


def test_queries_measure_a_small_share_of_clustered_vectors(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(100, 32))[rng.integers(0, 100, 6000)] + 0.1 * rng.normal(size=(6000, 32))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    points = neighbours.in_parts(neighbours._usable(table, 32), 3, 10).persist()
    asked = table.where("vec_id % 50 = 0").toDF("query", "vector")
    found = neighbours.candidates(points, asked, neighbours.fit(points, asked, 6000, 3, 32, 10), 32)
    measured = found.selectExpr("sum(size(array_distinct(places)))").first()[0]
    points.unpersist()
    assert measured < 0.1 * 6000 * 120
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()}
    hits = 0
    for query in range(0, 6000, 50):
        distance = ((data - data[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += sum((query, int(k)) in got for k in np.argsort(distance)[:10])
    assert len(got) == 1200 and hits >= 0.9 * 1200


def test_copies_are_neighbours_in_the_order_of_their_ids(spark):
    rows = [(k, [1.0, 2.0]) for k in range(50)] + [(k, [5.0, float(k)]) for k in range(50, 60)] + [(None, [1.0, 2.0]), (3, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(neighbours.nearest(table, table.where("vec_id IN (1, 3, 40)"), 4).collect())
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(q, k) for q, near in (
        (1, (0, 2, 3, 4)), (3, (0, 1, 2, 4)), (40, (0, 1, 2, 3))) for k in near]
    assert all(r["score"] == 0 for r in got)


def test_probes_begin_with_the_own_bucket_and_never_repeat():
    hashing = neighbours.Hashing(5, 3, 1.0, 100)
    vectors = np.random.default_rng(3).normal(size=(20, 5))
    probes = hashing.probes(vectors, 1)
    assert (probes[:, 0] == hashing.buckets(vectors, 1)).all()
    assert probes.shape == (20, 27) and all(len(set(row)) == 27 for row in probes.tolist())


def test_fingerprints_follow_edits_and_pass_the_next_document_on(spark):
    rng = random.Random(8)
    texts = {k: " ".join(_words(rng, 150)) for k in range(40)} | {40: "", 41: None, 42: "short"}
    texts[7] = texts[9]
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "1 AS range").repartition(5)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edited(docs).collect()}
    plain = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    for k, text in texts.items():
        text, after = text or "", texts[following[k]] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        print_edited = fingerprints.Fingerprinter().fingerprint(edited)
        assert rows[k]["fingerprint"] == plain[k] and rows[k]["edited_fingerprint"] == print_edited.hex()
        assert rows[k]["near_next"] == fingerprints.likeness(bytes.fromhex(plain[k]), bytes.fromhex(plain[following[k]]))
    assert plain[7] == plain[9]
    assert all(rows[k]["near_edited"] > rows[k]["near_next"] for k in range(1, 40))
    assert fingerprints.compare_with_edited(docs.where("doc_id < 0")).count() == 0


def test_fingerprints_within_a_radius_are_all_found(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(128) for _ in range(60)]
    for value in values[:30]:
        for bit in rng.sample(range(128), rng.randrange(1, 6)):
            value ^= 1 << bit
        values.append(value)
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    got = {(r["query"], r["fingerprint"], r["distance"]) for r in fingerprints.within_radius(table, table, 3).collect()}
    want = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 3}
    assert got == want
