"""Joining documents whose sets of word n-grams are similar, by MinHash and Bayesian pruning.

Exact copies count once.  Texts that share a band of MinHash values become
candidates; candidates are compared value by value and dropped as soon as a
similarity above the threshold is improbable.  What is left is verified on the
n-grams themselves.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Memo, documents_text, starts_of, stored
from starloom.llm.components import connected_components

WORDS, THRESHOLD = 5, 0.8
# 32 bands of 5 values miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
# Values compared between two decisions, and the probability below which a pair is dropped.
STEP, TOLERANCE = 32, 1e-6
# Most texts in one side of a comparison; larger clusters are dealt to several tasks.
BLOCK = 400


def shingles(text: str, size: int = WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of the word n-grams of a text, in lower case; a shorter text is one n-gram."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


_word_hash = Memo(xxhash.xxh3_64_intdigest).__getitem__


@lru_cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
    return factors, rng.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets of hashes, one row each.  No set may be empty."""
    factors, shifts = _permutations()
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.empty((len(sets), len(factors)), np.uint32)
    at = 0
    while at < len(sets):
        # About 64k hashes at a time stay in the processor's cache.
        upto = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), 65536)) + at)
        values = np.concatenate(sets[at:upto])
        values = (values ^ (values >> np.uint64(29))).astype(np.uint32)
        starts = starts_of(sizes[at:upto])
        for k in range(len(factors)):
            mixed = values * factors[k] + shifts[k]
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            out[at:upto, k] = np.minimum.reduceat(mixed, starts)
        at = upto
    return out


@lru_cache
def matches_needed(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values of ``compared`` that leave the threshold a chance of at least ``tolerance``.

    Before any comparison all similarities are equally likely, so after it the
    similarity follows a beta distribution.
    """
    for equal in range(compared + 1):
        n = compared + 1
        above = sum(comb(n, j) * threshold**j * (1 - threshold)**(n - j) for j in range(equal + 1))
        if above >= tolerance:
            return equal
    return compared


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float) -> list[tuple[int, int]]:
    """Index pairs of sets whose Jaccard similarity reaches the threshold; within one list if ``right`` is None."""
    a = signatures(left)
    b = a if right is None else signatures(right)
    others = left if right is None else right
    pairs_of = np.triu_indices(len(left), 1) if right is None else np.indices((len(left), len(others))).reshape(2, -1)
    alive = np.stack(pairs_of, axis=1)
    equal = np.zeros(len(alive), np.int64)
    for at in range(0, a.shape[1], STEP):
        equal += (a[alive[:, 0], at:at + STEP] == b[alive[:, 1], at:at + STEP]).sum(axis=1)
        keep = equal >= matches_needed(at + STEP, threshold, TOLERANCE)
        alive, equal = alive[keep], equal[keep]
    sets_a = {i: set(left[i].tolist()) for i in np.unique(alive[:, 0]).tolist()}
    sets_b = {j: set(others[j].tolist()) for j in np.unique(alive[:, 1]).tolist()}
    pairs = []
    for i, j in alive.tolist():
        x, y = sets_a[i], sets_b[j]
        if min(len(x), len(y)) >= threshold * max(len(x), len(y)):
            common = len(x & y)
            if common >= threshold * (len(x) + len(y) - common):
                pairs.append((i, j))
    return pairs


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text, a key that equal sets of n-grams share, and the band keys.

    Texts without words have neither key nor band keys.
    """
    def sign(batches):
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch["text"]]
            found = [k for k, grams in enumerate(sets) if len(grams)]
            keys, bands = [None] * len(sets), [None] * len(sets)
            values = signatures([sets[k] for k in found])
            own = np.empty((len(found), BANDS), np.int64)
            for k in range(BANDS):
                band = np.ascontiguousarray(values[:, k * ROWS:(k + 1) * ROWS])
                own[:, k] = [xxhash.xxh3_64_intdigest(row.tobytes(), seed=k) - 2**63 for row in band]
            for k, row in zip(found, own):
                keys[k], bands[k] = xxhash.xxh3_128_digest(sets[k].tobytes()), row
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "digest": batch["digest"], "key": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})

    return _digested(docs).mapInArrow(sign, "doc_id bigint, digest bigint, key binary, bands array<bigint>")


def _digested(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``text``; the digest tells texts apart that share an id."""
    return documents_text(docs).where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("digest"), "text")


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each cluster: ``a``, ``b`` (a root it is linked to) and ``n_links`` found for ``a``.

    ``members`` has ``cluster``, ``id``, ``copies``, ``size`` (of the cluster) and
    ``text``.  A large cluster is cut into parts, and every two parts meet in
    one group; small clusters share groups.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (members.withColumn("parts", parts).withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cluster", "id", "copies", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), "text"))

    def compare(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        sets = [shingles(row["text"]) for row in rows]
        first = [k for k, row in enumerate(rows) if row["part"] == row["low"]]
        second = [k for k, row in enumerate(rows) if row["part"] != row["low"]]
        if rows[0]["low"] == rows[0]["high"]:
            pairs = [(first[i], first[j]) for i, j in similar_pairs([sets[k] for k in first], None, threshold)]
        elif first and second:
            pairs = [(first[i], second[j]) for i, j in
                     similar_pairs([sets[k] for k in first], [sets[k] for k in second], threshold)]
        else:
            pairs = []
        links, root = [0] * len(rows), list(range(len(rows)))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        for i, j in pairs:
            links[i] += rows[j]["copies"]
            links[j] += rows[i]["copies"]
            i, j = sorted((top(i), top(j)), key=lambda k: rows[k]["id"])
            root[j] = i
        found = [k for k in range(len(rows)) if links[k]]
        return pa.table({"a": pa.array([rows[k]["id"] for k in found], pa.int64()),
                         "b": pa.array([rows[top(k)]["id"] for k in found], pa.int64()),
                         "n_links": pa.array([links[k] for k in found], pa.int64())})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a bigint, b bigint, n_links bigint")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id``, ``n_links``.

    Documents are linked when the Jaccard similarity of their sets of 5-word
    n-grams reaches the threshold, and share a class when links connect them;
    ``class_id`` is the least ``doc_id`` there.  ``n_links`` counts the other
    documents that one is linked to, copies included.  Documents without words
    are linked to none.  Rows without ``doc_id`` are left out; rows that repeat
    an id count as copies if their texts agree, and as documents of their own if not.
    """
    signed = stored(_signed(docs), "signed")
    # Texts are known by a number, as several may share a doc_id.  Numbers follow the ids, so the least of a class is its
    # first document, and copies, which mostly come later, meet at their original.
    texts = stored(signed.where("key IS NOT NULL").groupBy("key")
                   .agg(F.min("doc_id").alias("doc_id"), F.min_by("digest", "doc_id").alias("digest"),
                        F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
                   .orderBy("doc_id").withColumn("id", F.monotonically_increasing_id()), "texts")
    bands = texts.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    # A text is joined to the first of its bands' first texts, and those to each other; that connects all who share a band.
    firsts = bands.join(shared, "band").groupBy("id").agg(F.min("b").alias("a"), F.collect_set("b").alias("others"))
    candidates = (firsts.select("a", F.explode(F.array_append("others", F.col("id"))).alias("b"))
                  .where("a != b").distinct())
    clusters = connected_components(candidates)
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    members = (clusters.join(sizes, "root").join(texts.select("id", "doc_id", "digest", "copies"), "id")
               .join(_digested(docs), ["doc_id", "digest"]).dropDuplicates(["id"])
               .select(F.col("root").alias("cluster"), "id", "copies", "size", "text"))
    links = stored(_links(members, threshold), "similar")
    classes = (connected_components(links.select("a", "b"))
               .join(texts.select(F.col("id").alias("root"), F.col("doc_id").alias("class_id")), "root").select("id", "class_id"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("links"))
    of_text = (texts.select("key", "id", "doc_id", "copies").join(classes, "id", "left").join(counts, "id", "left")
               .select("key", F.coalesce("class_id", "doc_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("doc_id", "key").join(of_text, "key").select("doc_id", "class_id", "n_links")
    lone = signed.where("key IS NULL")
    return found.union(lone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint")))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    The document with the least ``doc_id`` stays, or any if none has an id.  Rows are
    compared by numbers of their own, as ids may be missing or repeated.  Of
    rows with the same id and text one stays, even if the text has no words.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    classes = join_similar(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    first = (rows.select("row", "doc.doc_id", F.xxhash64("doc.text").alias("digest"))
             .join(classes.select(F.col("doc_id").alias("row"), "class_id"), "row")
             .groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row")).alias("first"))
             .select("first.*"))
    kept = first.groupBy("doc_id", "digest", F.when(F.col("unnamed"), F.col("row"))).agg(F.min("row").alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
