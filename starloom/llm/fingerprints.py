"""SimHash fingerprints of documents, and finding fingerprints that differ in few bits.

Each pair of neighbouring words votes for or against every bit of the
fingerprint by its own hash, with more weight the longer, and so the rarer,
its words are.  Texts that share most word pairs agree in most bits.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Memo, documents_text

BITS = 128
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class Fingerprinter:
    """Fingerprints texts, remembering the hashes of words."""

    def __init__(self):
        self._hashes = Memo(lambda word: xxhash.xxh3_64_intdigest(word) & ~255 | min(len(word), 255))

    def fingerprint(self, text: str) -> bytes:
        """The 128 bits of a text; all zero for one without words."""
        words = text.split()
        if not words:
            return bytes(BITS // 8)
        hashes = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        # The low byte of a word's hash holds its length.
        lengths = (hashes & np.uint64(255)).astype(np.float32)
        if len(words) > 1:
            hashes = hashes[:-1] * _MIX[0] ^ (hashes[1:] + _MIX[1])
            lengths = lengths[:-1] + lengths[1:]
        votes = np.zeros(BITS, np.float32)
        for at in range(0, len(hashes), 8192):
            terms = np.stack([_scramble(hashes[at:at + 8192] * mix) for mix in _MIX], axis=1)
            bits = np.unpackbits(terms.view(np.uint8), axis=1).astype(np.float32)
            weights = lengths[at:at + 8192]
            votes += 2 * (weights @ bits) - weights.sum()
        return np.packbits(votes > 0).tobytes()


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def likeness(left: bytes, right: bytes) -> float:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - (int.from_bytes(left) ^ int.from_bytes(right)).bit_count() / BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (32 hex digits) of every document; a null text counts as empty."""
    def compute(batches):
        fingerprinter = Fingerprinter()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array([fingerprinter.fingerprint(t.as_py()).hex() for t in batch["text"]], pa.string())})

    return documents_text(docs).mapInArrow(compute, "doc_id bigint, fingerprint string")


def _distance(left: Column, right: Column) -> Column:
    """Number of bits in which two fingerprints in hex digits differ."""
    def word(value: Column, k: int) -> Column:
        return F.conv(F.substring(value, 8 * k + 1, 8), 16, 10).cast("bigint")
    return sum((F.bit_count(word(left, k).bitwiseXOR(word(right, k))) for k in range(BITS // 32)), F.lit(0))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query's and a table's fingerprint that differ in at most ``radius`` bits.

    Both tables have a ``fingerprint`` column; returns the distinct values as
    ``query``, ``fingerprint`` and their ``distance``.  Fingerprints are cut
    into ``radius`` + 2 blocks, of which at least two must agree for such a
    pair, so one table for each choice of two blocks finds them all.
    """
    digits, blocks = BITS // 4, radius + 2
    edges = [digits * k // blocks for k in range(blocks + 1)]

    def permuted(table: DataFrame, name: str) -> DataFrame:
        value = F.col(name)
        keys = [F.concat(F.lit(f"{a}-{b}:"), *[F.substring(value, edges[k] + 1, edges[k + 1] - edges[k]) for k in (a, b)])
                for a, b in combinations(range(blocks), 2)]
        return table.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.explode(F.array(*keys)).alias("key"))

    distance = _distance(F.col("query"), F.col("fingerprint"))
    return (permuted(queries, "query").join(permuted(fingerprints, "fingerprint"), "key")
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("query", "fingerprint", "distance").distinct())


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each document against a partly replaced copy and against the next document.

    The next document is the one with the next smaller ``doc_id``, after the
    smallest the greatest.  In the edited text the last third of the code
    points gives way to as many (or all) from the start of the next document.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count
    as empty; documents without an id follow all others; documents that share
    an id follow by their texts.
    """
    texts = documents_text(docs).select("doc_id", F.coalesce("doc_id", F.lit(-2**63)).alias("place"), "text")
    count = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.approxQuantile("place", [k / count for k in range(1, count)], 0.2 / count)
    bounds = np.unique(np.array(cuts, np.float64).clip(max=2**62).astype(np.int64))

    def range_number(place: pd.Series) -> np.ndarray:
        return len(bounds) - np.searchsorted(bounds, place.to_numpy(), side="right")

    # Ranges of ids, the greatest ids first.  A range's first document also goes
    # to the range before, whose last document it follows.
    range_of = F.pandas_udf(lambda place: pd.Series(range_number(place)), "int")
    tops = {row["range"]: row["top"] for row in texts.select(range_of("place").alias("range"), "place")
            .groupBy("range").agg(F.max("place").alias("top")).collect()}
    order = sorted(tops)
    guest_of = {tops[number]: order[k - 1] for k, number in enumerate(order)}
    ranges_of = F.pandas_udf(lambda place: pd.Series(
        [[own, guest_of[p]] if p in guest_of else [own] for own, p in zip(range_number(place).tolist(), place)]), "array<int>")

    def compare(batches):
        fingerprinter, last = Fingerprinter(), None
        for batch in batches:
            rows = []
            for number, guest, doc_id, text in zip(*(batch[c].to_pylist() for c in ("range", "guest", "doc_id", "text"))):
                if last is None and guest:
                    continue
                own = fingerprinter.fingerprint(text)
                if last is not None:
                    name, before, print_before = last
                    size = len(before) // 3
                    edited = before[:len(before) - size] + text[:size]
                    print_edited = fingerprinter.fingerprint(edited)
                    rows.append({"doc_id": name, "n_chars": len(before),
                                 "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                                 "fingerprint": print_before.hex(), "edited_fingerprint": print_edited.hex(),
                                 "near_edited": likeness(print_before, print_edited),
                                 "near_next": likeness(print_before, own)})
                last = None if guest else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("doc_id", pa.int64()), ("n_chars", pa.int64())]
                + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                + [("near_edited", pa.float64()), ("near_next", pa.float64())]))

    return (texts.select("doc_id", "place", "text", F.posexplode(ranges_of("place")).alias("guest", "range"))
            .repartition(count, "range").sortWithinPartitions("range", "guest", F.desc("place"), "text")
            .select("range", (F.col("guest") > 0).alias("guest"), "doc_id", "text")
            .mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
