"""Drawing the documents that resemble a target collection, by importance of hashed word features.

A document's features are its words and pairs of neighbouring words, dealt to
buckets by their CRC-32.  Frequent words and pairs are looked up in a table that
every task receives; the checksums of all others are computed where they occur.
Both ways give the same buckets, so the counts are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import pieces, stored

BUCKETS = 10_000
# Most frequent words and pairs that tasks look up, and the longest word among them.
HEAD_WORDS, HEAD_PAIRS, HEAD_LENGTH = 1 << 14, 1 << 17, 32
# Occurrences per million that make a word or pair of one piece of the table a candidate for the head.
HEAD_RATE = 20
# Bytes of text that are cut into words at a time.
PIECE = 1 << 23

# Digits, letters and all bytes of characters beyond ASCII belong to words; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in _LOWER])


@dataclass(frozen=True)
class Head:
    """Frequent words with their checksums, and frequent pairs of them with their buckets.

    A pair is the first word's place times the number of words, plus the second's.
    """

    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    buckets: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts in order, and the number of the text that each comes from."""
    raw = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts[firsts] = inside[firsts]  # a word ends with its text
    starts = np.flatnonzero(starts)
    kept = _LOWER[data[inside]]
    bounds = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])
    return words.dictionary_encode(), np.searchsorted(offsets, starts, side="right") - 1


def _neighbours(text: np.ndarray) -> np.ndarray:
    """Places of the words that are followed by another word of the same text."""
    return np.flatnonzero(text[1:] == text[:-1])


def find_head(docs: DataFrame) -> Head:
    """The most frequent words and pairs of all documents.

    Each task reports what is frequent in its own pieces, so few rows are
    shuffled.  What a head lacks costs time, never accuracy.
    """
    def count(batches):
        for batch in batches:
            for piece in pieces(batch, PIECE):
                words, text = split_words(piece["text"])
                place = words.indices.to_numpy().astype(np.int64)
                if not len(place):
                    continue
                least = max(2, len(place) * HEAD_RATE // 1_000_000)
                first = _neighbours(text)
                often = np.bincount(place)
                common = np.flatnonzero((often >= least) & (pc.binary_length(words.dictionary).to_numpy() <= HEAD_LENGTH))
                among = np.zeros(len(often), bool)
                among[common] = True
                first = first[among[place[first]] & among[place[first + 1]]]
                pairs, times = np.unique(place[first] * len(often) + place[first + 1], return_counts=True)
                pairs, times = pairs[times >= least], times[times >= least]
                name = words.dictionary.cast(pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "word": pa.concat_arrays([name.take(pa.array(common)), name.take(pa.array(pairs // len(often)))]),
                    "next": pa.concat_arrays([pa.nulls(len(common), pa.binary()), name.take(pa.array(pairs % len(often)))]),
                    "times": pa.array(np.concatenate((often[common], times)), pa.int64())})

    counted = stored(docs.select("text").mapInArrow(count, "word binary, next binary, times bigint")
                     .groupBy("word", "next").agg(F.sum("times").alias("times")), "frequent")
    order = [F.desc("times"), "word", "next"]
    words = [bytes(r["word"]) for r in counted.where("next IS NULL").orderBy(*order).limit(HEAD_WORDS).collect()]
    place = {word: k for k, word in enumerate(words)}
    found = [(bytes(r["word"]), bytes(r["next"])) for r in
             counted.where("next IS NOT NULL").orderBy(*order).limit(HEAD_PAIRS).collect()]
    found = [(a, b) for a, b in found if a in place and b in place]
    return Head(pa.array(words, pa.large_binary()), np.array([crc32(word) for word in words], np.int64),
                pa.array([place[a] * len(words) + place[b] for a, b in found], pa.int64()),
                np.array([crc32(a + b" " + b) for a, b in found], np.int64) % BUCKETS)


def feature_buckets(texts: pa.Array, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, then of all pairs, with the text of each; and the number of words of each text."""
    words, text = split_words(texts)
    place = words.indices.to_numpy()
    in_head = pc.index_in(words.dictionary, value_set=head.words)
    known = pc.fill_null(in_head, -1).to_numpy()
    names = words.dictionary.to_pylist()
    state = np.zeros(len(names), np.int64)
    state[known >= 0] = head.states[known[known >= 0]]
    rare = np.flatnonzero(known < 0)
    state[rare] = [crc32(names[k]) for k in rare.tolist()]

    first = _neighbours(text)
    a, b = place[first], place[first + 1]
    codes = np.where((known[a] >= 0) & (known[b] >= 0), known[a].astype(np.int64) * len(head.words) + known[b], -1)
    at = pc.fill_null(pc.index_in(pa.array(codes), value_set=head.pairs), -1).to_numpy()
    pairs = np.zeros(len(first), np.int64)
    pairs[at >= 0] = head.buckets[at[at >= 0]]
    rare = np.flatnonzero(at < 0)
    spaced = [b" " + name for name in names]
    pairs[rare] = np.fromiter(map(crc32, map(spaced.__getitem__, b[rare].tolist()), state[a[rare]].tolist()),
                              np.int64, len(rare)) % BUCKETS
    return (np.concatenate((state[place] % BUCKETS, pairs)), np.concatenate((text, text[first])),
            np.bincount(text, minlength=len(texts)))


def count_buckets(docs: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch, PIECE):
                totals += np.bincount(feature_buckets(piece["text"], head)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS), pa.int32()), "features": totals})

    totals = np.zeros(BUCKETS, np.int64)
    summed = docs.select("text").mapInArrow(count, "bucket int, features bigint").groupBy("bucket").agg(F.sum("features"))
    for bucket, features in summed.collect():
        totals[bucket] = features
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much likelier its features are in the target."""
    many, few = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw a share of the documents, likelier the more they resemble the target texts.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    ``weight`` is the mean gain of a document's features, rounded down (0 without features).
    ``score`` adds random noise that depends on the seed and the id alone, which makes the
    highest scores a draw in proportion to the exponential of the weights.  Of the
    documents with ``least_words`` words, ``percent`` in a hundred are drawn: ``rank`` is
    1, 2, 3 … by falling score and rising id, and null for all others.  Returns
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row.  Null texts count as empty,
    a missing id as an empty one that comes first; rows that repeat an id share its noise.
    """
    head = find_head(docs)
    gain = gains(count_buckets(docs, head), count_buckets(target, head))

    def weigh(batches):
        for batch in batches:
            for piece in pieces(batch, PIECE):
                buckets, text, words = feature_buckets(piece["text"], head)
                features = np.bincount(text, minlength=len(piece))
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(text, gain[buckets], len(piece)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece["doc_id"], "n_words": pa.array(words, pa.int64()),
                    "n_features": pa.array(features, pa.int64()),
                    "weight": pa.array(total // np.maximum(features, 1), pa.int64())})

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scored")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100

    # Sorted files number their rows, and the rows of all files before complete a rank.
    ordered = stored(scored.orderBy(F.desc(eligible), F.desc("score"), "doc_id")
                     .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for row in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["n"]
    starts = docs.sparkSession.createDataFrame(offsets, "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(starts), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
