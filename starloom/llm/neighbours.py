"""Approximate nearest neighbours by multiprobe hashing with Gaussian projections.

Each table cuts several random projections of the vectors into equal widths;
the cuts' numbers together name a bucket.  A query looks into its own bucket
and then into those that its neighbours most probably fell into, judged by how
near the query lies to the cuts.  Distances of all vectors found are exact.

Buckets hold places of vectors, not vectors.  The vectors lie in small parts,
and a query travels once to each part that holds some of its finds.  How many
projections, cuts and buckets are worth their cost is tried out on a few queries
whose true neighbours a full search finds first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import stored

TABLES = 10
# Settings to choose from: projections of a table, widths of a cut as multiples of
# the distance to a query's neighbours, and the most buckets to look into per table.
PROJECTIONS, WIDTHS, PROBES = (6, 8, 12, 16, 20), (1.0, 1.5, 2.0, 3.0), 400
# Queries and vectors that settings are tried on, and the share of neighbours to find there.
TRIAL_QUERIES, TRIAL_VECTORS, RECALL = 64, 2000, 0.95
# Work of looking into one bucket, in distances measured.
PROBE_COST = 10
# Vectors of a part, on average: the most, and the least that is worth a task of its own.
PART, LEAST_PART = 10_000, 1000


def probe_moves(size: int, count: int) -> np.ndarray:
    """Which steps to neighbouring cells each probe takes, the most promising probe first: steps x probes.

    A query's ``size`` projections allow two steps each, ordered by the distance to
    the cut that they cross.  The k-th of them has the same expected cost for all
    queries, so sets of steps are put in order once.  Step k and the k-th from the
    end lead along the same projection in both directions and exclude each other.
    """
    k = np.arange(1, size + 1)
    near = k * (k + 1) / (4 * (size + 1) * (size + 2))
    cost = np.concatenate((near, (1 - k / (size + 1) + near)[::-1]))
    probes, heap = [()], [(cost[0], (0,))]
    while heap and len(probes) < count:
        total, steps = heapq.heappop(heap)
        last = steps[-1]
        if last + 1 < len(cost):
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], steps[:-1] + (last + 1,)))
            heapq.heappush(heap, (total + cost[last + 1], steps + (last + 1,)))
        if not any(2 * size - 1 - step in steps for step in steps):
            probes.append(steps)
    moves = np.zeros((2 * size, len(probes)), np.int64)
    for number, steps in enumerate(probes):
        moves[list(steps), number] = 1
    return moves


class Hashing:
    """The random projections of every table, scaled so that cuts have width 1."""

    def __init__(self, size: int, projections: int, width: float, probes: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.axes = rng.normal(size=(TABLES, size, projections)) / width
        self.shifts = rng.random((TABLES, projections))
        self.mix = rng.integers(1, 2**62, (TABLES, projections), np.int64)
        self.salt = rng.integers(1, 2**62, TABLES, np.int64)
        self.moves = probe_moves(projections, probes)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector, as one integer."""
        cells = np.floor(vectors @ self.axes[table] + self.shifts[table]).astype(np.int64)
        return cells @ self.mix[table] + self.salt[table]

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each vector looks into, the most promising first."""
        above = (vectors @ self.axes[table] + self.shifts[table]) % 1
        order = np.argsort(np.concatenate((above, 1 - above), axis=1), axis=1, kind="stable")
        steps = np.concatenate((-self.mix[table], self.mix[table]))[order]
        return self.buckets(vectors, table)[:, None] + steps @ self.moves


class Trial(NamedTuple):
    """Queries, the number of a query and the vector for each of their true neighbours, and vectors at random."""

    queries: np.ndarray
    of: np.ndarray
    neighbours: np.ndarray
    others: np.ndarray


def choose_hashing(trial: Trial, rows: int) -> Hashing:
    """The settings that find enough of the true neighbours with the least work in a table of ``rows`` vectors."""
    size = trial.queries.shape[1]
    distance = np.sqrt(((trial.neighbours - trial.queries[trial.of]) ** 2).sum(axis=1))
    usual = float(np.quantile(distance, 0.75)) if len(distance) else 1.0
    best = None
    for projections in PROJECTIONS:
        for width in WIDTHS:
            hashing = Hashing(size, projections, width * (usual or 1.0), PROBES)
            found, share = False, 0
            for table in range(TABLES):
                probes = hashing.probes(trial.queries, table)
                hit = hashing.buckets(trial.neighbours, table)[:, None] == probes[trial.of]
                found = found | np.logical_or.accumulate(hit, axis=1)
                held = np.sort(hashing.buckets(trial.others, table))
                inside = np.searchsorted(held, probes, side="right") - np.searchsorted(held, probes)
                share = share + np.cumsum(inside.mean(axis=0)) / max(len(held), 1)
            recall = found.mean(axis=0) if len(distance) else np.ones(probes.shape[1])
            count = int(np.argmax(recall >= min(RECALL, recall.max()))) + 1
            work = rows * share[count - 1] + PROBE_COST * TABLES * count
            rank = (-min(RECALL, recall[count - 1]), work)
            if best is None or rank < best[0]:
                best = rank, (projections, width * (usual or 1.0), count)
    return Hashing(size, *best[1])


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors with an id and of the right size, without nulls, non-finite numbers or only zeros."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", vector.alias("vector")).where("vec_id IS NOT NULL")
            .where((F.size("vector") == size) & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def in_parts(usable: DataFrame, parts: int, k: int) -> DataFrame:
    """Distinct vectors dealt to parts: ``part``, ``place`` in it, ``ids`` and ``vector``.

    Of equal vectors only the k + 1 smallest ids are kept: with one of them
    being the query itself, no others can be among its k nearest.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    place = F.row_number().over(Window.partitionBy("part").orderBy("ids", "vector")) - 1
    return distinct.withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int")).withColumn("place", place)


def candidates(points: DataFrame, asked: DataFrame, hashing: Hashing, size: int) -> DataFrame:
    """What the queries find in the buckets they look into: ``query``, ``part`` and ``places``, repeats included.

    A query looks into thousands of buckets, but Spark judges their table by the size of the
    queries.  It is therefore told to merge both sides instead of sending one to every task.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], size)
            for table in range(TABLES):
                yield pa.RecordBatch.from_pydict({"key": hashing.buckets(own, table), "part": batch["part"], "place": batch["place"]})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                for table in range(TABLES):
                    keys = hashing.probes(_matrix(some["vector"], size), table)
                    yield pa.RecordBatch.from_pydict({"key": keys.ravel(), "query": np.repeat(np.asarray(some["query"]), keys.shape[1])})

    buckets = (points.select("part", "place", "vector").mapInArrow(index, "key bigint, part int, place int")
               .groupBy("key", "part").agg(F.collect_list("place").alias("places")))
    found = asked.mapInArrow(probe, "key bigint, query bigint").hint("merge").join(buckets, "key")
    return found.repartition("query").groupBy("query", "part").agg(F.flatten(F.collect_list("places")).alias("places"))


def measure(points: DataFrame, visits: DataFrame, size: int, k: int) -> DataFrame:
    """The nearest vectors of each query among the places it visits: ``query_id``, ``vec_id``, ``score``.

    ``visits`` has ``query``, ``vector``, ``part`` and ``places``; null places stand for the whole part.
    Each part yields at least k others of a query, if it visits so many there.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, vectors, ids = None, np.zeros((0, size)), []
        for batch in batches:
            own, queries, places = _matrix(batch["vector"], size), batch["query"].to_pylist(), batch["places"]
            out = {"query_id": [], "ids": [], "score": []}
            starts = np.asarray(batch["part"])
            middle = np.flatnonzero(np.append(True, starts[1:] != starts[:-1])) if len(starts) else []
            for start, end in zip(middle, [*middle[1:], len(starts)]):
                if starts[start] != part:
                    part, vectors, ids = starts[start], np.zeros((0, size)), []
                held = next((at for at in range(start, end) if queries[at] is not None), end)
                vectors = np.concatenate((vectors, own[start:held]))
                ids += batch["ids"].slice(start, held - start).to_pylist()
                for at in range(held, end):
                    visited = np.unique(places[at].values.to_numpy()) if places[at].is_valid else np.arange(len(ids))
                    score = np.sqrt(((vectors[visited] - own[at]) ** 2).sum(axis=1))
                    limit = np.partition(score, k)[k] if len(score) > k else np.inf
                    for near in np.flatnonzero(score <= limit):
                        out["query_id"].append(queries[at])
                        out["ids"].append(ids[visited[near]])
                        out["score"].append(score[near])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    held = points.select("part", F.lit(None).cast("bigint").alias("query"), "place", "ids", "vector",
                         F.lit(None).cast("array<int>").alias("places"))
    asked = visits.select("part", "query", F.lit(None).cast("int"), F.lit(None).cast("array<bigint>"), "vector", "places")
    # Nulls come first, so a part's vectors lie before its queries.
    return (held.union(asked).repartition("part").sortWithinPartitions("part", "query", "place")
            .select("part", "query", "ids", "vector", "places")
            .mapInArrow(search, "query_id bigint, ids array<bigint>, score double")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _everywhere(asked: DataFrame, parts: int) -> DataFrame:
    """Visits of whole parts, all of them."""
    return asked.select("query", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                        F.lit(None).cast("array<int>").alias("places"))


def fit(points: DataFrame, asked: DataFrame, rows: int, parts: int, size: int, k: int) -> Hashing:
    """Choose the settings for a table by a bounded number of its queries and vectors."""
    some = asked.orderBy(F.xxhash64("query"), "query").limit(TRIAL_QUERIES).collect()
    queries = asked.sparkSession.createDataFrame(some, asked.schema)
    true = _best(measure(points, _everywhere(queries, parts), size, k), k)
    of_id = points.select(F.explode("ids").alias("vec_id"), "vector")
    near = true.join(of_id, "vec_id").select("query_id", "vector").collect()
    others = points.orderBy(F.xxhash64("vector")).limit(TRIAL_VECTORS).select("vector").collect()
    number = {row["query"]: at for at, row in enumerate(some)}

    def matrix(found: list) -> np.ndarray:
        return np.array([row["vector"] for row in found], np.float64).reshape(-1, size)

    return choose_hashing(Trial(matrix(some), np.array([number[row["query_id"]] for row in near], np.int64), matrix(near),
                                matrix(others)), rows)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``, and a vector
    is no neighbour of its own id.  Vectors that are null or zero, have no id, hold
    null or non-finite numbers, or differ in size from the most frequent one take no
    part.  Of different queries that share an id the least vector counts; of different
    vectors that share one, the nearest.  Queries whose buckets hold fewer than k
    others search all vectors.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, rows = sizes["size"], sizes["count"]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-rows // PART), min(cores, -(-rows // LEAST_PART)))
    points = stored(in_parts(_usable(vectors, size), parts, k), "vectors")
    asked = stored(_usable(queries, size).groupBy(F.col("vec_id").alias("query")).agg(F.min("vector").alias("vector")), "queries")
    hashing = fit(points, asked, rows, parts, size, k)
    visits = candidates(points, asked, hashing, size).join(asked, "query")
    found = stored(_best(measure(points, visits, size, k), k), "found")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("query"))
    short = asked.join(enough, "query", "left_anti")
    if not short.isEmpty():
        searched = _best(measure(points, _everywhere(short, parts), size, k), k)
        found = found.join(enough.withColumnRenamed("query", "query_id"), "query_id", "left_semi").unionByName(searched)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
