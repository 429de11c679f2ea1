"""Clustering vectors around centroids, with zone maps over blocks of neighbours on a Hilbert curve.

The vectors are sorted along the curve once and written in blocks with the least
and greatest value of every dimension.  The distances from that box to the
centroids rule out those that are nearest to no vector inside, so a block is
compared with few centroids.  All arithmetic is exact, on integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored
from starloom.llm.hilbert import hilbert_keys

# Integers per unit of a component, vectors of a block, and bits of each dimension that the curve follows.
SCALE, BLOCK, BITS = 64, 512, 4
# Squared distances of vectors with larger integers may not fit into 64 bits.
LARGEST = 1 << 27


def _whole_numbers(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector``: the integer parts of the scaled components of usable vectors."""
    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE)

    vector = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") == size) & F.forall("vector", fits))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")).alias("vector")))


def _blocks(points: DataFrame, size: int) -> DataFrame:
    """The vectors in curve order, in blocks of ``ids``, ``values`` and the box ``low`` to ``high``, each packed as bytes."""
    bounds = points.select(F.array_min("vector").alias("low"), F.array_max("vector").alias("high")).agg(F.min("low"), F.max("high"))
    low, high = bounds.first()
    shift = max(int(high - low).bit_length() - BITS, 0) if low is not None else 0

    def place(batches):
        for batch in batches:
            grid = (np.asarray(batch["vector"].flatten(), np.int64).reshape(-1, size) - low) >> shift
            yield batch.append_column("place", pa.array(hilbert_keys(grid, BITS), pa.binary()))

    def block(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                values = np.asarray(part["vector"].flatten(), "<i4").reshape(-1, size)
                yield pa.RecordBatch.from_pylist([{
                    "ids": np.asarray(part["vec_id"], "<i8").tobytes(), "values": values.tobytes(),
                    "low": values.min(axis=0).tobytes(), "high": values.max(axis=0).tobytes()}])

    placed = stored(points.mapInArrow(place, "vec_id bigint, vector array<int>, place binary"), "placed")
    # Equal vectors share a place; their ids keep a large group of them from filling one task.
    return stored(placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
                  .select("vec_id", "vector").mapInArrow(block, "ids binary, values binary, low binary, high binary"), "blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a point between ``low`` and ``high``.

    Some centroid is never farther than the least greatest distance; those whose
    least distance exceeds it are out.
    """
    below, above = low - centroids, centroids - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
    greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= greatest.min())


def nearest_centroid(values: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance for every vector of a block; ties go to the smaller number."""
    near = candidates(low, high, centroids)
    distance = np.stack([((values - centroids[k]) ** 2).sum(axis=1) for k in near], axis=1)
    best = distance.argmin(axis=1)
    return near[best], distance[np.arange(len(values)), best]


def _assigned(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = centroids.shape[1]
    values, low, high = (np.frombuffer(row[name], "<i4").astype(np.int64) for name in ("values", "low", "high"))
    values = values.reshape(-1, size)
    return values, *nearest_centroid(values, low, high, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the integer parts of the means of their vectors.

    Every task adds up its own vectors, so one row per task, centroid and
    dimension is shuffled; the driver receives the centroids alone.
    """
    count, size = centroids.shape

    def add(batches):
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                values, cluster, _ = _assigned(row, centroids)
                np.add.at(sums, cluster, values)
                members += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.repeat(used, size), pa.int32()),
                                          "axis": pa.array(np.tile(np.arange(size), len(used)), pa.int32()),
                                          "total": pa.array(sums[used].reshape(-1), pa.int64()),
                                          "members": pa.array(np.repeat(members[used], size), pa.int64())})

    totals = (blocks.mapInArrow(add, "cluster int, axis int, total bigint, members bigint").groupBy("cluster", "axis")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"], row["axis"]] = int(row["total"]) // row["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """Assign vectors to the nearest of some centroids that move to the mean of their vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Components
    count as the integer part of 64 times their value.  The first centroids are
    the vectors whose ids, behind the seed, have the smallest SHA-256.  Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all) and ``centroid`` (array of int).  Vectors take no part if they
    are null, have another size, or hold null, non-finite or very large numbers (2**21
    or more), nor do rows without ``vec_id``.  Repeated ids are clustered each.  With fewer vectors
    than clusters, each vector starts one.
    """
    points = _whole_numbers(vectors, size)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(hashed.alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    blocks = _blocks(points, size)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, cluster, distance = _assigned(row, centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": np.frombuffer(row["ids"], "<i8"),
                                                  "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = stored(blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "assigned")
    inertia = {row["cluster"]: int(row["inertia"]) for row in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    whole = sum(inertia.values())
    of_cluster = vectors.sparkSession.createDataFrame(
        [(k, total, whole, centroids[k].tolist()) for k, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<int>")
    return (assigned.join(F.broadcast(of_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
