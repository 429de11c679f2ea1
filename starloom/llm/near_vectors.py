"""Linking near-identical vectors by spherical caps around structured random directions.

A direction joins one code vector of each half of the dimensions, so a table of
n vectors needs only about the square root of n code vectors.  Every vector
lists the directions whose caps hold it; vectors that share a cap are compared
exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored
from starloom.llm.components import connected_components

THRESHOLD = 0.98
# Caps that hold each vector.  At a cosine of 0.98, no pair of 20,000 random ones shared none of 12; 5 shared none of 8.
CAPS = 12
# Vectors that one cap of a label holds on average, and most that one side of a comparison holds.
CAP_SIZE, BLOCK = 256, 1000


@lru_cache(maxsize=16)
def _codes(width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Code vectors of equal length for the first and the last dimensions."""
    halves = []
    for seed, size in enumerate(((width + 1) // 2, width // 2)):
        code = np.random.default_rng([width, count, seed]).normal(size=(count, size))
        halves.append(code / np.maximum(np.linalg.norm(code, axis=1), 1e-12)[:, None])
    return halves[0], halves[1]


def caps_of(units: np.ndarray, count: int, caps: int = CAPS) -> np.ndarray:
    """The directions nearest to each unit vector, ascending; there are ``count`` squared of them.

    A cap of one fixed height would hold some vectors not at all, so every
    vector sets the height at which exactly ``caps`` directions exceed it.  The best
    sums of two sorted lists lie where the product of both ranks is small, so few
    combinations are looked at.
    """
    first, last = _codes(units.shape[1], count)
    half = first.shape[1]
    products = [units[:, :half] @ first.T, units[:, half:] @ last.T]
    near = min(caps, count)
    order = [np.argsort(-p, axis=1, kind="stable")[:, :near] for p in products]
    i, j = np.array([(a, b) for a in range(near) for b in range(near) if (a + 1) * (b + 1) <= caps]).T
    best = [np.take_along_axis(p, o, axis=1) for p, o in zip(products, order)]
    top = np.argsort(-(best[0][:, i] + best[1][:, j]), axis=1, kind="stable")[:, :caps]
    return np.sort(np.take_along_axis(order[0][:, i] * count + order[1][:, j], top, axis=1), axis=1)


def _units(column: pa.Array, rows: int) -> np.ndarray:
    vectors = np.asarray(column.flatten(), np.float64).reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]  # squares of tiny or huge numbers stay in range
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _dealt(vectors: DataFrame) -> DataFrame:
    """One row for each vector and cap: ``group`` of comparable vectors, ``cap``, all ``caps`` of the vector, and the vector.

    ``vectors`` has ``id``, ``group``, ``copies``, ``count`` (code vectors) and ``vector``.
    """
    def deal(batches):
        for batch in batches:
            counts, sizes = np.asarray(batch["count"]), np.asarray(pc.list_value_length(batch["vector"]))
            for count, size in np.unique(np.stack((counts, sizes), axis=1), axis=0).tolist():
                own = batch.filter(pa.array((counts == count) & (sizes == size)))
                caps = caps_of(_units(own["vector"], len(own)), count)
                every = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * caps.shape[1],
                                                 pa.array(caps.reshape(-1), pa.int64()))
                for k in range(caps.shape[1]):
                    yield pa.RecordBatch.from_pydict({"group": own["group"], "cap": pa.array(caps[:, k], pa.int64()),
                                                      "caps": every, "id": own["id"], "copies": own["copies"],
                                                      "vector": own["vector"]})

    element = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(deal, "`group` bigint, cap bigint, caps array<bigint>, id bigint, copies bigint, "
                                    f"vector {element}")


def _links(dealt: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors of each cap: ``a``, ``b`` (the least vector that ``a`` is connected to there), ``n_links``.

    A pair counts only under the first cap that both share.  A cap with many
    vectors is cut into parts, and every two parts meet in one task.
    """
    sizes = dealt.groupBy("group", "cap").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    rows = (dealt.join(sizes.where("parts > 1"), ["group", "cap"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, copies, part = (np.asarray(table[name]) for name in ("id", "copies", "part"))
        units = _units(table["vector"].combine_chunks(), len(ids))
        near = units @ units.T >= threshold
        np.fill_diagonal(near, False)
        if table["low"][0] != table["high"][0]:
            near &= part[:, None] != part
        linked = np.flatnonzero(near.any(axis=1))
        near = near[np.ix_(linked, linked)]
        caps = np.asarray(table["caps"].combine_chunks().flatten()).reshape(len(ids), -1)[linked]
        row, column = np.nonzero(caps < table["cap"][0].as_py())
        names, slot = np.unique(caps[row, column], return_inverse=True)
        earlier = np.zeros((len(linked), len(names)), np.float32)
        earlier[row, slot] = 1
        near &= earlier @ earlier.T == 0
        root = np.arange(len(linked))
        while len(linked):
            least = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        links = near @ copies[linked]
        found = links > 0
        return pa.table({"a": ids[linked][found], "b": ids[linked[root]][found], "n_links": links[found]})

    return (rows.groupBy("group", "cap", "low", "high")
            .applyInArrow(compare, "a bigint, b bigint, n_links bigint"))


def link_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of near-identical vectors: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Two vectors are linked when their labels are equal and their cosine reaches the
    threshold.  ``n_links`` counts the other vectors linked to one directly,
    ``component_id`` is the least ``vec_id`` that links lead to, and ``kept`` marks the
    vector of that id.  A vector links with nothing if it is null, empty or zero,
    holds null or non-finite numbers, or has no label.  Equal vectors are compared
    once.  Rows without ``vec_id`` are left out; rows that share one count as vectors of their own.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = (F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    named = (vectors.where("vec_id IS NOT NULL").select("vec_id", "label", F.col("embedding").alias("vector"))
             .withColumn("usable", F.coalesce(usable, F.lit(False))))
    rows = named.where("usable").drop("usable")
    # Numbers follow the ids, so the least of a component is its first vector.
    distinct = stored(rows.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                      .orderBy("vec_id").withColumn("id", F.monotonically_increasing_id()), "vectors")
    counts = (distinct.groupBy("label", F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
              .select("label", "size", F.xxhash64("label", "size").alias("group"),
                      F.pow(2, F.ceil(F.log2(F.sqrt(F.col("n") * CAPS / CAP_SIZE)))).alias("count")))
    sized = (distinct.withColumn("size", F.size("vector")).join(counts, ["label", "size"])
             .select("group", "id", "copies", F.greatest("count", F.lit(4)).cast("int").alias("count"), "vector"))
    links = stored(_links(_dealt(sized), threshold), "near")
    roots = (connected_components(links.select("a", "b"))
             .join(distinct.select(F.col("id").alias("root"), F.col("vec_id").alias("component_id")), "root")
             .select("id", "component_id"))
    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("links"))
    of_vector = (distinct.join(roots, "id", "left").join(totals, "id", "left")
                 .select("label", "vector", F.coalesce("component_id", "vec_id").alias("component_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = rows.join(of_vector, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = named.where("NOT usable").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
