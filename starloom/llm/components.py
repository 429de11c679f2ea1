"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id it is connected to, for every id in ``edges`` (``a``, ``b``).

    Edges always lead from an id to a lower one.  In each round every id first
    hangs the higher ids next to it, then the lower ones, on the least id that it
    sees.  Paths shrink by a factor each time, so a chain of a thousand ids takes
    about ten rounds, and the number of edges does not grow.  Each round is written
    to the shared folder.  An id that only meets itself is its own root.
    """
    def to_lower(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("other")).distinct()

    links = stored(to_lower(edges, "a", "b"), "links")
    state = _digest(links)
    while True:
        both = links.union(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        hung = to_lower(both.where("other > id").join(least, "id"), "other", "least")
        below = hung.groupBy("id").agg(F.min("other").alias("least"))
        lower = hung.join(below, "id")
        links = stored(to_lower(lower.select("other", "least").union(below.select("id", "least")), "other", "least"), "links")
        before, state = state, _digest(links)
        if state == before:
            roots = links.select("other").distinct()
            alone = edges.where("a = b").select("a").distinct().join(links.select(F.col("id").alias("a")), "a", "left_anti")
            return (links.toDF("id", "root").union(roots.select("other", "other"))
                    .union(alone.join(roots.toDF("a"), "a", "left_anti").select("a", "a")))


def _digest(links: DataFrame) -> tuple:
    """A value that changes when any edge does."""
    hashed = F.xxhash64("id", "other").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())
