"""Surrogate keys: assigning them to inserted rows and resolving them for facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def max_key(table: DataFrame, key_col: str) -> int:
    """Largest key in use (0 for an empty table); one aggregate row reaches the driver."""
    value = table.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_keys(rows: DataFrame, key_col: str, start_after: int) -> DataFrame:
    """Give every row a unique integer key ``start_after + 1, start_after + 2, …``.

    The rows are checkpointed to the shared scratch folder first, which fixes
    their partitioning; each row is then numbered inside its partition and
    offset by the row counts of the partitions before it.  Only one count per
    partition is combined centrally, so this scales with the data, and a
    retried task reproduces the same keys.  Keys of existing rows are never
    touched, and new keys are greater than every key already in use.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fixed = rows.checkpoint(eager=True)
    numbered = fixed.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_seq"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_part", "_first", "_offset"))
    # One row per partition: its size is bounded by the partition count.
    keyed = numbered.join(F.broadcast(offsets), "_part")
    key = F.lit(start_after) + F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return keyed.withColumn(key_col, key.cast("bigint")).drop("_part", "_seq", "_first", "_offset")


def lookup_keys(df: DataFrame, dim: DataFrame, left_on: str, dim_on: str, key_col: str,
                required: bool, current_only: bool = False) -> DataFrame:
    """Resolve a natural key to the dimension's surrogate key.

    A required lookup drops rows without a match; an optional one keeps them
    with a null key.  Type 2 dimensions resolve to their current version.
    How the dimension is joined is left to the planner, which knows its size.
    """
    if current_only:
        dim = dim.filter(F.col("is_current"))
    right = dim.select(F.col(dim_on).alias("_lookup_nk"), F.col(key_col))
    joined = df.join(right, F.col(left_on) == F.col("_lookup_nk"), "inner" if required else "left")
    return joined.drop("_lookup_nk")
