"""Merging extracted source rows into warehouse tables.

Parquet has no MERGE, UPDATE or identity column, so each operator returns the
table's complete new contents as a DataFrame; the store writes it as a new
snapshot.  A Type 2 merge can also be applied to some parts of a table alone.  Every operator is a handful of joins and projections that Spark
plans as shuffle or broadcast joins; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import date_lit, ts_lit
from starloom.operators.keys import assign_keys, max_key


@dataclass
class MergeResult:
    """New table contents plus the rows this merge inserted and the keys it changed.

    ``contents`` merges the same changes into stored rows of the inserted keys alone,
    for tables that are written in parts.
    """

    table: DataFrame
    inserted: DataFrame
    updated_keys: DataFrame
    contents: Callable[[DataFrame], DataFrame] | None = None


def changed_since(df: DataFrame, change: Column | str, mark: datetime) -> DataFrame:
    """Rows whose change time is strictly after the high-water mark."""
    col = F.col(change) if isinstance(change, str) else change
    return df.filter(col > ts_lit(mark))


def insert_missing(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose keys the target lacks."""
    return incoming.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, incoming: DataFrame, natural_key: str, key_col: str,
           update_cols: list[str]) -> MergeResult:
    """Insert unseen keys; for known keys overwrite only ``update_cols``.

    Listed columns take the incoming value even when it is null; all other
    columns, including the surrogate key, keep their stored values.  A key
    that arrives twice yields two rows, which the table's key check rejects.
    """
    columns = target.columns
    changes = incoming.select(F.col(natural_key).alias("_nk"), F.lit(True).alias("_hit"),
                              *[F.col(c).alias(f"_new_{c}") for c in update_cols])
    joined = target.join(changes, target[natural_key] == changes["_nk"], "left")
    updated = joined.select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
         if c in update_cols else F.col(c))
        for c in columns
    ])
    new_rows = insert_missing(target, incoming, [natural_key])
    inserted = assign_keys(new_rows, key_col, max_key(target, key_col))
    inserted = inserted.select(*columns)
    updated_keys = incoming.select(natural_key).join(target.select(natural_key), natural_key, "left_semi")
    return MergeResult(updated.unionByName(inserted), inserted, updated_keys)


def scd2_merge(target: DataFrame, changes: DataFrame, natural_key: str, key_col: str,
               run_date: date | None, change_col: str = "source_modified_at",
               skip_applied: bool = True) -> MergeResult:
    """Type 2 merge: close the current version of each changed key and add a new one.

    ``changes`` has one row per natural key with the new attribute values,
    its ``valid_from`` and its source change time.  A change whose time is not
    newer than the one already applied to the key's current version is
    skipped, so rerunning a load that stopped after writing this table adds no
    second version.  Closed versions get ``valid_to`` = run date and lose the
    current flag; history is unlimited and each key keeps one current row.
    Without a ``run_date`` (continuous loads) a closed version ends where its
    successor's ``valid_from`` starts.  With ``skip_applied`` off every change
    makes a version (the caller has already decided what changed).
    """
    columns = target.columns
    applied = (target.filter(F.col("is_current"))
               .select(F.col(natural_key).alias("_nk"), F.col(change_col).alias("_applied")))
    effective = changes
    if skip_applied:
        effective = (changes.join(applied, changes[natural_key] == applied["_nk"], "left")
                     .filter(F.col("_applied").isNull() | (F.col(change_col) > F.col("_applied")))
                     .drop("_nk", "_applied"))
    new_versions = (effective.withColumn("valid_to", F.lit(None).cast("date"))
                    .withColumn("is_current", F.lit(True)))
    inserted = assign_keys(new_versions, key_col, max_key(target, key_col)).select(*columns)
    closing = inserted.select(F.col(natural_key).alias("_nk"), F.lit(True).alias("_close"),
                              F.col("valid_from").alias("_close_on"))
    close_date = date_lit(run_date) if run_date is not None else F.col("_close_on")

    def contents(stored: DataFrame) -> DataFrame:
        joined = stored.join(closing, stored[natural_key] == closing["_nk"], "left")
        close_now = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
        kept = joined.select(*[
            F.when(close_now, close_date).otherwise(F.col("valid_to")).alias("valid_to")
            if c == "valid_to" else
            F.when(close_now, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current" else F.col(c)
            for c in columns
        ])
        return kept.unionByName(inserted)

    closed_keys = inserted.select(natural_key).join(
        target.filter(F.col("is_current")).select(natural_key), natural_key, "left_semi")
    return MergeResult(contents(target), inserted, closed_keys, contents)
