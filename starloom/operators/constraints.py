"""Declarative table rules and the report of rows that break them.

Parquet enforces no primary key, uniqueness, not-null, foreign key or
string length, so loads check tables before publishing them.  Every rule is
one distributed aggregate or anti join; the report has one row per
(table, column, rule) with a violation count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


@dataclass
class TableRules:
    """Rules of one table.

    ``keys`` lists column groups that must not repeat; a group may carry a
    row filter (e.g. only current versions must be unique per natural key).
    ``foreign_keys`` maps a column to (parent table, parent column); null
    references pass.  ``lengths`` bounds strings in characters.
    """

    table: str
    keys: list[tuple[list[str], str | None]] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)


def violations(df: DataFrame, rules: TableRules,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per broken rule of ``df`` with its violation count (none when clean)."""
    spark = df.sparkSession
    parts: list[DataFrame] = []

    # Not-null and length rules share one pass over the table.
    counters = []
    for c in rules.not_null:
        counters.append(F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                                 F.count_if(F.col(c).isNull()).alias("violations")))
    for c, limit in rules.lengths.items():
        counters.append(F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"),
                                 F.count_if(F.char_length(F.col(c)) > limit).alias("violations")))
    if counters:
        parts.append(df.agg(F.array(*counters).alias("_r"))
                     .select(F.explode("_r").alias("_r")).select("_r.*"))

    for key_cols, condition in rules.keys:
        rows = df.filter(condition) if condition else df
        dupes = (rows.groupBy(*key_cols).count().filter(F.col("count") > 1)
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations")))
        parts.append(dupes.select(F.lit(",".join(key_cols)).alias("column_name"),
                                  F.lit("key").alias("rule"), "violations"))

    for c, (parent, parent_col) in rules.foreign_keys.items():
        if parents is None or parent not in parents:
            continue
        ref = parents[parent].select(F.col(parent_col).alias("_ref")).distinct()
        # Equal references are counted first, so each is looked up once.
        orphans = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
                   .join(ref, F.col(c) == F.col("_ref"), "left_anti")
                   .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")))
        parts.append(orphans.select(F.lit(c).alias("column_name"),
                                    F.lit("foreign_key").alias("rule"), "violations"))

    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = reduce(DataFrame.unionByName, parts)
    return (report.filter(F.col("violations") > 0)
            .select(F.lit(rules.table).alias("table_name"), "column_name", "rule",
                    F.col("violations").cast("bigint")))


class ConstraintViolation(RuntimeError):
    """A table broke its rules; nothing was published."""

    def __init__(self, rows: list):
        self.rows = rows
        detail = "; ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']}"
                           for r in rows)
        super().__init__(f"constraint violations: {detail}")


def enforce(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame] | None = None) -> None:
    """Raise ``ConstraintViolation`` when the table breaks any rule.

    Only the report (at most a few rows per rule) reaches the driver.
    """
    rows = violations(df, rules, parents).collect()
    if rows:
        raise ConstraintViolation(rows)
