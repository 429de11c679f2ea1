"""The version of a changing record that was in force on a day, at the scale of a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.schemas import CHANGE_COLUMN


def with_version_in_force(rows: DataFrame, day: str, key: str, log: DataFrame, log_key: str, columns: list[str],
                          name: str) -> DataFrame:
    """``rows`` with the struct ``name``: ``columns`` of the version that ``log`` had for ``key`` at the start of ``day``.

    This is the newest version changed at or before that midnight or, when none is
    that old, the first one.  Its nulls stay null.  Keys that ``log`` lacks give a null struct.

    Versions and the days that rows ask for are sorted together once per key.  Both
    are first reduced to one per key and day, so a key with a large share of the
    rows or versions adds few, and the answers are joined by key and day, which
    spreads such a key over many tasks.
    """
    changed = F.col(CHANGE_COLUMN)
    midnight = F.date_trunc("day", changed).cast("timestamp_ntz")
    first_day = F.date_add(changed.cast("date"), F.when(changed > midnight, 1).otherwise(0))
    version = F.struct(*columns)
    versions = (log.where(F.col(log_key).isNotNull()).groupBy(F.col(log_key).alias("_key"), first_day.alias("_day"))
                .agg(F.max_by(version, changed).alias("_newest"), F.min_by(version, changed).alias("_oldest"))
                .withColumn("_asked", F.lit(False)))
    asked = (rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(day).alias("_day")).distinct()
             .withColumn("_asked", F.lit(True)))
    # A version that starts on the asked day comes before the question.
    order = Window.partitionBy("_key").orderBy("_day", "_asked")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    answers = (versions.unionByName(asked, allowMissingColumns=True)
               .withColumn(name, F.coalesce(F.last("_newest", True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                            F.first("_oldest", True).over(whole)))
               .where("_asked").select("_key", "_day", name))
    return (rows.join(answers, (rows[key] == answers["_key"]) & (rows[day] == answers["_day"]), "left").drop("_key", "_day"))
