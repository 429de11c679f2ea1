"""Daily-run history of change logs, computed without running every day.

A daily load at midnight of day D sees every row changed at or before D.  A
row changed at time t is therefore first seen by the run on day
``seen_day(t)`` (t itself when it is exactly midnight, else the next
midnight), or by the first run when it is older than that.  The state of a
key on run day D is its row with the greatest change time among rows seen by
then, which makes each key's states a sequence of intervals
``[day, next_day)``.  Replaying years of daily runs then becomes a few joins
on key with an interval condition, which Spark plans as sort-merge joins on
the key with a range filter; keys have few versions, so no join fans out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.literals import date_lit
from starloom.schemas import CHANGE_COLUMN


def seen_day(ts: Column, first_run: date, runs: list[date] | None = None) -> Column:
    """Day of the first run (at midnight) that sees a row changed at ``ts``.

    Runs are daily from ``first_run`` unless ``runs`` lists the run days
    explicitly (a short schedule); rows after the last listed run give null.
    """
    if runs:
        expr = None
        for run in sorted(runs):
            cond = ts <= date_lit(run).cast("timestamp_ntz")
            expr = F.when(cond, date_lit(run)) if expr is None else expr.when(cond, date_lit(run))
        return expr
    day = F.to_date(ts)
    at_midnight = ts == day.cast("timestamp_ntz")
    first = F.when(at_midnight, day).otherwise(F.date_add(day, 1))
    return F.greatest(first, date_lit(first_run))


def daily_states(df: DataFrame, key: str, first_run: date, last_run: date,
                 change_col: str = CHANGE_COLUMN, runs: list[date] | None = None) -> DataFrame:
    """One row per (key, run day on which its state changed) with that state.

    Adds ``day`` (first run day showing this state) and ``next_day`` (first
    run day showing the next state, null for the last).  Rows first seen
    after ``last_run`` are ignored; repeated rows count once.
    """
    seen = df.withColumn("day", seen_day(F.col(change_col), first_run, runs)).filter(
        F.col("day") <= date_lit(last_run))
    # The change after a day's last one belongs to the next state, so one pass over each key gives both.
    newest_first = Window.partitionBy(key).orderBy(F.col(change_col).desc())
    return (seen.withColumn("next_day", F.lag("day").over(newest_first))
            .filter(F.col("next_day").isNull() | (F.col("next_day") > F.col("day"))))


def state_on(left: DataFrame, left_key: Column, day: Column, states: DataFrame, key: str,
             how: str = "left") -> DataFrame:
    """Join each left row to the state of ``key`` in force on run day ``day``."""
    cond = ((left_key == states[key]) & (day >= states["day"])
            & (states["next_day"].isNull() | (day < states["next_day"])))
    return left.join(states, cond, how)


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def close_versions(versions: DataFrame, key: str, day: str = "valid_from") -> DataFrame:
    """Add ``valid_to`` (the next version's start) and ``is_current`` (last version only)."""
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())
