"""Source state from change logs.

Each landed table is a change log: one row per captured version of a source
row, stamped with its change time.  The state of a key at time T is its row
with the greatest change time at or before T.  Redelivered extracts repeat
rows whole, so ties on (key, change time) are identical rows and any one of
them may be kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.literals import ts_lit
from starloom.schemas import CHANGE_COLUMN


def visible_at(df: DataFrame, as_of: datetime | None, change_col: str = CHANGE_COLUMN) -> DataFrame:
    """Rows captured at or before ``as_of`` (all rows when it is None)."""
    if as_of is None or change_col not in df.columns:
        return df
    return df.filter(F.col(change_col) <= ts_lit(as_of))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One whole row per key: the first in ``order_by`` order.

    A ``row_number() == 1`` filter, which Spark plans as a per-partition
    group limit before the shuffle, so each task forwards one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_state(df: DataFrame, keys: list[str] | str, as_of: datetime | None = None,
                 change_col: str = CHANGE_COLUMN) -> DataFrame:
    """Per key, the row with the greatest change time at or before ``as_of``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    df = visible_at(df, as_of, change_col)
    if change_col not in df.columns:
        return df.dropDuplicates(keys)
    return first_per_key(df, keys, [F.col(change_col).desc()])


def change_time(*cols: Column) -> Column:
    """Latest of several change times; missing (null) ones are ignored."""
    return cols[0] if len(cols) == 1 else F.greatest(*cols)
