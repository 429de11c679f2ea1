"""Literals of the warehouse's zone-less time types."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal; independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date | datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
