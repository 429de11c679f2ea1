"""Shaping rows to a table's declared schema before they are stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Columns the frame lacks take their default (null when none is given).
    Decimal casts round half away from zero to the declared scale; with ANSI
    mode on, a value that does not fit raises instead of being stored wrong.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
