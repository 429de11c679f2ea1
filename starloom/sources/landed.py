"""Reading the landed source tables with their declared schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.literals import ts_lit
from starloom.schemas import CHANGE_COLUMN, SOURCE_COLUMNS, SOURCE_TABLES, data_type


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or holds a type it cannot be read as."""


def _widens_to(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ShortType, T.ByteType))
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        return (actual.scale <= declared.scale
                and actual.precision - actual.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DecimalType) and isinstance(actual, (T.IntegerType, T.LongType)):
        digits = 10 if isinstance(actual, T.IntegerType) else 19
        return declared.precision - declared.scale >= digits
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(actual, T.DateType)
    return False


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one landed table with only its declared columns, as their declared types.

    A missing column, or a type that cannot be widened losslessly to the
    declared one, raises ``SchemaMismatch``.  Only the declared columns are
    selected, so Parquet reads nothing else.
    """
    declared = SOURCE_COLUMNS[name]
    df = spark.read.parquet(table_path(location, name))
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for column, type_name in declared:
        target = data_type(type_name)
        if column not in actual:
            raise SchemaMismatch(f"{name}: missing column {column}")
        if not _widens_to(actual[column], target):
            raise SchemaMismatch(
                f"{name}.{column}: {actual[column].simpleString()} cannot be read as {type_name}")
        c = F.col(column)
        cols.append(c if actual[column] == target else c.cast(target).alias(column))
    return df.select(*cols)


def read_sources(spark: SparkSession, location: str, names: list[str] | None = None,
                 visible_at: datetime | None = None) -> dict[str, DataFrame]:
    """Read several landed tables; with ``visible_at`` keep only rows changed at or before it.

    Tables without a change time are always read whole.  The visibility
    filter is a plain comparison on the change column, so Parquet skips row
    groups by their statistics.
    """
    out = {}
    for name in names or SOURCE_TABLES:
        df = read_source(spark, location, name)
        if visible_at is not None and CHANGE_COLUMN in df.columns:
            df = df.filter(F.col(CHANGE_COLUMN) <= ts_lit(visible_at))
        out[name] = df
    return out
