"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from starloom.schemas import SOURCE_TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table registered as a view."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows (order ignored)."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of([dict(zip(names, row)) for row in rel.fetchall()], columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
