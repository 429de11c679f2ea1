"""Building blocks of the plain-SQL (DuckDB) statements used to test the Spark jobs."""

from __future__ import annotations

R = "TIMESTAMP '2026-01-01 00:00:00'"


def state(table: str, key: str, as_of: str | None = None) -> str:
    """Latest row per key at or before the report time (or ``as_of``)."""
    return (f"SELECT * FROM {table} WHERE modifieddate <= {as_of or R} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY modifieddate DESC) = 1")


def hdiv(a: str, b: str) -> str:
    """Half-away-from-zero integer division of HUGEINT expressions; null when b is 0."""
    return (f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)))")


def dec4(q: str) -> str:
    return f"(CAST({q} AS DECIMAL(34,0)) * 0.0001::DECIMAL(4,4))"


def dec2(q: str) -> str:
    return f"(CAST({q} AS DECIMAL(36,0)) * 0.01::DECIMAL(2,2))"


def pct(num: str, den: str) -> str:
    """num ÷ den × 100 rounded to 2 places; num and den are DECIMAL(…,4) values."""
    n = f"(CAST(({num}) * 10000 AS HUGEINT) * 10000)"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    return f"CAST({dec2(hdiv(n, d))} AS DECIMAL(38,2))"


def avg2(total: str, count: str) -> str:
    """total ÷ count rounded to 2 places; total is DECIMAL(…,4), count an integer."""
    n = f"CAST(({total}) * 10000 AS HUGEINT)"
    d = f"(CAST({count} AS HUGEINT) * 100)"
    return f"CAST({dec2(hdiv(n, d))} AS DECIMAL(38,2))"


