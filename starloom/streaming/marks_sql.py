"""Plain-SQL (DuckDB) statement of the marks the load-mark stream must end with."""

from __future__ import annotations

from starloom.plans.audits_sql import process_change_times_sql

# Once every row has arrived: per process, the greatest change time over all states.
LOAD_MARKS_SQL = process_change_times_sql("TIMESTAMP '9999-12-31 00:00:00'") + """
SELECT process, max(t) AS watermark FROM ev GROUP BY process
"""
