"""More jobs whose results plain SQL can state, compared with DuckDB."""

import pytest

from starloom import jobs
from starloom.plans.audits_sql import LOAD_STATE_ADVANCE_SQL, SOURCE_SCHEMA_PROFILE_SQL
from starloom.plans.history_sql import (CUSTOMER_HISTORY_REPLAY_SQL, PRODUCT_HISTORY_REPLAY_SQL,
                                        SALESPERSON_HISTORY_REPLAY_SQL)
from starloom.streaming.marks_sql import LOAD_MARKS_SQL
from tests.helpers import assert_same_rows, data_dir, duck

CASES = {
    "source_schema_profile": SOURCE_SCHEMA_PROFILE_SQL,
    "load_state_advance": LOAD_STATE_ADVANCE_SQL,
    "product_history_replay": PRODUCT_HISTORY_REPLAY_SQL,
    "salesperson_history_replay": SALESPERSON_HISTORY_REPLAY_SQL,
    "customer_history_replay": CUSTOMER_HISTORY_REPLAY_SQL,
    "streaming_load_marks": LOAD_MARKS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name):
    location = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, location), duck(location), CASES[name])


def test_refresh_load_states_match_sql(spark):
    from starloom.plans.refresh_sql import FULL_WAREHOUSE_REFRESH_SQL, REFRESH_REPLAY_NO_CHANGE_SQL

    location = data_dir("sf0.01")
    con = duck(location)
    assert_same_rows(jobs.full_warehouse_refresh(spark, location), con, FULL_WAREHOUSE_REFRESH_SQL)
    assert_same_rows(jobs.refresh_replay_no_change(spark, location), con, REFRESH_REPLAY_NO_CHANGE_SQL)


def test_streams_and_empty_reports_match_sql(spark):
    from starloom.plans.refresh_sql import (CONSTRAINT_VIOLATION_REPORT_SQL,
                                            REFRESH_RESTART_AFTER_STOP_SQL, SCD2_INTEGRITY_CHECK_SQL)
    from starloom.streaming.streams_sql import (CUSTOMER_CHANGES_SQL, MONTHLY_REVENUE_SQL,
                                                ORDER_LINE_INGEST_SQL)

    location = data_dir("sf0.01")
    con = duck(location)
    cases = {
        "streaming_order_line_ingest": ORDER_LINE_INGEST_SQL,
        "streaming_monthly_revenue": MONTHLY_REVENUE_SQL,
        "streaming_customer_changes": CUSTOMER_CHANGES_SQL,
        "constraint_violation_report": CONSTRAINT_VIOLATION_REPORT_SQL,
        "scd2_integrity_check": SCD2_INTEGRITY_CHECK_SQL,
        "refresh_restart_after_stop": REFRESH_RESTART_AFTER_STOP_SQL,
    }
    for name, sql in cases.items():
        assert_same_rows(getattr(jobs, name)(spark, location), con, sql)


def test_incremental_refresh_matches_sql(spark):
    from starloom.plans.refresh_sql import INCREMENTAL_WAREHOUSE_REFRESH_SQL

    location = data_dir("sf0.01")
    assert_same_rows(jobs.incremental_warehouse_refresh(spark, location), duck(location),
                     INCREMENTAL_WAREHOUSE_REFRESH_SQL)
