"""KPI reports over a fully refreshed warehouse equal their plain-SQL statements."""

import pytest

from starloom import jobs
from starloom.plans.kpis_sql import KPI_SQL, SALES_FACT_LOAD_SQL
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(location):
    return duck(location)


@pytest.mark.parametrize("name", sorted(KPI_SQL))
def test_kpi_matches_sql(spark, location, con, name):
    df = getattr(jobs, name)(spark, location)
    assert_same_rows(df, con, KPI_SQL[name])


def test_sales_fact_matches_sql(spark, location, con):
    df = jobs.sales_fact_load(spark, location)
    assert_same_rows(df, con, SALES_FACT_LOAD_SQL)
