"""Source audit reports equal their plain-SQL statements."""

import pytest

from starloom import jobs
from starloom.plans.audits_sql import AUDIT_SQL
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(location):
    return duck(location)


@pytest.mark.parametrize("name", sorted(AUDIT_SQL))
def test_audit_matches_sql(spark, location, con, name):
    df = getattr(jobs, name)(spark, location)
    assert_same_rows(df, con, AUDIT_SQL[name])
