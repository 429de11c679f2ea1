"""Bounded-error reports stay within their stated bounds of the exact reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


def _within(est: float, exact: int) -> bool:
    return abs(est - exact) <= 0.02 * exact


def test_distinct_order_estimates_within_two_percent(spark, location):
    pairs = [
        (jobs.approx_monthly_distinct_orders, jobs.kpi_average_order_value, ["year", "month"], "revenue"),
        (jobs.approx_quarterly_distinct_orders, jobs.kpi_quarterly_seasonality, ["year", "quarter"], "revenue"),
        (jobs.approx_territory_distinct_orders, jobs.kpi_territory_revenue,
         ["region", "country", "territory_name", "year"], "revenue"),
        (jobs.approx_discount_distinct_orders, jobs.kpi_discount_impact,
         ["description", "discount_type", "category"], "discount_given"),
    ]
    for approx_job, exact_job, keys, money in pairs:
        est = {tuple(r[k] for k in keys): (r["orders_estimate"], r[money])
               for r in approx_job(spark, location).collect()}
        exact = {tuple(r[k] for k in keys): (r["orders"], r[money])
                 for r in exact_job(spark, location).collect()}
        assert est.keys() == exact.keys()
        for key, (orders, amount) in exact.items():
            assert _within(est[key][0], orders), (approx_job.__name__, key, est[key][0], orders)
            assert est[key][1] == amount


def test_top_product_groups_meet_their_guarantees(spark, location):
    wh = jobs.prepared_warehouse(spark, location)
    fact, products = wh.read("fact_sales"), wh.read("dim_product")
    cur = products.filter("is_current").select("product_key", "product_name", "category", "subcategory")
    exact = {(r["product_name"], r["category"], r["subcategory"]): float(r["revenue"])
             for r in fact.join(cur, "product_key")
             .groupBy("product_name", "category", "subcategory")
             .agg(F.sum("net_revenue").alias("revenue")).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = jobs.approx_top_products(spark, location).collect()
    assert len(got) == 10
    returned = set()
    for r in got:
        key = (r["product_name"], r["category"], r["subcategory"])
        returned.add(key)
        assert abs(r["revenue_estimate"] - exact[key]) <= 0.001 * total
        assert exact[key] >= tenth - 0.002 * total
    assert all(key in returned for key, v in exact.items() if v > tenth + 0.002 * total)
