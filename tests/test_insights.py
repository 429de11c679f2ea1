"""The cube, basket and customer reports against plain SQL and their laws."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.baskets import products_bought_together
from starloom.plans.cube import sales_cube
from starloom.plans.insights_sql import INSIGHTS_SQL
from starloom.sources.warehouse import FACT
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", sorted(INSIGHTS_SQL))
def test_job_matches_sql(spark, location, name):
    assert_same_rows(getattr(jobs, name)(spark, location), duck(location), INSIGHTS_SQL[name])


def test_every_level_of_the_cube_adds_up_to_the_whole(spark, location):
    total = jobs.prepared_warehouse(spark, location).read(FACT).agg(F.sum("quantity"), F.sum("net_revenue")).first()
    levels = ["time_level", "product_level", "territory_level"]
    sums = jobs.sales_cube_build(spark, location).groupBy(*levels).agg(F.sum("quantity"), F.sum("revenue")).collect()
    assert len(sums) == 48 and {tuple(row)[3:] for row in sums} == {tuple(total)}


def test_large_baskets_are_paired_in_blocks(spark):
    rng = random.Random(1)
    orders = [set(rng.sample(range(400), rng.randrange(1, 6))) for _ in range(50)] + [set(range(350)), {1, 2}, {1, 2}]
    lines = [(order, product) for order, basket in enumerate(orders) for product in [*basket, min(basket)]]
    products = spark.createDataFrame([(k, k) for k in range(400)], "product_key bigint, product_id bigint")
    got = products_bought_together(spark.createDataFrame(lines, "order_id bigint, product_key bigint"), products).collect()
    both = Counter(pair for basket in orders for pair in itertools.combinations(sorted(basket), 2))
    assert {(r["product_a"], r["product_b"]): r["orders_both"] for r in got} == both and len(got) == len(both)


def test_orders_of_several_groups_count_once_without_being_spread_over_all_levels(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 2, 1), (1, 1, 3, 1), (2, 1, 1, None)],
                                 "order_id bigint, date_key bigint, product_key bigint, territory_key bigint").selectExpr(
        "*", "1 AS quantity", "CAST(2 AS decimal(19,4)) AS net_revenue", "CAST(1 AS decimal(19,4)) AS gross_profit")
    dates = spark.sql("SELECT 1L AS date_key, 2024 AS year, 1 AS quarter, 2 AS month")
    products = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "B", "x")], "product_key bigint, category string, subcategory string")
    territories = spark.sql("SELECT 1L AS territory_key, 'E' AS region, 'FR' AS country, 'France' AS territory_name")
    cube = sales_cube(fact, dates, products, territories)
    assert not re.search(r"keys=\[order_id[^\]]*time_level", cube._jdf.queryExecution().executedPlan().toString())
    found = {(r["category"], r["subcategory"], r["territory_level"], r["region"]): (r["orders"], r["quantity"])
             for r in cube.where("time_level = 'month'").collect()}
    assert found[None, None, "all", None] == (2, 4) and found["A", None, "all", None] == (2, 3)
    assert found["A", None, "region", "E"] == (1, 2) and found["A", "x", "region", None] == (1, 1)
