"""The learned reports beat simple yardsticks; a day's changes are found without shuffling the history."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.facts import changed_lines, order_lines
from starloom.sources.landed import read_sources
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


def test_segments_separate_customers(spark, location):
    rows = jobs.customer_value_clusters(spark, location).toPandas()
    features = np.column_stack([rows["recency_days"], np.log1p(rows["orders"]),
                                np.log1p(rows["value"].astype(float).clip(lower=0))]).astype(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def spread(groups):
        return sum(((features[groups == g] - features[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))

    segments = rows["segment"].to_numpy()
    assert spread(segments) < 0.6 * spread(np.random.default_rng(1).permutation(segments))


def test_one_day_of_changes_filters_the_history_without_shuffling_it(spark, location):
    src = read_sources(spark, location, ["order_detail", "order_header"])
    mark = src["order_detail"].agg(F.max("modifieddate")).first()[0] - timedelta(days=1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # less than either table
    try:
        changed = changed_lines(src["order_detail"], src["order_header"], mark)
        plan = changed._jdf.queryExecution().sparkPlan().toString()
        semi = [line for line in plan.splitlines() if "LeftSemi" in line]
        assert len(semi) == 2 and all("BroadcastHashJoin" in line for line in semi), plan
        every = order_lines(src["order_detail"], src["order_header"]).where(F.col("change_time") > F.lit(mark))
        assert changed.count() > 0
        assert changed.exceptAll(every.select(changed.columns)).isEmpty()
        assert every.select(changed.columns).exceptAll(changed).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
