"""Invariants of repeated, incremental and interrupted refreshes."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import facts
from starloom.plans.refresh import refresh_warehouse, setup_warehouse
from starloom.schemas import DIMENSIONS, SOURCE_TABLES, struct_type, warehouse_schema
from starloom.sources.warehouse import FACT, Warehouse, dealt_by_month
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_without_changes_rewrites_nothing(spark, location):
    root = tempfile.mkdtemp(prefix="rerun-")
    refresh_warehouse(spark, location, root, jobs.REPORT_TIME)
    before = {t: Warehouse(spark, root).read(t).cache() for t in DIMENSIONS + [FACT]}
    for df in before.values():
        df.count()
    state = refresh_warehouse(spark, location, root, jobs.NEXT_DAY_TIME).collect()
    after = Warehouse(spark, root)
    for table, df in before.items():
        assert _same(df, after.read(table)), table
    assert all(r["rows_inserted"] == 0 and r["rows_updated"] == 0 for r in state)
    assert all(r["last_run_at"] == jobs.NEXT_DAY_TIME for r in state)


def test_restart_after_stop_equals_one_uninterrupted_run(spark, location):
    restarted = tempfile.mkdtemp(prefix="restart-")
    jobs.run_refreshes(spark, location, restarted, [jobs.FIRST_RUN_TIME, jobs.REPORT_TIME],
                       stop_before_last_fact=True)
    straight = jobs.incremental_warehouse(spark, location)
    a, b = Warehouse(spark, restarted), straight
    fact_a = jobs.views.fact_with_natural_ids(a.read(FACT), jobs._dims(a), audit=True)
    fact_b = jobs.views.fact_with_natural_ids(b.read(FACT), jobs._dims(b), audit=True)
    assert _same(fact_a, fact_b)
    for table in ["dim_product", "dim_customer", "dim_salesperson"]:
        cols = [c for c in a.read(table).columns if not c.endswith("_key")]
        assert _same(a.read(table).select(*cols), b.read(table).select(*cols)), table


def test_marks_never_fall(spark, location):
    wh = jobs.incremental_warehouse(spark, location)
    paths = dict.fromkeys(tables["load_state"] for tables in wh.manifests())
    states = [wh.read_committed("load_state", path).collect() for path in paths]
    for earlier, later in zip(states, states[1:]):
        old = {r["process"]: r["watermark"] for r in earlier}
        for r in later:
            assert r["watermark"] >= old.get(r["process"], r["watermark"])


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["stage_fact_months", "commit_many"])
@pytest.mark.parametrize("after", [False, True])
def test_fact_load_stopped_around_a_write_and_rerun_keeps_one_row_per_line(spark, small, monkeypatch, step, after):
    root = tempfile.mkdtemp(prefix="stopped-")
    original = getattr(Warehouse, step)

    def stopping(self, argument):
        fact = step == "stage_fact_months" or any(name.startswith(f"{FACT}@2") for name in argument)
        if fact and not after:
            raise _Stopped
        result = original(self, argument)
        if fact:
            raise _Stopped
        return result

    monkeypatch.setattr(Warehouse, step, stopping)
    with pytest.raises(_Stopped):
        refresh_warehouse(spark, small, root, jobs.REPORT_TIME)
    monkeypatch.undo()
    refresh_warehouse(spark, small, root, jobs.REPORT_TIME)
    columns = [c for c in Warehouse(spark, root).read(FACT).columns if not c.endswith("_key")]
    straight = jobs.prepared_warehouse(spark, small).read(FACT).select(*columns)
    assert _same(Warehouse(spark, root).read(FACT).select(*columns), straight)


def test_changed_sources_change_the_reports(spark, small):
    copy = tempfile.mkdtemp(prefix="changed-")
    for name in SOURCE_TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", f"{copy}/{name}.parquet")
    before = jobs.kpi_yearly_growth(spark, copy).agg({"revenue": "sum"}).first()[0]
    lines = pq.read_table(f"{copy}/order_detail.parquet")
    pq.write_table(lines.slice(0, lines.num_rows // 2), f"{copy}/order_detail.parquet")
    assert jobs.kpi_yearly_growth(spark, copy).agg({"revenue": "sum"}).first()[0] < before


def test_every_broken_rule_is_reported(spark, small):
    # Made up for the test: a territory name and a person's name that are too long.
    copy = tempfile.mkdtemp(prefix="broken-")
    for name in SOURCE_TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", f"{copy}/{name}.parquet")
    for name in ("sales_territory", "special_offer"):
        column = {"sales_territory": "name", "special_offer": "type"}[name]
        rows = pq.read_table(f"{copy}/{name}.parquet")
        at = rows.schema.get_field_index(column)
        pq.write_table(rows.set_column(at, column, pa.array(["x" * 150] * rows.num_rows)), f"{copy}/{name}.parquet")
    found = {(r["table_name"], r["column_name"], r["rule"]) for r in jobs.constraint_violation_report(spark, copy).collect()}
    assert {("dim_territory", "territory_name", "length"), ("dim_promotion", "discount_type", "length")} <= found


def test_a_small_change_writes_few_parts_of_the_customers(spark, small):
    # Made up for the test: one account moves to another territory on the day after the first load.
    copy = tempfile.mkdtemp(prefix="next-day-")
    for name in SOURCE_TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", f"{copy}/{name}.parquet")
    accounts = pq.read_table(f"{copy}/customer_account.parquet")
    root = tempfile.mkdtemp(prefix="parts-")
    refresh_warehouse(spark, copy, root, jobs.REPORT_TIME)
    before = Warehouse(spark, root).pointers()
    moved = accounts.slice(0, 1).to_pylist()[0] | {"territoryid": 3, "modifieddate": datetime(2026, 1, 1, 12)}
    pq.write_table(pa.concat_tables([accounts, pa.Table.from_pylist([moved], schema=accounts.schema)]),
                   f"{copy}/customer_account.parquet")
    refresh_warehouse(spark, copy, root, jobs.NEXT_DAY_TIME)
    after = Warehouse(spark, root)
    written = {name for name, path in after.pointers().items() if before.get(name) != path}
    assert len({name for name in written if name.startswith("dim_customer@")}) == 1
    assert len([name for name in before if name.startswith("dim_customer@")]) > 20
    versions = after.read("dim_customer").where(f"customer_id = {moved['customerid']}").collect()
    assert sorted(r["is_current"] for r in versions) == [False, True]
    others = after.read("dim_customer").where(f"customer_id != {moved['customerid']}")
    assert _same(others, Warehouse(spark, root).read_table("dim_customer", warehouse_schema("dim_customer"), before)
                 .where(f"customer_id != {moved['customerid']}"))


def test_setup_counts(spark, small):
    rows = {r["table_name"]: (r["rows_created"], r["rows_loaded"]) for r in jobs.warehouse_setup(spark, small).collect()}
    loaded = jobs.prepared_warehouse(spark, small)
    assert rows == {t: (0, loaded.read(t).count()) for t in [*DIMENSIONS, FACT]} | {"load_state": (7, 7)}


def test_setup_creates_all_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="setup-"))
    setup_warehouse(wh)
    again = Warehouse(spark, wh.root)
    assert all(again.exists(table) for table in [*DIMENSIONS, FACT, "load_state"])
    assert again.read(FACT).count() == 0


def test_orders_bring_their_links_and_measures_follow_after_the_shuffle(spark, tmp_path):
    day = datetime(2024, 3, 5)
    detail = spark.createDataFrame([(k, 1 + k % 3, 7, 1 + k, Decimal("2.5"), Decimal("0.1"), 1, day) for k in range(6)],
                                   struct_type([("salesorderdetailid", "bigint"), ("salesorderid", "bigint"), ("productid", "bigint"),
                                                ("orderqty", "int"), ("unitprice", "decimal(19,4)"),
                                                ("unitpricediscount", "decimal(19,4)"), ("specialofferid", "bigint"),
                                                ("modifieddate", "timestamp_ntz")]))
    header = spark.createDataFrame([(k, day, 10 + k, None, 4, Decimal(9), Decimal(1), Decimal(2), day) for k in (1, 2, 3)],
                                   struct_type([("salesorderid", "bigint"), ("orderdate", "timestamp_ntz"), ("customerid", "bigint"),
                                                ("salespersonid", "bigint"), ("territoryid", "bigint"), ("subtotal", "decimal(19,4)"),
                                                ("taxamt", "decimal(19,4)"), ("freight", "decimal(19,4)"),
                                                ("modifieddate", "timestamp_ntz")]))
    dims = {"dim_customer": spark.sql("SELECT id AS customer_id, 100 + id AS customer_key, true AS is_current FROM range(11, 13)"),
            "dim_salesperson": spark.sql("SELECT 1L AS salesperson_id, 1L AS salesperson_key, true AS is_current"),
            "dim_territory": spark.sql("SELECT 4L AS territory_id, 40L AS territory_key"),
            "dim_product": spark.sql("SELECT 7L AS product_id, 70L AS product_key, true AS is_current"),
            "dim_promotion": spark.sql("SELECT 2L AS promotion_id, 20L AS promotion_key")}
    lines = facts.order_lines(detail, header, dims)
    assert {(r["salesorderid"], r["customer_key"]) for r in lines.collect()} == {(1, 111), (2, 112), (3, None)}
    linked = facts.link_lines(lines.withColumn("standardcost", F.lit(1).cast("decimal(19,4)")), dims)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    assert not wh.has_facts()
    wh.commit_many(wh.stage_fact_months(facts.new_rows(facts.fact_rows(dealt_by_month(linked)), day)))
    assert wh.has_facts()
    stored = {r["line_id"]: r for r in wh.read(FACT).collect()}
    assert sorted(stored) == [0, 1, 3, 4]  # the third order has no known customer
    for line, row in stored.items():
        assert (row["customer_key"], row["product_key"], row["territory_key"], row["promotion_key"]) == (111 + line % 3, 70, 40, None)
        assert row["net_revenue"] == (1 + line) * Decimal("2.25") and row["sale_key"] == line and row["order_month"] == 202403


def test_merged_rows_insert_whole_lines_and_update_only_measures(spark):
    columns = "line_id bigint, product_key bigint, quantity int"
    stored = spark.createDataFrame([(1, 10, 1), (2, 10, 2)], columns)
    incoming = spark.createDataFrame([(2, 20, None), (3, 30, 3)], columns)
    assert sorted(map(tuple, facts.merged_rows(stored, incoming, ["quantity"]).collect())) == [
        (1, 10, 1, None), (2, 10, None, "updated"), (3, 30, 3, "inserted")]


def test_the_layout_by_month_moves_no_rows(spark):
    rows = spark.range(10).selectExpr("id AS line_id", "id AS date_key", "id AS order_month")
    assert "Exchange" not in dealt_by_month(rows)._jdf.queryExecution().executedPlan().toString()
