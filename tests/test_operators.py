"""Edge cases of the load operators and reports, on small rows built here."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.functions.exact import from_scaled, half_up_div
from starloom.operators.constraints import ConstraintViolation, TableRules, enforce, violations
from starloom.operators.merge import scd2_merge, upsert
from starloom.plans import kpis
from starloom.plans.facts import line_measures, order_lines
from starloom.schemas import SOURCE_COLUMNS, struct_type, warehouse_schema


def test_units_become_decimals_exactly_and_without_a_division(spark):
    df = spark.createDataFrame([("99999999999999999999999999999999",), ("-15",), (None,)], "q string")
    got = df.select(from_scaled(F.col("q").cast("decimal(38,0)"), 4).alias("v"))
    assert [r["v"] for r in got.collect()] == [D("9999999999999999999999999999.9999"), D("-0.0015"), None]
    assert " / " not in got._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_shuffled_once_and_a_line_that_changed_its_order_counts_there_only(spark):
    at = lambda day: datetime(2025, 1, day)
    line = lambda order, number, quantity, day: (order, number, quantity, 7, 1, D("2.0000"), D("0.0000"), at(day))
    header = lambda order: (order, at(1), 5, None, None, D("2.0000"), D("0.0000"), D("0.0000"), at(1))
    for rows, want in (([line(1, 10, 1, 1), line(1, 10, 2, 2), line(2, 11, 3, 1)], [(1, 10, 2), (2, 11, 3)]),
                       ([line(1, 10, 1, 1), line(2, 10, 2, 2), line(2, 11, 3, 1)], [(2, 10, 2), (2, 11, 3)]),
                       ([line(1, 10, 1, 1), line(9, 10, 2, 2), line(2, 11, 3, 1)], [(2, 11, 3)]),
                       ([line(1, 10, 1, 1), line(None, 10, 2, 2), line(2, 11, 3, 1)], [(2, 11, 3)]),
                       ([line(1, None, 1, 1), line(2, None, 2, 2), line(2, 11, 3, 1)], [(2, None, 2), (2, 11, 3)])):
        details = spark.createDataFrame(rows, struct_type(SOURCE_COLUMNS["order_detail"]))
        headers = spark.createDataFrame([header(1), header(2)], struct_type(SOURCE_COLUMNS["order_header"]))
        lines = order_lines(details, headers)
        got = lines.select("salesorderid", "salesorderdetailid", "orderqty").orderBy("salesorderid", "salesorderdetailid")
        assert [tuple(r) for r in got.collect()] == want
        if want[0] == (1, 10, 2):
            assert "hashpartitioning(salesorderdetailid" not in lines._jdf.queryExecution().executedPlan().toString()


def test_half_up_division_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(5, 10), (-5, 10), (4, 10), (-4, 10), (15, -10), (7, 0)], "a long, b long")
    q = df.select(half_up_div(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)")).alias("q"))
    assert [r["q"] for r in q.collect()] == [1, -1, 0, 0, -2, None]


def test_allocation_rounds_the_exact_value_once(spark):
    rows = [(1, D("0.4996"), D("0"), D("1.0000"), D("0.0001"), D("0")),
            (1, D("0.5000"), D("0"), D("1.0000"), D("0.0001"), D("0")),
            (3, D("10.0000"), D("0.1"), D("0"), D("5"), D("1"))]
    df = spark.createDataFrame(rows, "orderqty int, unitprice decimal(19,4), unitpricediscount decimal(5,4), "
                                     "subtotal decimal(19,4), freight decimal(19,4), taxamt decimal(19,4)")
    out = line_measures(df.withColumn("standardcost", F.lit(None).cast("decimal(19,4)"))).collect()
    assert [r["freight_allocated"] for r in out] == [D("0.0000"), D("0.0001"), None]
    # A missing unit cost leaves cost, profit and margin empty while net is positive.
    assert (out[2]["net_revenue"], out[2]["total_cost"], out[2]["gross_profit"], out[2]["margin"]) == (
        D("27.0000"), None, None, None)


def test_calendar_attributes_of_new_year_2012(spark):
    row = spark.range(1).select(*calendar_columns(F.lit("2012-01-01").cast("date"))).first()
    assert (row["year"], row["iso_week"], row["day_name"], row["is_weekend"], row["date_key"]) == (
        2012, 52, "Domingo", True, 20120101)


def _territories(spark, rows):
    return spark.createDataFrame(rows, warehouse_schema("dim_territory"))


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    target = _territories(spark, [(1, 10, "North", "BR", "Sul"), (2, 20, "South", "AR", "Sur")])
    incoming = spark.createDataFrame([(10, "Norte", None, None), (30, "East", "CL", "Andes")],
                                     "territory_id bigint, territory_name string, country string, region string")
    merged = upsert(target, incoming, "territory_id", "territory_key",
                    ["territory_name", "country", "region"])
    rows = sorted(tuple(r) for r in merged.table.collect())
    assert rows == [(1, 10, "Norte", None, None), (2, 20, "South", "AR", "Sur"), (3, 30, "East", "CL", "Andes")]


def test_duplicate_incoming_key_fails_the_key_rule(spark):
    table = _territories(spark, [(1, 10, "North", "BR", "Sul"), (2, 10, "North", "BR", "Sul")])
    rules = TableRules("dim_territory", keys=[(["territory_id"], None)])
    with pytest.raises(ConstraintViolation):
        enforce(table, rules)


def test_violation_report_covers_each_rule(spark):
    parent = spark.createDataFrame([(1,)], "product_key bigint")
    fact = spark.createDataFrame(
        [(1, 1, "ok"), (1, 2, "x" * 11), (2, None, "ok")], "line_id bigint, product_key bigint, note string")
    rules = TableRules("fact_sales", keys=[(["line_id"], None)], not_null=["product_key"],
                       foreign_keys={"product_key": ("dim_product", "product_key")},
                       lengths={"note": 10})
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in violations(fact, rules, {"dim_product": parent}).collect()}
    assert got == {("line_id", "key"): 1, ("product_key", "not_null"): 1,
                   ("product_key", "foreign_key"): 1, ("note", "length"): 1}


def _products(spark, rows):
    return spark.createDataFrame(rows, warehouse_schema("dim_product"))


def _change(spark, pid, name, changed_at, valid_from):
    cols = [c for c in warehouse_schema("dim_product").fieldNames()
            if c not in ("product_key", "valid_to", "is_current")]
    values = {"product_id": pid, "product_name": name, "source_modified_at": changed_at,
              "valid_from": valid_from}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in warehouse_schema("dim_product")
                       if f.name in cols)
    return spark.createDataFrame([tuple(values.get(c) for c in cols)], schema)


def test_type2_history_grows_without_limit_and_replays_add_nothing(spark):
    dim = _products(spark, [])
    for day, name in ((1, "v1"), (2, "v2"), (3, "v3")):
        changed = datetime(2021, 1, day, 12)
        dim = scd2_merge(dim, _change(spark, 7, name, changed, date(2020, 1, 1)),
                         "product_id", "product_key", date(2021, 1, day + 1)).table.cache()
    again = scd2_merge(dim, _change(spark, 7, "v3", datetime(2021, 1, 3, 12), date(2020, 1, 1)),
                       "product_id", "product_key", date(2021, 1, 9))
    assert again.inserted.count() == 0
    rows = sorted((r["product_name"], r["is_current"], r["valid_to"]) for r in dim.collect())
    assert rows == [("v1", False, date(2021, 1, 3)), ("v2", False, date(2021, 1, 4)), ("v3", True, None)]
    assert len({r["product_key"] for r in dim.collect()}) == 3


def _star(spark, days_ago, orders, revenue, as_of):
    """One customer per entry: its orders all on one day, revenue spread evenly."""
    fact_rows, customers = [], []
    for i, (ago, n, total) in enumerate(zip(days_ago, orders, revenue), start=1):
        day = as_of - timedelta(days=ago)
        key = int(day.strftime("%Y%m%d"))
        for o in range(n):
            fact_rows.append((i * 100 + o, i, key, D(total) / n))
        customers.append((i, i, f"C{i}", "Individual", "BR"))
    fact = spark.createDataFrame(fact_rows, "order_id bigint, customer_key bigint, date_key bigint, "
                                            "net_revenue decimal(19,4)")
    dims = spark.createDataFrame(customers, "customer_key bigint, customer_id bigint, full_name string, "
                                            "customer_type string, country string").withColumn(
        "is_current", F.lit(True))
    dates = spark.createDataFrame(
        [(int((as_of - timedelta(days=a)).strftime("%Y%m%d")), as_of - timedelta(days=a)) for a in days_ago],
        "date_key bigint, full_date date")
    return fact, dims, dates


def test_customer_segments_have_inclusive_bounds(spark):
    as_of = date(2025, 7, 1)
    fact, dims, dates = _star(spark, [365, 366, 730, 731], [5, 5, 2, 2], ["10000", "10000", "10", "10"], as_of)
    got = {r["customer_id"]: (r["recency_days"], r["segment"])
           for r in kpis.customer_rfm(fact, dims, dates, as_of).collect()}
    assert got == {1: (365, "Premium"), 2: (366, "Recorrente"), 3: (730, "Recorrente"), 4: (731, "Ocasional")}


def test_quota_status_edges(spark):
    fact = spark.createDataFrame([(1, 20240101, D("80")), (2, 20240101, D("5")), (3, 20240101, D("80"))],
                                 "salesperson_key bigint, date_key bigint, net_revenue decimal(19,4)")
    reps = spark.createDataFrame([(1, "A", "T", D("100")), (2, "B", "T", D("0")), (3, "C", "T", None)],
                                 "salesperson_key bigint, full_name string, territory string, "
                                 "annual_quota decimal(19,4)").withColumn("is_current", F.lit(True))
    dates = spark.createDataFrame([(20240101, 2024)], "date_key bigint, year int")
    got = {r["salesperson"]: (r["attainment_pct"], r["status"])
           for r in kpis.quota_attainment(fact, reps, dates).collect()}
    assert got == {"A": (D("80.00"), "Próximo"), "B": (None, "Atingiu"), "C": (None, "Abaixo")}


def test_share_of_a_zero_revenue_year_is_null(spark):
    fact = spark.createDataFrame([(1, 20230101, 1, 1, D("0")), (1, 20240101, 2, 1, D("10"))],
                                 "territory_key bigint, date_key bigint, order_id bigint, quantity int, "
                                 "net_revenue decimal(19,4)")
    terr = spark.createDataFrame([(1, "R", "BR", "T")], "territory_key bigint, region string, country string, "
                                                        "territory_name string")
    dates = spark.createDataFrame([(20230101, 2023), (20240101, 2024)], "date_key bigint, year int")
    got = {r["year"]: r["share_pct"] for r in kpis.territory_revenue(fact, terr, dates).collect()}
    assert got == {2023: None, 2024: D("100.00")}


def test_top_products_cut_a_tie_by_name(spark):
    fact = spark.createDataFrame([(k, 1, D("10"), D("1")) for k in range(1, 13)],
                                 "product_key bigint, quantity int, net_revenue decimal(19,4), "
                                 "gross_profit decimal(19,4)")
    names = [f"P{k:02d}" for k in range(12, 0, -1)]
    products = spark.createDataFrame([(k, names[k - 1], "C", "S") for k in range(1, 13)],
                                     "product_key bigint, product_name string, category string, "
                                     "subcategory string").withColumn("is_current", F.lit(True))
    got = kpis.top_products(fact, products).collect()
    assert [r["product_name"] for r in got] == [f"P{k:02d}" for k in range(1, 11)]
    assert {r["rank"] for r in got} == {1}
