"""Reports on the landed change logs and on what a load would extract or drop.

All are single Spark plans: per-table aggregates, latest-state reductions and
key joins.  Nothing is collected except one-row aggregates.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.literals import ts_lit
from starloom.operators.state import latest_state
from starloom.plans import dimensions as D
from starloom.plans import facts as FCT
from starloom.schemas import (CHANGE_COLUMN, PROCESS_CUSTOMER, PROCESS_FACT, PROCESS_PRODUCT,
                              PROCESS_PROMOTION, PROCESS_SALESPERSON, PROCESS_TERRITORY,
                              SOURCE_COLUMNS, SOURCE_KEYS, SOURCE_TABLES)
from starloom.sources.landed import read_source, read_sources


def schema_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per declared column of every landed table: declared type, row count and null count.

    Reading enforces the declared schema, so a missing column or an
    unreadable type fails the job.  Each table is scanned once.
    """
    parts = []
    for t_index, table in enumerate(SOURCE_TABLES):
        df = read_source(spark, location, table)
        cols = SOURCE_COLUMNS[table]
        stats = F.array(*[
            F.struct(F.lit(c_index).alias("ord"), F.lit(c).alias("column_name"),
                     F.lit(type_name).alias("data_type"),
                     F.count_if(F.col(c).isNull()).alias("nulls"))
            for c_index, (c, type_name) in enumerate(cols)])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), stats.alias("_s"))
                     .select(F.lit(t_index).alias("t_ord"), F.lit(table).alias("table_name"),
                             "rows", F.explode("_s").alias("_s")))
    out = reduce(DataFrame.unionByName, parts)
    return (out.select("t_ord", "_s.ord", "table_name", "_s.column_name", "_s.data_type",
                       F.col("rows").cast("bigint").alias("rows"),
                       F.col("_s.nulls").cast("bigint").alias("nulls"))
            .orderBy("t_ord", "ord").drop("t_ord", "ord"))


def duplicate_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Per landed table: rows, distinct rows, extra whole-row copies, keys and captured versions.

    Rows are first grouped on every column (nulls compare equal), which both
    removes copies and shrinks the data before the distinct counts.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = read_source(spark, location, table)
        key = SOURCE_KEYS[table]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        versions = (F.count_distinct(key, CHANGE_COLUMN) if CHANGE_COLUMN in df.columns
                    else F.lit(None))
        parts.append(grouped.agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(key).alias("keys"), versions.alias("versions"))
            .select(F.lit(table).alias("table_name"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        F.col("keys").cast("bigint"), F.col("versions").cast("bigint"))


def order_detail_as_of(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """The order lines as they stood at ``as_of``: each line's newest row at or before it."""
    return latest_state(read_source(spark, location, "order_detail"), "salesorderdetailid", as_of)


def changed_order_lines(spark: SparkSession, location: str, mark: datetime,
                        as_of: datetime) -> DataFrame:
    """Lines whose line or header changed strictly after ``mark``, as seen at ``as_of``."""
    src = read_sources(spark, location, ["order_detail", "order_header"], visible_at=as_of)
    lines = FCT.changed_lines(src["order_detail"], src["order_header"], mark)
    return lines.select(F.col("salesorderdetailid").alias("line_id"),
                        F.col("salesorderid").alias("order_id"),
                        "line_modified", "header_modified", "change_time")


def process_extracts(src: dict[str, DataFrame], mark: datetime) -> dict[str, DataFrame]:
    """Per load process, the change times of the rows it would extract past ``mark``.

    Change times follow the loads: the dimension's own table, the latest of
    account, person and store for customers, the later of representative and
    person for salespeople, and the later of header and line for the fact.
    """
    after = ts_lit(mark)
    rows = {
        PROCESS_TERRITORY: D.territory_rows(src["sales_territory"]),
        PROCESS_PROMOTION: D.promotion_rows(src["special_offer"]),
        PROCESS_PRODUCT: D.product_rows(src["product"], src["product_subcategory"]),
        PROCESS_CUSTOMER: D.customer_rows(src["customer_account"], src["person"],
                                          src["retail_store"], src["contact_point"],
                                          src["sales_territory"], src["entity_address"],
                                          changed_after=mark),
        PROCESS_SALESPERSON: D.salesperson_rows(src["sales_person"], src["person"],
                                                src["sales_territory"]),
    }
    out = {p: df.select(F.col("source_modified_at").alias("change_time"))
           .filter(F.col("change_time") > after) for p, df in rows.items()}
    out[PROCESS_FACT] = FCT.changed_lines(src["order_detail"], src["order_header"], mark).select(
        "change_time")
    return out


def advance_marks(spark: SparkSession, location: str, mark: datetime,
                  run_ts: datetime) -> DataFrame:
    """New high-water mark of each process that starts from ``mark`` and runs at ``run_ts``.

    The mark becomes the greatest extracted change time and never falls
    back: with nothing extracted it stays at ``mark``.
    """
    src = read_sources(spark, location, visible_at=run_ts)
    parts = [df.agg(F.lit(p).alias("process"), F.max("change_time").alias("_max"),
                    F.count(F.lit(1)).alias("extracted"))
             for p, df in process_extracts(src, mark).items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "process",
        F.greatest(F.coalesce("_max", ts_lit(mark)), ts_lit(mark)).alias("watermark"),
        ts_lit(run_ts).alias("last_run_at"),
        F.col("extracted").cast("bigint"))


def line_measures_at(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """Per-line revenue, cost, profit, margin and allocations from the source states at ``as_of``.

    Lines need a header and a product state; customers are not checked.
    """
    src = read_sources(spark, location, ["order_detail", "order_header", "product"],
                       visible_at=as_of)
    lines = FCT.order_lines(src["order_detail"], src["order_header"])
    prod = latest_state(src["product"], "productid").select(
        F.col("productid").alias("_pid"), "standardcost")
    measured = FCT.line_measures(lines.join(prod, lines["productid"] == prod["_pid"], "inner"))
    return measured.select(
        F.col("salesorderdetailid").alias("line_id"), "gross_revenue", "net_revenue",
        "total_cost", "gross_profit", "margin",
        F.col("freight_allocated").alias("freight"), F.col("tax_allocated").alias("tax"))


def allocation_gaps(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """Per order: header freight and tax against the sum of their line allocations."""
    src = read_sources(spark, location, ["order_detail", "order_header"], visible_at=as_of)
    lines = FCT.line_measures(FCT.order_lines(src["order_detail"], src["order_header"])
                              .withColumn("standardcost", F.lit(None).cast("decimal(19,4)")))
    g = lines.groupBy(F.col("salesorderid").alias("order_id")).agg(
        F.first("subtotal").alias("subtotal"), F.first("freight").alias("freight"),
        F.first("taxamt").alias("taxamt"),
        F.sum("net_revenue").alias("line_net"),
        F.sum("freight_allocated").alias("freight_allocated"),
        F.sum("tax_allocated").alias("tax_allocated"))
    money = "decimal(19,4)"
    return g.select(
        "order_id", "subtotal", "freight", "taxamt",
        F.col("line_net").cast(money), F.col("freight_allocated").cast(money),
        F.col("tax_allocated").cast(money),
        (F.col("freight") - F.col("freight_allocated")).cast(money).alias("freight_gap"),
        (F.col("taxamt") - F.col("tax_allocated")).cast(money).alias("tax_gap"))


def subtotal_drift(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """Orders whose stored subtotal differs from the net revenue of their current lines."""
    src = read_sources(spark, location, ["order_detail", "order_header"], visible_at=as_of)
    lines = latest_state(src["order_detail"], "salesorderdetailid").withColumn(
        "standardcost", F.lit(None).cast("decimal(19,4)")).withColumns(
        {"freight": F.lit(None).cast("decimal(19,4)"), "taxamt": F.lit(None).cast("decimal(19,4)"),
         "subtotal": F.lit(None).cast("decimal(19,4)")})
    per_order = (FCT.line_measures(lines).groupBy(F.col("salesorderid").alias("_oid"))
                 .agg(F.sum("net_revenue").alias("_net")))
    headers = latest_state(src["order_header"], "salesorderid")
    j = headers.join(per_order, headers["salesorderid"] == per_order["_oid"], "left")
    line_net = F.coalesce(F.col("_net"), F.lit(0)).cast("decimal(19,4)")
    return (j.select(F.col("salesorderid").alias("order_id"), "orderdate", "subtotal",
                     line_net.alias("line_net"))
            .filter(F.col("subtotal") != F.col("line_net"))
            .withColumn("drift", (F.col("subtotal") - F.col("line_net")).cast("decimal(19,4)")))


def late_change_months(spark: SparkSession, location: str, mark: datetime,
                       as_of: datetime) -> DataFrame:
    """Order months holding lines changed after ``mark``, with how much of each month changed."""
    src = read_sources(spark, location, ["order_detail", "order_header"], visible_at=as_of)
    lines = FCT.order_lines(src["order_detail"], src["order_header"])
    changed = F.col("change_time") > ts_lit(mark)
    g = lines.groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month")).agg(
        F.count_if(changed).cast("bigint").alias("changed_lines"),
        F.count(F.lit(1)).cast("bigint").alias("month_lines"),
        F.count_distinct(F.when(changed, F.col("salesorderid"))).cast("bigint").alias("changed_orders"))
    return g.filter(F.col("changed_lines") > 0).orderBy("year", "month")


def orphan_lines(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """Current order lines the fact load must drop, with the first missing required link.

    The reasons, checked in order: no header state, unknown product, unknown
    customer.  Unknown offers and salespeople are not reasons: those lines
    load with a null link.
    """
    src = read_sources(spark, location, ["order_detail", "order_header", "product",
                                         "customer_account"], visible_at=as_of)
    d = latest_state(src["order_detail"], "salesorderdetailid")
    h = latest_state(src["order_header"], "salesorderid").select(
        F.col("salesorderid").alias("_hid"), F.col("customerid").alias("customer_id"))
    products = src["product"].select(F.col("productid").alias("_pid")).distinct()
    customers = (src["customer_account"].select(F.col("customerid").alias("_cid")).distinct()
                 .withColumn("_known_customer", F.lit(True)))
    j = (d.join(h, d["salesorderid"] == h["_hid"], "left")
         .join(products, d["productid"] == products["_pid"], "left")
         .join(customers, F.col("customer_id") == customers["_cid"], "left"))
    reason = (F.when(F.col("_hid").isNull(), F.lit("no_header"))
              .when(F.col("_pid").isNull(), F.lit("unknown_product"))
              .when(F.col("_known_customer").isNull(), F.lit("unknown_customer")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.col("salesorderdetailid").alias("line_id"),
                    F.col("salesorderid").alias("order_id"),
                    F.col("productid").alias("product_id"), "customer_id", "reason"))

