"""The order-line sales fact: change extraction, measures, key resolution and upsert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, month_key
from starloom.functions.exact import INT38, from_scaled, half_up_div, scaled_int
from starloom.functions.literals import ts_lit
from starloom.operators.keys import lookup_keys
from starloom.operators.state import change_time, latest_state
from starloom.schemas import EPOCH, FACT_UPDATE_COLUMNS, WAREHOUSE_COLUMNS
from starloom.sources.files import written

UPDATE_COLUMNS = FACT_UPDATE_COLUMNS

_HEADER_COLUMNS = ["orderdate", "customerid", "salespersonid", "territoryid", "subtotal",
                   "taxamt", "freight"]


def newest_lines(order_detail: DataFrame) -> DataFrame:
    """The newest version of every line, dealt by order, so that lines meet their headers where they are.

    Nearly all lines stay in their order, so its versions lie together.  Lines whose
    versions name several orders, or none, are found from the ids alone and reduced apart.
    """
    line, order = "salesorderdetailid", "salesorderid"
    named = F.coalesce(order, F.lit(-2**63))
    moved = written(order_detail.groupBy(line).agg(F.min(named).alias("first"), F.max(named).alias("last"))
                    .where("first < last").select(F.col(line).alias("_moved")), "moved-lines")
    newest = latest_state(order_detail.repartition(order), [order, line])
    if moved.isEmpty():
        return newest
    among = F.col(line).eqNullSafe(F.col("_moved"))
    return newest.join(moved, among, "left_anti").unionByName(latest_state(order_detail.join(moved, among, "left_semi"), line))


def order_lines(order_detail: DataFrame, order_header: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Current order lines joined to their current header; lines without one are left out.

    Both inputs must already be limited to what is visible at the run time.
    ``line_modified`` and ``header_modified`` keep both change times and
    ``change_time`` is the later of the two.  With ``dims`` the headers bring
    their links along (see ``link_orders``).
    """
    d = newest_lines(order_detail).withColumnRenamed("modifieddate", "line_modified")
    h = latest_state(order_header, "salesorderid").select(
        F.col("salesorderid").alias("_hid"), *_HEADER_COLUMNS,
        F.col("modifieddate").alias("header_modified"))
    if dims is not None:
        # Customers are too many to send to every task, so only the order's id goes to its customer and back.
        buyers = latest_state(order_header.select("salesorderid", "customerid", "modifieddate"), "salesorderid")
        buyers = link_customers(buyers.drop("modifieddate"), dims).select(F.col("salesorderid").alias("_bought"), "customer_key")
        h = link_orders(h.join(buyers, h["_hid"] == F.col("_bought"), "left").drop("_bought"), dims)
    j = d.join(h, d["salesorderid"] == h["_hid"], "inner").drop("_hid")
    return j.withColumn("change_time", change_time(F.col("line_modified"), F.col("header_modified")))


def touched_lines(order_detail: DataFrame, order_header: DataFrame, mark: datetime) -> DataFrame:
    """Line and order ids with a line or header row captured strictly after ``mark``.

    A key's latest state is newer than the mark exactly when some captured
    row of it is, so the mark is applied as a plain filter that Parquet
    pushes into the scan.  The ids are written, so Spark knows how few they are
    and filters the history where it is read instead of shuffling it.
    """
    after = ts_lit(mark)
    ids = ["salesorderdetailid", "salesorderid"]
    touched_orders = written(order_header.filter(F.col("modifieddate") > after)
                             .select("salesorderid").distinct(), "touched-orders")
    return written(order_detail.filter(F.col("modifieddate") > after).select(*ids)
                   .unionByName(order_detail.join(touched_orders, "salesorderid", "left_semi").select(*ids))
                   .distinct(), "touched-lines")


def changed_lines(order_detail: DataFrame, order_header: DataFrame, mark: datetime,
                  dims: dict[str, DataFrame] | None = None, touched: DataFrame | None = None) -> DataFrame:
    """Order lines whose line or header changed strictly after ``mark``.

    Only lines touched since then are reduced to their latest state; callers that
    have their ids pass them as ``touched``.  ``dims`` as in ``order_lines``.
    """
    if mark > EPOCH:
        touched = touched_lines(order_detail, order_header, mark) if touched is None else touched
        order_detail = order_detail.join(touched, "salesorderdetailid", "left_semi")
        order_header = order_header.join(touched, "salesorderid", "left_semi")
    return order_lines(order_detail, order_header, dims).filter(F.col("change_time") > ts_lit(mark))


def _exact_net() -> Column:
    """Net revenue of a line in units of 10^-8."""
    return (F.col("orderqty").cast(INT38) * scaled_int(F.col("unitprice"), 4)
            * (F.lit(10000) - scaled_int(F.col("unitpricediscount"), 4)))


def profit_measures(lines: DataFrame) -> DataFrame:
    """Add exact revenue, cost, profit and margin.

    Inputs: ``orderqty``, ``unitprice``, ``unitpricediscount`` (a rate) and
    ``standardcost``.  Every measure is computed from unrounded values on scaled
    integers and rounded once to 4 places, halves away from zero.  A null input
    gives a null measure, except that the margin is 0 whenever net ≤ 0.
    """
    qty = F.col("orderqty").cast(INT38)
    gross4 = qty * scaled_int(F.col("unitprice"), 4)
    net8 = _exact_net()
    cost4 = qty * scaled_int(F.col("standardcost"), 4)
    profit8 = net8 - cost4 * F.lit(10000)
    margin = (F.when(net8.isNull(), F.lit(None))
              .when(net8 > 0, from_scaled(half_up_div((profit8 * F.lit(10000)).cast(INT38), net8), 4, 10))
              .otherwise(F.lit(0)))
    return lines.withColumns({
        "gross_revenue": from_scaled(gross4, 4, 19),
        "net_revenue": from_scaled(half_up_div(net8.cast(INT38), F.lit(10000).cast(INT38)), 4, 19),
        "total_cost": from_scaled(cost4, 4, 19),
        "gross_profit": from_scaled(half_up_div(profit8.cast(INT38), F.lit(10000).cast(INT38)), 4, 19),
        "margin": margin.cast("decimal(10,4)"),
    })


def line_measures(lines: DataFrame) -> DataFrame:
    """Add the measures of ``profit_measures`` and the allocated freight and tax.

    Freight and tax are spread as header amount (``freight``, ``taxamt``) ÷ stored
    ``subtotal`` × line net, with no remainder correction, and are null when the
    subtotal is 0.
    """
    net8 = _exact_net()

    def allocated(amount: str) -> Column:
        num = (scaled_int(F.col(amount), 4) * net8).cast(INT38)
        den = (scaled_int(F.col("subtotal"), 4) * F.lit(10000)).cast(INT38)
        return from_scaled(half_up_div(num, den), 4, 19)

    return profit_measures(lines).withColumns({"freight_allocated": allocated("freight"), "tax_allocated": allocated("taxamt")})


def with_product_cost(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Attach the current source product's standard cost (null for unknown products)."""
    cost = latest_state(product, "productid").select(
        F.col("productid").alias("_cost_pid"), "standardcost")
    return lines.join(cost, lines["productid"] == cost["_cost_pid"], "left").drop("_cost_pid")


def link_customers(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve the current version of each order's customer, null where unknown."""
    return lookup_keys(orders, dims["dim_customer"], "customerid", "customer_id", "customer_key",
                       required=False, current_only=True)


def link_orders(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve the links that all lines of an order share: customer, salesperson and territory, null where unknown.

    There are fewer orders than lines, so this is cheapest before their join.
    """
    r = orders if "customer_key" in orders.columns else link_customers(orders, dims)
    r = lookup_keys(r, dims["dim_salesperson"], "salespersonid", "salesperson_id",
                    "salesperson_key", required=False, current_only=True)
    return lookup_keys(r, dims["dim_territory"], "territoryid", "territory_id", "territory_key",
                       required=False)


def link_lines(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve the six dimension links of changed lines and name the fact's ids, day and month.

    Product and customer are required: lines without a current version are
    dropped.  Salesperson, territory and promotion are optional and give a
    null key.  The date link is the order day's smart key.  Spark broadcasts
    the dimensions that are small when read; adaptive execution splits a
    customer that owns a large share of the lines.
    """
    r = lines if "territory_key" in lines.columns else link_orders(lines, dims)
    r = lookup_keys(r.where("customer_key IS NOT NULL"), dims["dim_product"], "productid", "product_id", "product_key",
                    required=True, current_only=True)
    r = lookup_keys(r, dims["dim_promotion"], "specialofferid", "promotion_id", "promotion_key",
                    required=False)
    day = F.to_date("orderdate")
    return (r.withColumnsRenamed({"salesorderid": "order_id", "salesorderdetailid": "line_id"})
            .withColumns({"date_key": date_key(day), "order_month": month_key(day)}))


def fact_rows(linked: DataFrame) -> DataFrame:
    """Linked lines with their measures as fact rows."""
    return line_measures(linked).select(
        "order_id", "line_id", "date_key",
        "product_key", "customer_key", "salesperson_key", "territory_key", "promotion_key",
        F.col("orderqty").alias("quantity"),
        F.col("unitprice").alias("unit_price"),
        F.col("unitpricediscount").cast("decimal(19,4)").alias("discount_rate"),
        F.col("standardcost").alias("standard_cost"),
        "gross_revenue", "net_revenue", "total_cost", "gross_profit", "margin",
        F.col("freight_allocated").alias("freight"),
        F.col("tax_allocated").alias("tax"),
        "order_month",
    )


def new_rows(incoming: DataFrame, run_ts: datetime) -> DataFrame:
    """Fact rows as a load at ``run_ts`` inserts them."""
    now = ts_lit(run_ts)
    return incoming.withColumns({"sale_key": F.col("line_id"), "loaded_at": now, "updated_at": now})


def merged_rows(stored: DataFrame, incoming: DataFrame, update_cols: list[str] | None = None) -> DataFrame:
    """Stored fact rows with the ``new_rows`` of a load, and in ``change`` whether each is ``inserted`` or ``updated``.

    New lines are inserted whole.  A fact row's surrogate key is its source line
    id, unique and never reused, so no central numbering is needed.  Lines
    already stored take over ``update_cols`` only, so a stored row never moves and
    its links, discount rate, unit cost, freight and tax stay.  Both sides meet
    once, by line id.
    """
    update_cols = update_cols or UPDATE_COLUMNS
    new = incoming.select(*[F.col(c).alias(f"_new_{c}") for c in stored.columns])
    added, known = F.col("line_id").isNull(), F.col("_new_line_id").isNotNull()
    return stored.join(new, F.col("line_id") == F.col("_new_line_id"), "full").select(
        *[F.when(known if c in update_cols else added, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in stored.columns],
        F.when(added, "inserted").when(known, "updated").alias("change"))
