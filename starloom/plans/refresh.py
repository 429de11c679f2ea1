"""The daily warehouse refresh: setup, six dimensions, then the fact.

One call loads everything that changed since each process's high-water mark.
Each table is written to an unpublished location, checked against its rules
and only then published; a violation raises and publishes nothing.  All
marks move together at the very end, from the rows each process extracted,
so a refresh that stops midway can simply be started again: dimension
versions that were already applied are recognised by their source change
time and not added twice, and the fact upsert is idempotent.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import month_key
from starloom.functions.literals import ts_lit
from starloom.operators.constraints import TableRules, enforce
from starloom.plans import dimensions as D
from starloom.plans import facts as FCT
from starloom.schemas import (DIMENSIONS, EPOCH, PROCESS_CUSTOMER, PROCESS_DATE, PROCESS_FACT,
                              PROCESS_PRODUCT, PROCESS_PROMOTION, PROCESS_SALESPERSON,
                              PARTED_DIMENSIONS, PROCESS_TERRITORY, PROCESSES, warehouse_schema)
from starloom.sources.landed import read_sources
from starloom.sources.warehouse import FACT, Warehouse, dealt_by_month

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    start = time.perf_counter()
    yield
    log.info("%s took %.2fs", name, time.perf_counter() - start)


_DIM_LENGTHS = {
    "dim_date": {"month_name": 20, "day_name": 10},
    "dim_territory": {"territory_name": 100, "country": 10, "region": 100},
    "dim_promotion": {"description": 255, "discount_type": 100, "category": 100},
    "dim_product": {"product_name": 100, "product_number": 50, "color": 30, "size": 10,
                    "subcategory": 100, "category": 100, "product_class": 10,
                    "product_line": 10},
    "dim_customer": {"full_name": 200, "customer_type": 20, "store_name": 100, "email": 100,
                     "phone": 25, "territory": 100, "region": 100, "country": 10,
                     "state": 100, "city": 100, "postal_code": 20},
    "dim_salesperson": {"full_name": 200, "job_title": 100, "territory": 100, "region": 100,
                        "country": 10},
    "load_state": {"process": 50, "status": 20},
}


def table_rules() -> dict[str, TableRules]:
    """Key, not-null, foreign-key and string-length rules of the eight warehouse tables."""
    current = "is_current"
    return {
        "dim_date": TableRules(
            "dim_date", keys=[(["date_key"], None), (["full_date"], None)],
            not_null=["date_key", "full_date", "year", "quarter", "month", "month_name",
                      "iso_week", "day", "day_name", "is_weekend"],
            lengths=_DIM_LENGTHS["dim_date"]),
        "dim_territory": TableRules(
            "dim_territory", keys=[(["territory_key"], None), (["territory_id"], None)],
            not_null=["territory_key", "territory_id", "territory_name"],
            lengths=_DIM_LENGTHS["dim_territory"]),
        "dim_promotion": TableRules(
            "dim_promotion", keys=[(["promotion_key"], None), (["promotion_id"], None)],
            not_null=["promotion_key", "promotion_id"], lengths=_DIM_LENGTHS["dim_promotion"]),
        "dim_product": TableRules(
            "dim_product", keys=[(["product_key"], None), (["product_id"], current)],
            not_null=["product_key", "product_id", "product_name"],
            lengths=_DIM_LENGTHS["dim_product"]),
        "dim_customer": TableRules(
            "dim_customer", keys=[(["customer_key"], None), (["customer_id"], current)],
            not_null=["customer_key", "customer_id"], lengths=_DIM_LENGTHS["dim_customer"]),
        "dim_salesperson": TableRules(
            "dim_salesperson", keys=[(["salesperson_key"], None), (["salesperson_id"], current)],
            not_null=["salesperson_key", "salesperson_id"],
            lengths=_DIM_LENGTHS["dim_salesperson"]),
        "fact_sales": TableRules(
            "fact_sales", keys=[(["sale_key"], None), (["line_id"], None)],
            not_null=["sale_key", "order_id", "line_id", "date_key", "product_key",
                      "customer_key", "quantity", "unit_price", "discount_rate",
                      "gross_revenue", "net_revenue"],
            foreign_keys={"date_key": ("dim_date", "date_key"),
                          "product_key": ("dim_product", "product_key"),
                          "customer_key": ("dim_customer", "customer_key"),
                          "salesperson_key": ("dim_salesperson", "salesperson_key"),
                          "territory_key": ("dim_territory", "territory_key"),
                          "promotion_key": ("dim_promotion", "promotion_key")}),
        "load_state": TableRules(
            "load_state", keys=[(["process"], None)], not_null=["process"],
            lengths=_DIM_LENGTHS["load_state"]),
    }


def setup_warehouse(wh: Warehouse) -> None:
    """Seed one state row per process that lacks one; existing marks stay.

    All eight tables exist afterwards, empty before their first load, so other
    readers of the warehouse folder find them.
    """
    spark = wh.spark
    written = {}
    for table in [*DIMENSIONS, FACT]:
        if not wh.exists(table):
            written[f"{table}@0" if table == FACT or table in PARTED_DIMENSIONS else table], _ = wh.stage_snapshot(
                table, spark.createDataFrame([], warehouse_schema(table)))
    state = wh.read("load_state")
    known = {r["process"] for r in state.select("process").collect()}
    missing = [p for p in PROCESSES if p not in known]
    if missing:
        seed = spark.createDataFrame(
            [(p, EPOCH, EPOCH, 0, 0, "OK", None) for p in missing], warehouse_schema("load_state"))
        written["load_state"], _ = wh.stage_snapshot("load_state", state.unionByName(seed))
    if written:
        wh.commit_many(written)


@dataclass
class ProcessOutcome:
    process: str
    new_mark: datetime | None
    inserted: int
    updated: int
    message: str | None = None


def _publish_dimension(wh: Warehouse, table: str, load: D.DimensionLoad,
                       rules: TableRules | None) -> tuple[int, int]:
    inserted = load.inserted.count()
    updated = load.updated_keys.count()
    if (inserted or updated) and table in PARTED_DIMENSIONS:
        schema = warehouse_schema(table)
        parts = wh.stage_changed_parts(table, schema, PARTED_DIMENSIONS[table], load.inserted, load.contents)
        if rules:
            # Versions of a key share a part and new surrogate keys follow all old ones, so the parts suffice.
            enforce(wh.read_table(table, schema, parts), rules)
        wh.commit_many(parts)
    elif inserted or updated:
        path, staged = wh.stage_snapshot(table, load.table)
        if rules:
            enforce(staged, rules)
        wh.commit(table, path)
    return inserted, updated


def _extracted_mark(extracted: DataFrame) -> datetime | None:
    return extracted.agg(F.max("source_modified_at")).first()[0]


def _run_dimension(wh: Warehouse, process: str, table: str, load_fn, rules: TableRules | None,
                   moves_mark: bool = True) -> ProcessOutcome:
    """Load, check and publish one dimension; returns its counts and new mark."""
    with _step(table):
        load = load_fn(wh.read(table))
        extracted = load.extracted.persist(StorageLevel.MEMORY_AND_DISK)
        ins, upd = _publish_dimension(wh, table, load, rules)
        mark = _extracted_mark(extracted) if moves_mark else None
        extracted.unpersist()
    return ProcessOutcome(process, mark, ins, upd)


def refresh_warehouse(spark: SparkSession, source_location: str, warehouse_root: str,
                      run_ts: datetime, stop_after_dimensions: bool = False,
                      checked: bool = True) -> DataFrame:
    """Run one daily refresh at ``run_ts`` and return the load-state table after it.

    The run sees source rows changed at or before ``run_ts``.  With
    ``stop_after_dimensions`` the run ends after publishing the dimensions,
    before the fact and before any mark moves (used to rehearse restarts).
    Without ``checked`` tables are published even if they break their rules,
    so that all violations can be reported.
    """
    wh = Warehouse(spark, warehouse_root)
    with _step("setup"):
        setup_warehouse(wh)
    rules = table_rules() if checked else {}
    state = {r["process"]: r for r in wh.read("load_state").collect()}
    marks = {p: state[p]["watermark"] for p in PROCESSES}
    run_date = run_ts.date()
    src = read_sources(spark, source_location, visible_at=run_ts)
    outcomes: dict[str, ProcessOutcome] = {}

    dimension_loads = [
        (PROCESS_DATE, "dim_date",
         lambda t: D.load_calendar(t, src["order_header"])),
        (PROCESS_TERRITORY, "dim_territory",
         lambda t: D.load_territory(t, src["sales_territory"], marks[PROCESS_TERRITORY])),
        (PROCESS_PROMOTION, "dim_promotion",
         lambda t: D.load_promotion(t, src["special_offer"], marks[PROCESS_PROMOTION])),
        (PROCESS_PRODUCT, "dim_product",
         lambda t: D.load_product(t, src["product"], src["product_subcategory"],
                                  marks[PROCESS_PRODUCT], run_date)),
        (PROCESS_CUSTOMER, "dim_customer",
         lambda t: D.load_customer(t, src, marks[PROCESS_CUSTOMER], run_date)),
        (PROCESS_SALESPERSON, "dim_salesperson",
         lambda t: D.load_salesperson(t, src, marks[PROCESS_SALESPERSON], run_date)),
    ]
    # The six dimensions are independent of each other and run side by side.
    with ThreadPoolExecutor(max_workers=len(dimension_loads)) as pool:
        futures = {process: pool.submit(_run_dimension, wh, process, table, load_fn, rules.get(table),
                                        process != PROCESS_DATE)
                   for process, table, load_fn in dimension_loads}
        for process, future in futures.items():
            outcomes[process] = future.result()

    if stop_after_dimensions:
        return wh.read("load_state")

    with _step("fact_sales"):
        outcomes[PROCESS_FACT] = load_fact(wh, src, marks[PROCESS_FACT], run_ts, rules)
    with _step("load_state"):
        return _advance_marks(wh, state, outcomes, run_ts)


def _months_of(src: dict[str, DataFrame], touched: DataFrame) -> list[int]:
    """Order months that any captured version of the touched lines' headers names (bounded by the calendar)."""
    named = src["order_header"].join(touched, "salesorderid", "left_semi")
    return [r["m"] for r in named.select(month_key(F.to_date("orderdate")).alias("m")).distinct().collect()]


def load_fact(wh: Warehouse, src: dict[str, DataFrame], mark: datetime,
              run_ts: datetime, rules: dict[str, TableRules]) -> ProcessOutcome:
    """Load the order lines changed since ``mark`` into the fact and report counts and the new mark.

    The lines are linked, merged and written in one pass, which also counts them, and
    checked as stored.  Only the months that gain or change a line are published anew, all at once.
    """
    dims = {t: wh.read(t) for t in DIMENSIONS}
    touched = FCT.touched_lines(src["order_detail"], src["order_header"], mark) if mark > EPOCH else None
    if touched is not None and touched.isEmpty():
        return ProcessOutcome(PROCESS_FACT, None, 0, 0)
    lines = FCT.changed_lines(src["order_detail"], src["order_header"], mark, dims, touched)
    totals = [F.max("change_time").alias("mark"), F.count(F.lit(1)).alias("n")]
    extracted = Observation()
    linked = FCT.link_lines(FCT.with_product_cost(lines.observe(extracted, *totals), src["product"]), dims)
    with _step("fact write"):
        if wh.has_facts():
            months, inserted, updated = _merge_lines(wh, linked, None if touched is None else _months_of(src, touched), run_ts)
        else:
            months = wh.stage_fact_months(FCT.new_rows(FCT.fact_rows(dealt_by_month(linked)), run_ts))
            inserted, updated = wh.read_table(FACT, warehouse_schema(FACT), months).count(), 0
    # Spark skips the extraction, and does not count it, when it finds that no line can come out of the joins.
    stats = extracted.get if inserted or updated else lines.agg(*totals).first().asDict()
    with _step("fact checks"):
        written = wh.read_table(FACT, warehouse_schema(FACT), months).where(F.col("updated_at") == ts_lit(run_ts))
        if rules and months:
            enforce(written, rules["fact_sales"], parents=dims)
        changed = {f"{FACT}@{row[0]}" for row in written.select("order_month").distinct().collect()}
    if changed:
        wh.commit_many({month: path for month, path in months.items() if month in changed})
    dropped = stats["n"] - inserted - updated
    message = f"{dropped} changed lines dropped for a missing product or customer" if dropped else None
    return ProcessOutcome(PROCESS_FACT, stats["mark"], inserted, updated, message)


def _merge_lines(wh: Warehouse, linked: DataFrame, months: list[int] | None, run_ts: datetime) -> tuple[dict[str, str], int, int]:
    """Write the months of a filled fact with their new and changed lines; returns what to commit and the numbers of both."""
    counts = Observation()
    # Measures follow from the linked columns, so they are computed where the lines meet the stored rows.
    incoming = FCT.new_rows(FCT.fact_rows(linked.repartition("line_id")), run_ts)
    merged = FCT.merged_rows(wh.read_fact_months(months), incoming)
    staged = wh.stage_fact_months(dealt_by_month(merged.observe(
        counts, *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "updated")])))
    return staged, counts.get["inserted"], counts.get["updated"]


def _advance_marks(wh: Warehouse, state: dict, outcomes: dict[str, ProcessOutcome],
                   run_ts: datetime) -> DataFrame:
    """Publish the new load state: marks never fall; run time and counts are recorded."""
    rows = []
    for p in PROCESSES:
        old = state[p]
        out = outcomes[p]
        mark = old["watermark"]
        if out.new_mark is not None and out.new_mark > mark:
            mark = out.new_mark
        rows.append((p, run_ts, mark, out.inserted, out.updated, "OK", out.message))
    new_state = wh.spark.createDataFrame(rows, warehouse_schema("load_state"))
    path, staged = wh.stage_snapshot("load_state", new_state)
    enforce(staged, table_rules()["load_state"])
    wh.commit("load_state", path)
    return wh.read("load_state")
