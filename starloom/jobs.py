"""Runnable jobs: each takes a Spark session and the folder of landed source tables.

Jobs that report on the warehouse first make sure a warehouse loaded by a
full refresh at the report time exists in the shared scratch folder
(``spark.checkpoint.dir``), building it once and reusing it afterwards.  The
report time and the other parameters are the packaged defaults below; the
functions in ``starloom.plans`` take them as arguments for other uses.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import violations
from starloom.plans import (analytics, approx, audits, baskets, cube, customer_reports, erasure, growth, history, integrity, kpis,
                            repair, rollback, sale_terms, summaries, views)
from starloom.plans.refresh import refresh_warehouse, setup_warehouse, table_rules
from starloom.schemas import DIMENSIONS, SCD2_DIMENSIONS, SOURCE_TABLES, WAREHOUSE_COLUMNS, warehouse_schema
from starloom.session import ensure_checkpoint_dir
from starloom.sources import files
from starloom.sources.landed import read_sources, table_path
from starloom.sources.warehouse import FACT, Warehouse
from starloom.streaming import customers, marks, order_lines
from starloom.streaming.sources import landed_stream, run_until_caught_up

# Packaged parameters of the jobs.
REPORT_TIME = datetime(2026, 1, 1)          # run time of the daily refresh the reports read
FIRST_RUN_TIME = datetime(2024, 1, 1)       # first of two refreshes in the incremental jobs
MONTH_BEFORE_TIME = datetime(2025, 12, 1)   # first run of the report renewal
NEXT_DAY_TIME = datetime(2026, 1, 2)        # rerun time of the no-change refresh
ACTIVE_SINCE = datetime(2024, 1, 2)         # customers without orders or changes since then are inactive
RFM_AS_OF = date(2025, 7, 1)                # reference date of the customer scoring
STATE_AS_OF = datetime(2024, 1, 1)          # time of the order-line state reconstruction
CHANGE_MARK = datetime(2025, 1, 1)          # mark of the changed-lines extract
LATE_CHANGE_MARK = datetime(2025, 7, 1)     # mark of the late-change month report
ADVANCE_FROM_MARK = datetime(2025, 6, 1)    # starting mark of the mark-advance report

# Bump when the stored layout or load rules change, so older warehouses are not reused.
WAREHOUSE_FORMAT = "3"


def _built(spark: SparkSession, source_dir: str, label: str, build: Callable[[str], object]) -> str:
    """The folder that ``build`` filled from the source tables as they are now.

    Its name depends on every source file's path, size and modification time,
    so changed sources are loaded anew.  Each build works in a folder of its own
    and is moved into place when complete; sessions that build at the same time
    never mix, and a build that stopped is never read.
    """
    sources = files.fingerprint(spark, [table_path(source_dir, name) for name in SOURCE_TABLES])
    digest = hashlib.sha256(f"{sources}|{label}|{WAREHOUSE_FORMAT}".encode()).hexdigest()[:16]
    root = f"{ensure_checkpoint_dir(spark)}/starloom/{digest}"
    if not files.exists(spark, root):
        own = f"{root}.{uuid.uuid4().hex[:8]}"
        build(own)
        if files.exists(spark, root):
            return own
        files.rename(spark, own, root)
    return root


def prepared_warehouse(spark: SparkSession, source_dir: str,
                       run_ts: datetime = REPORT_TIME) -> Warehouse:
    """A warehouse loaded from empty by one full refresh at ``run_ts`` (built once, then reused)."""
    return Warehouse(spark, _built(spark, source_dir, f"full@{run_ts.isoformat()}",
                                   lambda root: refresh_warehouse(spark, source_dir, root, run_ts)))


# ---------------------------------------------------------------- KPI reports
def kpi_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per month with the change from the previous month present."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.monthly_revenue(wh.read(FACT), wh.read("dim_date"))


def kpi_average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and revenue per order per month."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.average_order_value(wh.read(FACT), wh.read("dim_date"))


def kpi_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per category and subcategory."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.category_margin(wh.read(FACT), wh.read("dim_product"))


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product-name groups with the most revenue."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.top_products(wh.read(FACT), wh.read("dim_product"))


def kpi_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue against quota per salesperson."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.quota_attainment(wh.read(FACT), wh.read("dim_salesperson"), wh.read("dim_date"))


def kpi_territory_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and revenue per territory and year with the share of the year."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.territory_revenue(wh.read(FACT), wh.read("dim_territory"), wh.read("dim_date"))


def kpi_discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion: mean rate, orders, quantity, gross, net and discount given."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.discount_impact(wh.read(FACT), wh.read("dim_promotion"))


def kpi_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year with growth over the previous year present."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.yearly_growth(wh.read(FACT), wh.read("dim_date"))


def kpi_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency, value and segment per customer."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.customer_rfm(wh.read(FACT), wh.read("dim_customer"), wh.read("dim_date"), RFM_AS_OF)


def kpi_quarterly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly figures with share of year and seasonality index."""
    wh = prepared_warehouse(spark, source_dir)
    return kpis.quarterly_seasonality(wh.read(FACT), wh.read("dim_date"))


# ---------------------------------------------------------------- loads
def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in ["dim_date", "dim_territory", "dim_promotion", "dim_product",
                                    "dim_customer", "dim_salesperson"]}


def sales_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact after a full refresh, with natural ids in place of links."""
    wh = prepared_warehouse(spark, source_dir)
    return views.fact_with_natural_ids(wh.read(FACT), _dims(wh))


def _current(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.filter(F.col("is_current")).select(*columns)


def calendar_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily calendar covering the order period."""
    return prepared_warehouse(spark, source_dir).read("dim_date")


def territory_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 1 territory dimension."""
    return prepared_warehouse(spark, source_dir).read("dim_territory")


def promotion_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The promotion dimension."""
    return prepared_warehouse(spark, source_dir).read("dim_promotion")


def product_dimension_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of the Type 2 product dimension."""
    wh = prepared_warehouse(spark, source_dir)
    return _current(wh.read("dim_product"), DIMENSION_OUTPUT["dim_product"])


def customer_dimension_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of the Type 2 customer dimension."""
    wh = prepared_warehouse(spark, source_dir)
    return _current(wh.read("dim_customer"), DIMENSION_OUTPUT["dim_customer"])


def salesperson_dimension_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of the Type 2 salesperson dimension."""
    wh = prepared_warehouse(spark, source_dir)
    return _current(wh.read("dim_salesperson"), DIMENSION_OUTPUT["dim_salesperson"])


# Published columns of the Type 2 dimensions (the applied source change time is internal).
DIMENSION_OUTPUT = {t: [c for c, _ in WAREHOUSE_COLUMNS[t] if c != "source_modified_at"]
                    for t in ["dim_product", "dim_customer", "dim_salesperson"]}

def _load_state(wh: Warehouse) -> DataFrame:
    return wh.read("load_state").select("process", "last_run_at", "watermark", F.col("rows_inserted").cast("int"),
                                        F.col("rows_updated").cast("int"), "status")


def full_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load state after one complete refresh from an empty warehouse."""
    return _load_state(prepared_warehouse(spark, source_dir))


# ---------------------------------------------------------------- source audits
def source_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared type, row count and null count of every landed column."""
    return audits.schema_profile(spark, source_dir)


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row copies and captured versions per landed table."""
    return audits.duplicate_deliveries(spark, source_dir)


def source_state_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines as they stood at the packaged state time."""
    return audits.order_detail_as_of(spark, source_dir, STATE_AS_OF)


def changed_order_lines_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines changed after the packaged mark, as seen at the report time."""
    return audits.changed_order_lines(spark, source_dir, CHANGE_MARK, REPORT_TIME)


def load_state_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each process's mark advanced from the packaged starting mark at the report time."""
    return audits.advance_marks(spark, source_dir, ADVANCE_FROM_MARK, REPORT_TIME)


def order_line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-line revenue, cost, profit, margin and allocations at the report time."""
    return audits.line_measures_at(spark, source_dir, REPORT_TIME)


def freight_tax_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, how far line allocations miss the header's freight and tax."""
    return audits.allocation_gaps(spark, source_dir, REPORT_TIME)


def subtotal_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored subtotal differs from their lines' net revenue."""
    return audits.subtotal_drift(spark, source_dir, REPORT_TIME)


def late_change_month_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order months an incremental load from the packaged mark must rewrite."""
    return audits.late_change_months(spark, source_dir, LATE_CHANGE_MARK, REPORT_TIME)


def orphan_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the fact load drops, written as a quarantine table and read back."""
    wh = prepared_warehouse(spark, source_dir)
    path = f"{wh.root}/quarantine/order_lines-{REPORT_TIME:%Y%m%d%H%M%S}"
    orphans = audits.orphan_lines(spark, source_dir, REPORT_TIME)
    orphans.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def constraint_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule that the eight warehouse tables break, with its number of violations.

    The tables are loaded without the check that normally stops a load at the
    first table with a violation.
    """
    wh = Warehouse(spark, _built(spark, source_dir, f"unchecked@{REPORT_TIME}",
                                 lambda root: refresh_warehouse(spark, source_dir, root, REPORT_TIME, checked=False)))
    dims = _dims(wh)
    rules = table_rules()
    tables = dict(dims, fact_sales=wh.read(FACT), load_state=wh.read("load_state"))
    parts = [violations(tables[t], rules[t], parents=dims) for t in rules]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- multi-run loads
def _first_run_time(wh: Warehouse) -> datetime | None:
    if not wh.exists("load_state"):
        return None
    return min(r["last_run_at"] for r in wh.read("load_state").collect())


def run_refreshes(spark: SparkSession, source_dir: str, root: str, run_times: list[datetime],
                  stop_before_last_fact: bool = False) -> Warehouse:
    """Bring the warehouse at ``root`` through refreshes at ``run_times`` in order.

    Runs already recorded in the load state are not repeated; a run that
    stopped before moving the marks is simply run again, which is safe.
    With ``stop_before_last_fact`` the last run first stops after writing the
    dimensions and is then started again, as after an interruption.
    """
    for i, run_ts in enumerate(run_times):
        wh = Warehouse(spark, root)
        done = _first_run_time(wh)
        if done is not None and done >= run_ts:
            continue
        if stop_before_last_fact and i == len(run_times) - 1:
            refresh_warehouse(spark, source_dir, root, run_ts, stop_after_dimensions=True)
        refresh_warehouse(spark, source_dir, root, run_ts)
    return Warehouse(spark, root)


def incremental_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse loaded at the first run time and then incrementally at the report time."""
    return Warehouse(spark, _built(
        spark, source_dir, f"incremental@{FIRST_RUN_TIME}|{REPORT_TIME}",
        lambda root: run_refreshes(spark, source_dir, root, [FIRST_RUN_TIME, REPORT_TIME])))


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after two refreshes, the second loading only changes, with audit times."""
    wh = incremental_warehouse(spark, source_dir)
    return views.fact_with_natural_ids(wh.read(FACT), _dims(wh), audit=True)


def refresh_replay_no_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load state after a refresh rerun the next day over unchanged sources."""
    wh = Warehouse(spark, _built(
        spark, source_dir, f"replay@{REPORT_TIME}|{NEXT_DAY_TIME}",
        lambda root: run_refreshes(spark, source_dir, root, [REPORT_TIME, NEXT_DAY_TIME])))
    return _load_state(wh)


def refresh_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version counts per Type 2 key after a second refresh that stopped and was restarted."""
    wh = Warehouse(spark, _built(
        spark, source_dir, f"restart@{FIRST_RUN_TIME}|{REPORT_TIME}",
        lambda root: run_refreshes(spark, source_dir, root, [FIRST_RUN_TIME, REPORT_TIME],
                                   stop_before_last_fact=True)))
    parts = [integrity.version_counts(t, wh.read(t)) for t in SCD2_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def fact_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines that a repair of the incrementally loaded fact inserts, corrects or removes."""
    def build(root: str) -> None:
        branch = incremental_warehouse(spark, source_dir).branch(root)
        repair.repair_fact(branch, read_sources(spark, source_dir, visible_at=REPORT_TIME), NEXT_DAY_TIME)

    wh = Warehouse(spark, _built(spark, source_dir, f"repair@{FIRST_RUN_TIME}|{REPORT_TIME}|{NEXT_DAY_TIME}", build))
    return wh.read_table(repair.REPAIRS, repair.REPAIRS_SCHEMA)


def warehouse_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each warehouse table after a first setup, and after a load and a second setup."""
    tables = [*DIMENSIONS, FACT, "load_state"]

    def rows(wh: Warehouse, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [wh.read(t).agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(t))
                                              for t in tables])

    def build(root: str) -> None:
        wh = Warehouse(spark, root)
        setup_warehouse(wh)
        wh.replace_table("created", rows(Warehouse(spark, root), "rows_created"))
        refresh_warehouse(spark, source_dir, root, REPORT_TIME)
        setup_warehouse(Warehouse(spark, root))

    wh = Warehouse(spark, _built(spark, source_dir, f"setup@{REPORT_TIME}", build))
    created = wh.read_table("created", "rows_created bigint, table_name string")
    return created.join(rows(wh, "rows_loaded"), "table_name").select("table_name", "rows_created", "rows_loaded")


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rows and their keys after the two refreshes."""
    wh = incremental_warehouse(spark, source_dir)
    return wh.read("dim_product").select("product_id", "is_current", "valid_from", "valid_to",
                                         "product_key")


def refresh_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table that taking back the second of two refreshes removes and restores."""
    def build(root: str) -> None:
        wh = incremental_warehouse(spark, source_dir)
        rollback.restore_refresh(wh.branch(root, rollback.contents_after(wh, FIRST_RUN_TIME)), FIRST_RUN_TIME)

    wh = Warehouse(spark, _built(spark, source_dir, f"rollback@{FIRST_RUN_TIME}|{REPORT_TIME}", build))
    return wh.read_table(rollback.ROLLBACK, rollback.ROLLBACK_SCHEMA)


def inactive_customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customer versions after the personal data of inactive customers was erased."""
    src = read_sources(spark, source_dir, ["order_header", "customer_account"])
    activity = (src["order_header"], src["customer_account"], ACTIVE_SINCE)
    wh = Warehouse(spark, _built(spark, source_dir, f"erasure@{FIRST_RUN_TIME}|{REPORT_TIME}|{ACTIVE_SINCE}", lambda root: (
        erasure.erase_inactive(incremental_warehouse(spark, source_dir), root, *activity))))
    return erasure.with_erasure(wh.read("dim_customer"), *activity).select(
        "customer_id", "valid_from", "is_current", "erased", "customer_type", "full_name", "store_name", "email", "phone",
        "territory", "state", "city", "postal_code")


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed Type 2 history after the two refreshes; raises when there is any.

    The problems are written to a table beside the warehouse, which the error names.
    """
    wh = incremental_warehouse(spark, source_dir)
    first = rollback.contents_after(wh, FIRST_RUN_TIME)
    parts = [integrity.scd2_problems(t, wh.read(t), wh.read_table(t, warehouse_schema(t), first)) for t in SCD2_DIMENSIONS]
    path = f"{wh.root}/reports/history-problems-{uuid.uuid4().hex}"
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    problems = spark.read.parquet(path)
    found = problems.count()
    if found:
        raise integrity.IntegrityError(f"{found} Type 2 history problems, listed in {path}")
    return problems


# ---------------------------------------------------------------- dashboards and analytics
def approx_monthly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact monthly revenue with estimated distinct orders."""
    wh = prepared_warehouse(spark, source_dir)
    return approx.monthly_distinct_orders(wh.read(FACT), wh.read("dim_date"))


def approx_quarterly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quarterly revenue with estimated distinct orders."""
    wh = prepared_warehouse(spark, source_dir)
    return approx.quarterly_distinct_orders(wh.read(FACT), wh.read("dim_date"))


def approx_territory_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue per territory and year with estimated distinct orders."""
    wh = prepared_warehouse(spark, source_dir)
    return approx.territory_distinct_orders(wh.read(FACT), wh.read("dim_territory"),
                                            wh.read("dim_date"))


def approx_discount_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact discount given per promotion with estimated distinct orders."""
    wh = prepared_warehouse(spark, source_dir)
    return approx.discount_distinct_orders(wh.read(FACT), wh.read("dim_promotion"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling product-name groups found in one bounded-memory pass."""
    wh = prepared_warehouse(spark, source_dir)
    return approx.top_product_groups(wh.read(FACT), wh.read("dim_product"))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast for the twelve months after the last month with sales."""
    wh = prepared_warehouse(spark, source_dir)
    return analytics.revenue_forecast(wh.read(FACT), wh.read("dim_date"))


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments learned from recency, frequency and value."""
    wh = prepared_warehouse(spark, source_dir)
    return analytics.value_clusters(wh.read(FACT), wh.read("dim_customer"), wh.read("dim_date"),
                                    RFM_AS_OF)


def sales_cube_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales figures for all combinations of calendar, product and territory levels, stored as a table."""
    wh = prepared_warehouse(spark, source_dir)
    wh.replace_table(cube.CUBE, cube.sales_cube(wh.read(FACT), wh.read("dim_date"), wh.read("dim_product"),
                                                wh.read("dim_territory")))
    return wh.read_table(cube.CUBE, cube.CUBE_SCHEMA)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance."""
    wh = prepared_warehouse(spark, source_dir)
    return baskets.products_bought_together(wh.read(FACT), wh.read("dim_product"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month buy again in every later month."""
    wh = prepared_warehouse(spark, source_dir)
    return customer_reports.cohort_retention(wh.read(FACT), wh.read("dim_customer"), wh.read("dim_date"))


def territory_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's revenue by the customers' territory at the time and now."""
    wh = prepared_warehouse(spark, source_dir)
    accounts = read_sources(spark, source_dir, ["customer_account"], visible_at=REPORT_TIME)["customer_account"]
    return customer_reports.restated_territories(wh.read(FACT), wh.read("dim_customer"), wh.read("dim_date"), accounts)


def sales_as_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the cost, prices, territories and quota in force when it was ordered."""
    src = read_sources(spark, source_dir, ["product", "customer_account", "sales_person"], visible_at=REPORT_TIME)
    return sale_terms.sales_as_sold(sales_fact_load(spark, source_dir), src["product"], src["customer_account"], src["sales_person"])


def discount_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted sales that break the rules of their own offer, and what that cost."""
    src = read_sources(spark, source_dir, ["order_detail", "special_offer"], visible_at=REPORT_TIME)
    return sale_terms.broken_discount_rules(sales_fact_load(spark, source_dir), src["order_detail"], src["special_offer"])


def revenue_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's revenue growth per product, split into volume, price, discount and range."""
    wh = prepared_warehouse(spark, source_dir)
    return growth.revenue_growth_drivers(wh.read(FACT), wh.read("dim_product"), wh.read("dim_date"))


def kpi_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all ten KPI reports in one job, publish each as a table and list them.

    Each report is written under the warehouse's ``reports`` folder; the
    result names every report with its row count and location.
    """
    wh = prepared_warehouse(spark, source_dir)
    reports = kpis.all_reports(dict.fromkeys(summaries.SUMMARIES, wh.read(FACT)), _dims(wh), RFM_AS_OF)
    run_dir = f"{wh.root}/reports/run={REPORT_TIME:%Y%m%d%H%M%S}"
    listed = []
    for name, report in reports.items():
        path = f"{run_dir}/{name}"
        report.write.mode("overwrite").parquet(path)
        listed.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), F.col("rows").cast("bigint"),
                              F.lit(path).alias("location")))
    return reduce(DataFrame.unionByName, listed)


def kpi_refresh_after_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each published KPI report a month's load changed.

    The second publication reads only the order months that the load wrote anew.
    """
    def build(root: str) -> None:
        refresh_warehouse(spark, source_dir, root, MONTH_BEFORE_TIME)
        summaries.publish_reports(Warehouse(spark, root), RFM_AS_OF)
        refresh_warehouse(spark, source_dir, root, REPORT_TIME)
        wh = Warehouse(spark, root)
        before = summaries.publish_reports(wh, RFM_AS_OF)
        wh.replace_table("report_changes", summaries.report_changes(wh, before, RFM_AS_OF))

    root = _built(spark, source_dir, f"reports@{MONTH_BEFORE_TIME}|{REPORT_TIME}", build)
    return Warehouse(spark, root).read_table(
        "report_changes", "report string, rows_before bigint, rows_after bigint, rows_new bigint, rows_gone bigint")


# ---------------------------------------------------------------- daily replays
REPLAY_FIRST_DAY = date(2021, 1, 1)
REPLAY_LAST_DAY = date(2026, 1, 1)


def product_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version after one dimension load per day over the change log."""
    src = read_sources(spark, source_dir, ["product", "product_subcategory"])
    return history.product_history(src["product"], src["product_subcategory"],
                                   REPLAY_FIRST_DAY, REPLAY_LAST_DAY)


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version after one dimension load per day over the change log."""
    src = read_sources(spark, source_dir, ["customer_account", "person", "retail_store",
                                           "sales_territory"])
    return history.customer_history(src["customer_account"], src["person"], src["retail_store"],
                                    src["sales_territory"], REPLAY_FIRST_DAY, REPLAY_LAST_DAY)


def salesperson_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every representative version after one dimension load per day over the change log."""
    src = read_sources(spark, source_dir, ["sales_person", "person", "sales_territory"])
    return history.salesperson_history(src["sales_person"], src["person"], src["sales_territory"],
                                       REPLAY_FIRST_DAY, REPLAY_LAST_DAY)


# ---------------------------------------------------------------- streams
def _order_stream(spark: SparkSession, source_dir: str) -> str:
    """The folder of the fact that both order streams were followed into until they were caught up."""
    wh = prepared_warehouse(spark, source_dir)
    return _built(spark, source_dir, "stream:fact", lambda root: run_until_caught_up(order_lines.start_order_fact(
        landed_stream(spark, source_dir, "order_detail"), landed_stream(spark, source_dir, "order_header"), _dims(wh), root)))


def streaming_order_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current from order-line and header streams, upserted by line id."""
    return order_lines.streamed_fact(spark, _order_stream(spark, source_dir))


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue and line count kept current from the order streams."""
    return order_lines.streamed_months(spark, _order_stream(spark, source_dir))


def streaming_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customer rows kept up to date from account, person and store streams."""
    static = read_sources(spark, source_dir, ["contact_point", "entity_address", "sales_territory"],
                          visible_at=REPORT_TIME)
    events = customers.customer_change_events(landed_stream(spark, source_dir, "customer_account"),
                                              landed_stream(spark, source_dir, "person"),
                                              landed_stream(spark, source_dir, "retail_store"))
    root = _built(spark, source_dir, "stream:customers", lambda own: run_until_caught_up(
        customers.start_customer_changes(spark, events, static, own, f"{own}/checkpoint")))
    return customers.current_customers(spark, root)


def streaming_load_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each load process's high-water mark tracked over the change-log streams."""
    names = ["sales_territory", "special_offer", "product", "customer_account", "person",
             "retail_store", "sales_person", "order_header", "order_detail"]
    streams = {n: landed_stream(spark, source_dir, n) for n in names}
    root = _built(spark, source_dir, "stream:marks", lambda own: run_until_caught_up(
        marks.start_load_marks(spark, marks.mark_events(streams), own, f"{own}/checkpoint")))
    return marks.current_marks(spark, root)


def fact_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after one full refresh per day over the whole change log."""
    src = read_sources(spark, source_dir)
    return history.fact_history(src, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
