"""Reports that follow customers over time: retention by cohort, revenue by territory then and now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.exact import percent


def _daily(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer and day.

    However many lines a customer has, few rows per day remain.  An order has one
    customer and one date, so its orders may be added up.
    """
    days = (fact.groupBy("customer_key", "date_key", "order_id").agg(F.sum("net_revenue").alias("revenue"))
            .groupBy("customer_key", "date_key").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    return (days.join(customers.select("customer_key", "customer_id"), "customer_key")
            .join(dates.select("date_key", F.col("full_date").alias("day")), "date_key")
            .groupBy("customer_id", "day").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))


def cohort_retention(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: active customers, their revenue and their share of the cohort.

    Every cohort has a row for each month up to the last one with sales, months
    without purchases included.
    """
    monthly = (_daily(fact, customers, dates).groupBy("customer_id", F.trunc("day", "month").alias("month"))
               .agg(F.sum("revenue").alias("revenue")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    active = (monthly.join(first, "customer_id").groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    last = monthly.agg(F.max("month").alias("last"))
    months = F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort", "customers", F.posexplode(months).alias("months_after", "month"))
    count = F.coalesce("active", F.lit(0).cast("bigint"))
    return (grid.join(active, ["cohort", "month"], "left")
            .select("cohort", "months_after", "customers", count.alias("active"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
                    percent(count, 0, F.col("customers"), 0).cast("decimal(38,2)").alias("retention_pct")))


def restated_territories(fact: DataFrame, customers: DataFrame, dates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue per year by the customers' territory when they ordered and the one they have now.

    ``accounts`` is the change log of customer accounts.  Days with sales and account
    versions are sorted together once per customer; each day takes the newest
    version before it, or the first one if none is that old.
    """
    territory = F.struct(F.col("territoryid").alias("id"))
    versions = accounts.select(F.col("customerid").alias("customer_id"), F.col("modifieddate").alias("at"), F.lit(0).alias("kind"),
                               territory.alias("version"))
    sales = (_daily(fact, customers, dates)
             .select("customer_id", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(1).alias("kind"), "revenue", "orders"))
    # A version of the same midnight comes first.
    order = Window.partitionBy("customer_id").orderBy("at", "kind")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = (versions.unionByName(sales, allowMissingColumns=True)
              .withColumn("then", F.coalesce(F.last("version", True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                             F.first("version", True).over(whole)))
              .withColumn("now", F.last("version", True).over(whole)).where("kind = 1"))
    groups = [F.year("at").alias("year"), F.col("then.id").alias("territory_then"), F.col("now.id").alias("territory_now")]
    names = ["year", "territory_then", "territory_now"]
    return (placed.groupBy("customer_id", *groups).agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
            .groupBy(*names).agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                                 F.sum("revenue").cast("decimal(38,4)").alias("revenue")))
