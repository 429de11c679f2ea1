"""Fast dashboard figures with bounded error.

Distinct order counts use the HyperLogLog sketch built into Spark
(``hll_sketch_agg``, Apache DataSketches) with 2^16 buckets: its relative
standard error is about 0.3%, so an estimate is off by more than 2% only
beyond six standard errors, far less often than 1 time in 100.  Small groups
stay in its exact sparse modes, large ones in a fixed-size array, so a month
holding a third of all orders costs no more memory than any other; the
sketches merge, so partial aggregation happens map-side.  Revenue stays an
exact decimal sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.kpis import REV

# log2 of the sketch's bucket count.
SKETCH_LG_K = 16


def _orders_estimate() -> F.Column:
    sketch = F.hll_sketch_agg("order_id", SKETCH_LG_K)
    return F.hll_sketch_estimate(sketch).cast("double").alias("orders_estimate")


def monthly_distinct_orders(fact: DataFrame, dates: DataFrame) -> DataFrame:
    cal = F.broadcast(dates.select("date_key", "year", "month"))
    return (fact.select("date_key", "order_id", "net_revenue").join(cal, "date_key")
            .groupBy("year", "month")
            .agg(F.sum("net_revenue").cast(REV).alias("revenue"), _orders_estimate())
            .orderBy("year", "month"))


def quarterly_distinct_orders(fact: DataFrame, dates: DataFrame) -> DataFrame:
    cal = F.broadcast(dates.select("date_key", "year", "quarter"))
    return (fact.select("date_key", "order_id", "net_revenue").join(cal, "date_key")
            .groupBy("year", "quarter")
            .agg(F.sum("net_revenue").cast(REV).alias("revenue"), _orders_estimate())
            .orderBy("year", "quarter"))


def territory_distinct_orders(fact: DataFrame, territories: DataFrame, dates: DataFrame) -> DataFrame:
    terr = F.broadcast(territories.select("territory_key", "region", "country", "territory_name"))
    cal = F.broadcast(dates.select("date_key", "year"))
    return (fact.filter(F.col("territory_key").isNotNull())
            .select("territory_key", "date_key", "order_id", "net_revenue")
            .join(terr, "territory_key").join(cal, "date_key")
            .groupBy("region", "country", "territory_name", "year")
            .agg(F.sum("net_revenue").cast(REV).alias("revenue"), _orders_estimate()))


def discount_distinct_orders(fact: DataFrame, promotions: DataFrame) -> DataFrame:
    promo = F.broadcast(promotions.select("promotion_key", "description", "discount_type", "category"))
    return (fact.filter(F.col("promotion_key").isNotNull())
            .select("promotion_key", "order_id", "gross_revenue", "net_revenue")
            .join(promo, "promotion_key")
            .groupBy("description", "discount_type", "category")
            .agg(F.sum(F.col("gross_revenue") - F.col("net_revenue")).cast(REV).alias("discount_given"),
                 _orders_estimate()))


def top_product_groups(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Best-selling (name, category, subcategory) groups by revenue in one pass.

    Revenue is summed per product version first, so each task holds one sum for
    every row of the product catalogue, however many lines were sold.
    """
    prod = (products.filter(F.col("is_current"))
                       .select("product_key", "product_name", "category", "subcategory"))
    sold = fact.groupBy("product_key").agg(F.sum("net_revenue").alias("revenue"))
    groups = ["product_name", "category", "subcategory"]
    return (sold.join(prod, "product_key").groupBy(*groups)
            .agg(F.sum("revenue").cast("double").alias("revenue_estimate"))
            .orderBy(F.desc("revenue_estimate"), *groups).limit(n))
