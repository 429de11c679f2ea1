"""The ten KPI reports over the star schema.

"Revenue" is summed net revenue.  Dimension joins are inner joins on the
surrogate key.  Percentages are ×100; percentages and averages are rounded to
2 places, halves away from zero, from exact values.

Plans are shaped for a fact far larger than its dimensions: the fact is
aggregated on its link key first (partial aggregation happens map-side, so a
hot customer or product costs one partial row per task), and only the small
aggregate meets the dimension.  Calendar, product, promotion, territory and
salesperson dimensions are bounded reference data and are broadcast; the
customer dimension is joined by key.  Windows without a partition only ever
see one row per month, year or product group.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.exact import percent, ratio
from starloom.functions.literals import date_lit

REV = "decimal(38,4)"
PCT = "decimal(38,2)"

# Labels of quota attainment: reached, near (at least 80% of quota), below.
QUOTA_REACHED = "Atingiu"
QUOTA_NEAR = "Próximo"
QUOTA_BELOW = "Abaixo"

# Customer segments, from best to occasional.
SEGMENT_PREMIUM = "Premium"
SEGMENT_RECURRING = "Recorrente"
SEGMENT_OCCASIONAL = "Ocasional"


def _calendar(dates: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(dates.select("date_key", *cols))


def _lines(fact: DataFrame) -> Column:
    """How many order lines a row stands for: one, unless the rows are sums."""
    return F.col("lines") if "lines" in fact.columns else F.lit(1)


def _orders(fact: DataFrame) -> Column:
    """Distinct orders of a group of facts, or of sums that share no order."""
    return F.sum("orders") if "orders" in fact.columns else F.count_distinct("order_id")


def _by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return fact.join(_calendar(dates, "year", "month", "month_name"), "date_key")


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per month with the change from the previous month present."""
    daily = fact.groupBy("date_key").agg(F.sum("net_revenue").alias("revenue"))
    monthly = (_by_month(daily, dates).groupBy("year", "month", "month_name")
               .agg(F.sum("revenue").cast(REV).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    out = monthly.withColumn("_prev", prev).withColumn("change", (F.col("revenue") - F.col("_prev")).cast(REV))
    return (out.select("year", "month", "month_name", "revenue", "change",
                       percent(F.col("change"), 4, F.col("_prev"), 4).cast(PCT).alias("change_pct"))
            .orderBy("year", "month"))


def average_order_value(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per order per month."""
    g = (_by_month(fact, dates)
         .groupBy("year", "month", "month_name")
         .agg(_orders(fact).alias("orders"), F.sum("net_revenue").cast(REV).alias("revenue")))
    return (g.select("year", "month", "month_name", F.col("orders").cast("bigint"), "revenue",
                     ratio(F.col("revenue"), 4, F.col("orders"), 0, 2).cast(PCT).alias("avg_order_value"))
            .orderBy("year", "month"))


def _current_products(products: DataFrame, *cols: str) -> DataFrame:
    return products.filter(F.col("is_current")).select("product_key", *cols)


def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per category and subcategory (current products)."""
    per_product = fact.groupBy("product_key").agg(
        F.sum("net_revenue").alias("r"), F.sum("total_cost").alias("c"),
        F.sum("gross_profit").alias("p"))
    g = (per_product.join(_current_products(products, "category", "subcategory"), "product_key")
         .groupBy("category", "subcategory")
         .agg(F.sum("r").cast(REV).alias("revenue"), F.sum("c").cast(REV).alias("cost"),
              F.sum("p").cast(REV).alias("profit")))
    margin = percent(F.col("profit"), 4, F.col("revenue"), 4).cast(PCT)
    return (g.select("category", "subcategory", "revenue", "cost", "profit", margin.alias("margin_pct"))
            .orderBy(F.col("margin_pct").desc_nulls_first(), "category", "subcategory"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product-name groups with the most revenue, ranked with gaps after ties.

    Groups are (name, category, subcategory) of current product versions.  A
    tie on the cut is broken by name, category, then subcategory.
    """
    per_product = fact.groupBy("product_key").agg(
        F.sum("quantity").alias("q"), F.sum("net_revenue").alias("r"),
        F.sum("gross_profit").alias("p"))
    g = (per_product.join(_current_products(products, "product_name", "category", "subcategory"),
                          "product_key")
         .groupBy("product_name", "category", "subcategory")
         .agg(F.sum("q").cast("bigint").alias("quantity"), F.sum("r").cast(REV).alias("revenue"),
              F.sum("p").cast(REV).alias("profit")))
    ranked = g.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))
    order = [F.col("revenue").desc(), "product_name", "category", "subcategory"]
    return (ranked.orderBy(*order).limit(n)
            .select("rank", "product_name", "category", "subcategory", "quantity", "revenue", "profit"))


def quota_attainment(fact: DataFrame, salespeople: DataFrame, dates: DataFrame,
                     near: Decimal = Decimal("0.8")) -> DataFrame:
    """Yearly revenue against the annual quota per salesperson name and territory."""
    per_rep = (fact.filter(F.col("salesperson_key").isNotNull())
               .join(_calendar(dates, "year"), "date_key")
               .groupBy("salesperson_key", "year").agg(F.sum("net_revenue").alias("r")))
    reps = F.broadcast(salespeople.filter(F.col("is_current"))
                       .select("salesperson_key", "full_name", "territory", "annual_quota"))
    g = (per_rep.join(reps, "salesperson_key")
         .groupBy("full_name", "territory", "year")
         .agg(F.sum("r").cast(REV).alias("revenue"),
              F.max("annual_quota").cast("decimal(19,4)").alias("quota")))
    revenue, quota = F.col("revenue"), F.col("quota")
    status = (F.when(revenue >= quota, F.lit(QUOTA_REACHED))
              .when(revenue >= quota * F.lit(near), F.lit(QUOTA_NEAR))
              .otherwise(F.lit(QUOTA_BELOW)))
    return (g.select(F.col("full_name").alias("salesperson"), "territory", "year", "revenue", "quota",
                     percent(revenue, 4, quota, 4).cast(PCT).alias("attainment_pct"),
                     status.alias("status"))
            .orderBy("year", F.col("attainment_pct").desc_nulls_first(), "salesperson", "territory"))


def territory_revenue(fact: DataFrame, territories: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per territory and year, with the share of the year."""
    terr = F.broadcast(territories.select("territory_key", "region", "country", "territory_name"))
    g = (fact.filter(F.col("territory_key").isNotNull())
         .join(terr, "territory_key").join(_calendar(dates, "year"), "date_key")
         .groupBy("region", "country", "territory_name", "year")
         .agg(_orders(fact).cast("bigint").alias("orders"),
              F.sum("quantity").cast("bigint").alias("quantity"),
              F.sum("net_revenue").cast(REV).alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return (g.withColumn("_year_total", year_total)
            .select("region", "country", "territory_name", "year", "orders", "quantity", "revenue",
                    percent(F.col("revenue"), 4, F.col("_year_total"), 4).cast(PCT).alias("share_pct"))
            .orderBy("year", F.col("revenue").desc(), "region", "country", "territory_name"))


def discount_impact(fact: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion: mean offer rate, orders, quantity, gross, net and discount given."""
    promo = F.broadcast(promotions.select("promotion_key", "description", "discount_type", "category",
                                          F.col("discount_rate").alias("offer_rate")))
    g = (fact.filter(F.col("promotion_key").isNotNull())
         .join(promo, "promotion_key")
         .groupBy("description", "discount_type", "category")
         .agg(F.sum(F.col("offer_rate") * _lines(fact)).alias("_rate_sum"),
              F.coalesce(F.sum(F.when(F.col("offer_rate").isNotNull(), _lines(fact))), F.lit(0)).alias("_rate_n"),
              _orders(fact).cast("bigint").alias("orders"),
              F.sum("quantity").cast("bigint").alias("quantity"),
              F.sum("gross_revenue").cast(REV).alias("gross"),
              F.sum("net_revenue").cast(REV).alias("net"),
              F.sum(F.col("gross_revenue") - F.col("net_revenue")).cast(REV).alias("discount_given")))
    avg_rate = ratio(F.col("_rate_sum") * F.lit(100), 4, F.col("_rate_n"), 0, 2).cast(PCT)
    return (g.select("description", "discount_type", "category", avg_rate.alias("avg_rate_pct"),
                     "orders", "quantity", "gross", "net", "discount_given")
            .orderBy(F.col("discount_given").desc(), "description", "discount_type", "category"))


def yearly_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per year with the previous year present, change and growth."""
    daily = fact.groupBy("date_key").agg(F.sum("net_revenue").alias("r"))
    yearly = (daily.join(_calendar(dates, "year"), "date_key").groupBy("year")
              .agg(F.sum("r").cast(REV).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("year"))
    out = yearly.withColumn("prev_revenue", prev.cast(REV))
    change = (F.col("revenue") - F.col("prev_revenue")).cast(REV)
    return (out.select("year", "revenue", "prev_revenue", change.alias("change"),
                       percent(change, 4, F.col("prev_revenue"), 4).cast(PCT).alias("growth_pct"))
            .orderBy("year"))


def customer_rfm(fact: DataFrame, customers: DataFrame, dates: DataFrame, as_of: date,
                 premium_days: int = 365, premium_orders: int = 5,
                 premium_value: Decimal = Decimal(10000), recurring_days: int = 730,
                 recurring_orders: int = 2) -> DataFrame:
    """Recency, frequency and value per customer as of a date, with a segment.

    Facts are aggregated per customer key before the (large) customer
    dimension is joined, so the join sees one row per customer.
    """
    per_customer = fact.groupBy("customer_key").agg(
        F.max("date_key").alias("_last_key"),
        _orders(fact).cast("bigint").alias("orders"),
        F.sum("net_revenue").cast(REV).alias("_revenue"))
    cust = customers.filter(F.col("is_current")).select(
        "customer_key", "customer_id", "full_name", "customer_type", "country")
    last_day = F.broadcast(dates.select(F.col("date_key").alias("_last_key"),
                                        F.col("full_date").alias("last_purchase")))
    j = per_customer.join(cust, "customer_key").join(last_day, "_last_key")
    recency = F.datediff(date_lit(as_of), F.col("last_purchase"))
    revenue, orders = F.col("_revenue"), F.col("orders")
    segment = (F.when((F.col("recency_days") <= premium_days) & (orders >= premium_orders)
                      & (revenue >= F.lit(premium_value)), F.lit(SEGMENT_PREMIUM))
               .when((F.col("recency_days") <= recurring_days) & (orders >= recurring_orders),
                     F.lit(SEGMENT_RECURRING))
               .otherwise(F.lit(SEGMENT_OCCASIONAL)))
    return (j.withColumn("recency_days", recency.cast("int"))
            .select("customer_id", "full_name", "customer_type", "country", "last_purchase",
                    "recency_days", "orders",
                    F.round(revenue, 2).cast(PCT).alias("value"),
                    ratio(revenue, 4, orders, 0, 2).cast(PCT).alias("value_per_order"),
                    segment.alias("segment"), "_revenue")
            .orderBy(F.col("_revenue").desc(), "customer_id").drop("_revenue"))


def quarterly_seasonality(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Quarterly orders, quantity and revenue with share of year and seasonality index.

    The index is revenue ÷ (mean revenue of the same quarter number over the
    years present) × 100, computed as revenue × years × 100 ÷ quarter total.
    """
    g = (fact.join(_calendar(dates, "year", "quarter"), "date_key")
         .groupBy("year", "quarter")
         .agg(_orders(fact).cast("bigint").alias("orders"),
              F.sum("quantity").cast("bigint").alias("quantity"),
              F.sum("net_revenue").cast(REV).alias("revenue"),
              F.sum(_lines(fact)).alias("_lines")))
    by_year = Window.partitionBy("year")
    by_quarter = Window.partitionBy("quarter")
    g = g.withColumns({"_year_total": F.sum("revenue").over(by_year),
                       "_q_total": F.sum("revenue").over(by_quarter),
                       "_q_years": F.count(F.lit(1)).over(by_quarter)})
    period = F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit("/"), F.col("year").cast("string"))
    index = ratio(F.col("revenue") * F.col("_q_years") * F.lit(100), 4, F.col("_q_total"), 4, 2)
    return (g.select("year", "quarter", period.alias("period"), "orders", "quantity", "revenue",
                     ratio(F.col("revenue"), 4, F.col("_lines"), 0, 2).cast(PCT).alias("avg_line_revenue"),
                     percent(F.col("revenue"), 4, F.col("_year_total"), 4).cast(PCT).alias("share_pct"),
                     index.cast(PCT).alias("seasonality_index"))
            .orderBy("year", "quarter"))


def all_reports(facts: dict[str, DataFrame], dims: dict[str, DataFrame], as_of: date) -> dict[str, DataFrame]:
    """The ten reports by name.

    ``facts`` holds what each group of reports reads, the fact itself or its sums
    per order month: by month, product, salesperson, territory, promotion and customer.
    """
    dates = dims["dim_date"]
    return {
        "kpi_monthly_revenue": monthly_revenue(facts["month"], dates),
        "kpi_average_order_value": average_order_value(facts["month"], dates),
        "kpi_category_margin": category_margin(facts["product"], dims["dim_product"]),
        "kpi_top_products": top_products(facts["product"], dims["dim_product"]),
        "kpi_quota_attainment": quota_attainment(facts["salesperson"], dims["dim_salesperson"], dates),
        "kpi_territory_revenue": territory_revenue(facts["territory"], dims["dim_territory"], dates),
        "kpi_discount_impact": discount_impact(facts["promotion"], dims["dim_promotion"]),
        "kpi_yearly_growth": yearly_growth(facts["month"], dates),
        "kpi_customer_rfm": customer_rfm(facts["customer"], dims["dim_customer"], dates, as_of),
        "kpi_quarterly_seasonality": quarterly_seasonality(facts["month"], dates),
    }
