"""What each year's revenue growth is made of, product by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.exact import INT38, from_scaled, half_up_div, scaled_int


def _floor_div(a: Column, b: Column) -> tuple[Column, Column]:
    """Quotient rounded down, and the rest from 0 up to the positive ``b``."""
    rest = F.pmod(a, b)
    return F.call_function("div", a - rest, b).cast(INT38), rest


def _difference_in_cents(a: Column, b: Column, c: Column, d: Column) -> Column:
    """``(a ÷ b - c ÷ d) ÷ 100`` rounded once, halves away from zero; ``b`` and ``d`` are positive.

    A common denominator could need more than 38 digits.  With the whole part
    rounded down, the rest below 1 only matters for negative values, and there only if it is not 0.
    """
    (first, first_rest), (second, second_rest) = _floor_div(a, b), _floor_div(c, d)
    rest = (first_rest * d - second_rest * b).cast(INT38)
    whole = (first - second - F.when(rest < 0, 1).otherwise(0)).cast(INT38)
    below = F.call_function("div", F.lit(50) - whole - F.when(rest != 0, 1).otherwise(0), F.lit(100).cast(INT38))
    return F.when(whole < 0, -below).otherwise(F.call_function("div", whole + 50, F.lit(100).cast(INT38)))


def revenue_growth_drivers(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year and product, the change of net revenue from the previous year with sales, split by cause.

    Volume: other quantities at the old average revenue.  Price: other gross prices
    at the old discount.  Discount: other discounts at the new gross revenue.  A
    product without sales in one of the two years changes the range instead.
    """
    measures = {"n": "net_revenue", "g": "gross_revenue", "q": "quantity"}
    sums = (fact.groupBy("product_key", "date_key").agg(*[F.sum(c).alias(m) for m, c in measures.items()])
            .join(products.select("product_key", "product_id"), "product_key").join(dates.select("date_key", "year"), "date_key")
            .groupBy("product_id", "year").agg(F.sum("n").cast("decimal(38,4)").alias("n"), F.sum("g").cast("decimal(38,4)").alias("g"),
                                               F.sum("q").alias("q")))
    # A handful of rows: one for each year with sales.
    years = sums.select("year").distinct().withColumn("next_year", F.lead("year").over(Window.orderBy("year")))
    first = F.min("year").over(Window.partitionBy())
    own = sums.join(years.withColumn("first", first), "year").where("year > first")
    earlier = sums.join(years, "year").where("next_year IS NOT NULL")
    both = (own.select("year", "product_id", *measures)
            .unionByName(earlier.select(F.col("next_year").alias("year"), "product_id", *[F.col(m).alias(f"{m}0") for m in measures]),
                         allowMissingColumns=True)
            .groupBy("year", "product_id")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in (*measures, "n0", "g0", "q0")]))
    n, g, n0, g0 = (scaled_int(F.col(c), 4) for c in ("n", "g", "n0", "g0"))
    q, q0 = F.col("q").cast(INT38), F.col("q0").cast(INT38)
    hundred = F.lit(100).cast(INT38)
    effects = {
        "volume_effect": half_up_div(((q - q0) * n0).cast(INT38), (q0 * hundred).cast(INT38)),
        "price_effect": _difference_in_cents((g * n0).cast(INT38), g0, (q * n0).cast(INT38), q0),
        "discount_effect": half_up_div((n * g0 - g * n0).cast(INT38), (g0 * hundred).cast(INT38)),
    }
    stayed = (F.col("g") > 0) & (F.col("q") > 0) & (F.col("g0") > 0) & (F.col("q0") > 0)
    return both.select(
        "year", "product_id", (F.col("n") - F.col("n0")).cast("decimal(38,4)").alias("change"),
        *[F.when(stayed, from_scaled(effect, 2)).otherwise(F.lit(0)).cast("decimal(38,2)").alias(name)
          for name, effect in effects.items()],
        F.when(stayed, F.lit(0)).otherwise(from_scaled(half_up_div(n - n0, hundred), 2)).cast("decimal(38,2)").alias("range_effect"))
