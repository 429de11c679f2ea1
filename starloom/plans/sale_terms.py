"""Sales under the terms in force when they were ordered: costs, territories, quotas and offers of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.state import latest_state
from starloom.operators.versions import with_version_in_force
from starloom.plans.facts import profit_measures


def sales_as_sold(sales: DataFrame, products: DataFrame, accounts: DataFrame, representatives: DataFrame) -> DataFrame:
    """Every sale with the cost, list price, territories, quota and commission of its order day.

    ``sales`` is the fact with natural ids; the others are change logs.  Profits
    follow the rules of the fact, with the cost of the day instead of today's.
    """
    placed = with_version_in_force(sales, "order_date", "product_id", products, "productid", ["listprice", "standardcost"], "product")
    placed = with_version_in_force(placed, "order_date", "customer_id", accounts, "customerid", ["territoryid"], "account")
    placed = with_version_in_force(placed, "order_date", "salesperson_id", representatives, "businessentityid",
                                   ["territoryid", "salesquota", "commissionpct"], "representative")
    lines = placed.select(
        "line_id", "order_date", F.col("product.listprice").alias("list_price"), F.col("product.standardcost").alias("standardcost"),
        F.col("quantity").alias("orderqty"), F.col("unit_price").alias("unitprice"), F.col("discount_rate").alias("unitpricediscount"),
        F.col("account.territoryid").alias("customer_territory_id"), F.col("representative.territoryid").alias("rep_territory_id"),
        F.col("representative.salesquota").alias("annual_quota"), F.col("representative.commissionpct").alias("commission_rate"))
    return profit_measures(lines).select(
        "line_id", "order_date", "list_price", F.col("standardcost").alias("standard_cost"), "total_cost", "gross_profit", "margin",
        "customer_territory_id", "rep_territory_id", "annual_quota", "commission_rate")


def broken_discount_rules(sales: DataFrame, order_lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Discounted sales that break the period, quantity limits or rate of their offer, with the discount given.

    ``sales`` is the fact with natural ids; ``order_lines`` and ``offers`` are change
    logs.  Bounds are inclusive and a missing bound is none.  The fact has no link
    for an offer that does not exist; only for such lines the offer's id is
    looked up in ``order_lines``.
    """
    discounted = sales.where("discount_rate > 0")
    unlinked = discounted.where("promotion_id IS NULL").select(F.col("line_id").alias("salesorderdetailid"))
    named = (latest_state(order_lines.join(unlinked, "salesorderdetailid", "left_semi"), "salesorderdetailid")
             .select(F.col("salesorderdetailid").alias("line_id"), "specialofferid"))
    lines = (discounted.where("promotion_id IS NOT NULL").withColumn("offer_id", F.col("promotion_id"))
             .unionByName(discounted.where("promotion_id IS NULL").join(named, "line_id", "left")
                          .withColumnRenamed("specialofferid", "offer_id")))
    terms = ["startdate", "enddate", "minqty", "maxqty", "discountpct"]
    placed = with_version_in_force(lines, "order_date", "offer_id", offers, "specialofferid", terms, "offer")
    ordered = F.col("order_date").cast("timestamp_ntz")
    rules = {
        "period": (ordered < F.col("offer.startdate"), ordered > F.col("offer.enddate")),
        "quantity": (F.col("quantity") < F.col("offer.minqty"), F.col("quantity") > F.col("offer.maxqty")),
        "rate": (F.col("discount_rate") != F.col("offer.discountpct"),),
    }
    broken = F.concat_ws(",", *[F.when(F.greatest(*[F.coalesce(c, F.lit(False)) for c in (*checks, F.lit(False))]), name)
                                for name, checks in rules.items()])
    return (placed.withColumn("broken", F.when(F.isnull("offer"), "unknown_offer").otherwise(broken)).where("broken != ''")
            .select("line_id", "offer_id", "broken",
                    (F.col("gross_revenue") - F.col("net_revenue")).cast("decimal(19,4)").alias("discount_given")))
