"""Version history of the Type 2 dimensions under one load per day.

Each function returns what the dimension would hold after a daily load at
midnight of every day from ``first_run`` to ``last_run``, derived directly
from the change logs (see ``starloom.operators.history``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.history import close_versions, daily_states, prefixed, seen_day, state_on
from starloom.plans.dimensions import (CUSTOMER_INDIVIDUAL, CUSTOMER_STORE, NO_CATEGORY,
                                       NO_SUBCATEGORY, UNKNOWN_NAME)
from starloom.plans.facts import line_measures, profit_measures


def product_history(product: DataFrame, product_subcategory: DataFrame, first_run: date,
                    last_run: date) -> DataFrame:
    """Every product version: one per run day on which the product's row changed.

    A version's attributes are the product state of that day; it starts at
    the state's sell-start date and is closed by the run that added the next
    version.
    """
    states = daily_states(product, "productid", first_run, last_run)
    sub = F.broadcast(product_subcategory.dropDuplicates(["productsubcategoryid"]).select(
        F.col("productsubcategoryid").alias("_sid"), F.col("name").alias("_sub"),
        F.col("category_name").alias("_cat")))
    j = states.join(sub, states["productsubcategoryid"] == sub["_sid"], "left")
    w = Window.partitionBy("productid").orderBy("day")
    return j.select(
        F.col("productid").alias("product_id"),
        F.row_number().over(w).cast("int").alias("version"),
        F.to_date("sellstartdate").alias("valid_from"),
        F.col("next_day").alias("valid_to"),
        F.col("next_day").isNull().alias("is_current"),
        F.col("name").alias("product_name"),
        F.col("listprice").alias("list_price"),
        F.col("standardcost").alias("standard_cost"),
        F.coalesce("_sub", F.lit(NO_SUBCATEGORY)).alias("subcategory"),
        F.coalesce("_cat", F.lit(NO_CATEGORY)).alias("category"),
    )


def _event_days(changes: DataFrame, key: str, first_run: date, last_run: date,
                runs: list[date] | None = None) -> DataFrame:
    """Distinct (key, run day) pairs on which a row of ``key`` was first seen."""
    return (changes.select(F.col(key).alias("_ek"),
                           seen_day(F.col("modifieddate"), first_run, runs).alias("_d"))
            .filter(F.col("_d") <= F.lit(last_run)).distinct())


def customer_history(customer_account: DataFrame, person: DataFrame, retail_store: DataFrame,
                     sales_territory: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Every customer version: one per run day on which its account, person or store changed.

    Person and store changes reach the customers whose account state names
    them on that day.  Attributes come from the states of that day.
    """
    acct = daily_states(customer_account, "customerid", first_run, last_run)
    ppl = daily_states(person, "businessentityid", first_run, last_run)
    stores = daily_states(retail_store, "businessentityid", first_run, last_run)
    terr = daily_states(sales_territory, "territoryid", first_run, last_run)

    own = acct.select(F.col("customerid").alias("_c"), F.col("day").alias("_d"))
    links = acct.select("customerid", "personid", "storeid", "day", "next_day")
    days = own
    for link, table in (("personid", person), ("storeid", retail_store)):
        ev = _event_days(table, "businessentityid", first_run, last_run)
        cond = ((ev["_ek"] == links[link]) & (ev["_d"] >= links["day"])
                & (links["next_day"].isNull() | (ev["_d"] < links["next_day"])))
        days = days.unionByName(ev.join(links, cond, "inner")
                                .select(F.col("customerid").alias("_c"), "_d"))
    days = days.distinct()

    v = state_on(days, days["_c"], days["_d"], acct, "customerid", "inner")
    v = v.select("_c", "_d", "personid", "storeid", "territoryid")
    p = prefixed(ppl, "p_").withColumnRenamed("p_day", "day").withColumnRenamed("p_next_day", "next_day")
    v = state_on(v, v["personid"], v["_d"], p, "p_businessentityid").drop("day", "next_day")
    s = prefixed(stores, "s_").withColumnRenamed("s_day", "day").withColumnRenamed("s_next_day", "next_day")
    v = state_on(v, v["storeid"], v["_d"], s, "s_businessentityid").drop("day", "next_day")
    t = F.broadcast(prefixed(terr, "t_").withColumnRenamed("t_day", "day")
                    .withColumnRenamed("t_next_day", "next_day"))
    v = state_on(v, v["territoryid"], v["_d"], t, "t_territoryid").drop("day", "next_day")
    person_name = F.concat(F.col("p_firstname"), F.lit(" "), F.col("p_lastname"))
    versions = v.select(
        F.col("_c").alias("customer_id"), F.col("_d").alias("valid_from"),
        F.coalesce(person_name, F.col("s_name"), F.lit(UNKNOWN_NAME)).alias("full_name"),
        F.when(F.col("personid").isNotNull(), F.lit(CUSTOMER_INDIVIDUAL))
         .otherwise(F.lit(CUSTOMER_STORE)).alias("customer_type"),
        F.coalesce(F.col("s_name"), F.lit("")).alias("store_name"),
        F.col("t_name").alias("territory"), F.col("t_grupo").alias("region"),
        F.col("t_countryregioncode").alias("country"))
    return close_versions(versions, "customer_id").select(
        "customer_id", "valid_from", "valid_to", "is_current", "full_name", "customer_type",
        "store_name", "territory", "region", "country")


def salesperson_history(sales_person: DataFrame, person: DataFrame, sales_territory: DataFrame,
                        first_run: date, last_run: date, runs: list[date] | None = None) -> DataFrame:
    """Every representative version: one per run day on which the representative or its person changed.

    A day counts only when the representative has a person state then; it
    adds a version only when that day's state has a job title (otherwise the
    change is skipped for good).
    """
    reps = daily_states(sales_person, "businessentityid", first_run, last_run, runs=runs)
    person = person.join(sales_person.select("businessentityid"), "businessentityid", "left_semi")
    ppl = daily_states(person, "businessentityid", first_run, last_run, runs=runs)
    terr = daily_states(sales_territory, "territoryid", first_run, last_run, runs=runs)
    rep_ids = reps.select(F.col("businessentityid").alias("_rid")).distinct()
    person_days = (ppl.join(rep_ids, ppl["businessentityid"] == rep_ids["_rid"], "left_semi")
                   .select(F.col("businessentityid").alias("_r"), F.col("day").alias("_d")))
    days = (reps.select(F.col("businessentityid").alias("_r"), F.col("day").alias("_d"))
            .unionByName(person_days).distinct())
    r = prefixed(reps, "r_").withColumnRenamed("r_day", "day").withColumnRenamed("r_next_day", "next_day")
    v = state_on(days, days["_r"], days["_d"], r, "r_businessentityid", "inner").drop("day", "next_day")
    p = prefixed(ppl, "p_").withColumnRenamed("p_day", "day").withColumnRenamed("p_next_day", "next_day")
    v = state_on(v, v["_r"], v["_d"], p, "p_businessentityid", "inner").drop("day", "next_day")
    t = F.broadcast(prefixed(terr, "t_").withColumnRenamed("t_day", "day")
                    .withColumnRenamed("t_next_day", "next_day"))
    v = state_on(v, v["r_territoryid"], v["_d"], t, "t_territoryid").drop("day", "next_day")
    versions = v.filter(F.col("r_jobtitle").isNotNull()).select(
        F.col("_r").alias("salesperson_id"), F.col("_d").alias("valid_from"),
        F.concat(F.col("p_firstname"), F.lit(" "), F.col("p_lastname")).alias("full_name"),
        F.col("r_jobtitle").alias("job_title"), F.col("t_name").alias("territory"),
        F.col("r_salesquota").alias("annual_quota"), F.col("r_bonus").alias("bonus"))
    return close_versions(versions, "salesperson_id").select(
        "salesperson_id", "valid_from", "valid_to", "is_current", "full_name", "job_title",
        "territory", "annual_quota", "bonus")


def _first_days(states: DataFrame, key: str, alias: str) -> DataFrame:
    """First run day on which each key has a state."""
    return states.groupBy(F.col(key).alias(alias)).agg(F.min("day").alias(f"{alias}_from"))


def fact_history(src: dict[str, DataFrame], first_run: date, last_run: date,
                 runs: list[date] | None = None) -> DataFrame:
    """The sales fact after one full refresh per day from ``first_run`` to ``last_run``.

    A run extracts a line when its line or header row was first seen that
    day and both have a state.  The first such day on which the line's product
    and customer are known inserts it: its links, discount rate, unit cost and
    allocated freight and tax are taken from that day.  Every later change
    day rewrites quantity, price, revenue, cost, profit and margin (with the
    product cost of that day), so the final row carries the last change day's
    measures.  ``loaded_at`` and ``updated_at`` are those run days.  ``runs``
    replaces the daily schedule by an explicit list of run days.
    """
    def states(table: str, key: str, prefix: str) -> DataFrame:
        return prefixed(daily_states(src[table], key, first_run, last_run, runs=runs), prefix)

    customers = _first_days(daily_states(src["customer_account"], "customerid", first_run, last_run, runs=runs),
                            "customerid", "_c")
    heads = states("order_header", "salesorderid", "h_")
    heads = heads.join(customers, heads["h_customerid"] == customers["_c"], "left")
    lines = states("order_detail", "salesorderdetailid", "l_").where("l_salesorderdetailid IS NOT NULL")
    # A line state and a header state that overlap first meet on the day on which the later of them was first seen.
    together = ((lines["l_salesorderid"] == heads["h_salesorderid"])
                & (heads["h_next_day"].isNull() | (lines["l_day"] < heads["h_next_day"]))
                & (lines["l_next_day"].isNull() | (heads["h_day"] < lines["l_next_day"])))
    c = lines.join(heads, together).withColumn("_d", F.greatest("l_day", "h_day"))
    products = states("product", "productid", "p_").withColumnsRenamed({"p_day": "day", "p_next_day": "next_day"})
    c = state_on(c, c["l_productid"], c["_d"], products, "p_productid")

    # The day that inserts a line and its last change day are found together, in one pass over its days.
    per_line = Window.partitionBy("l_salesorderdetailid")
    loadable = F.col("p_productid").isNotNull() & (F.col("_c_from") <= F.col("_d"))
    changing = {"orderqty": "l_orderqty", "unitprice": "l_unitprice", "unitpricediscount": "l_unitpricediscount",
                "standardcost": "p_standardcost"}
    c = (c.withColumn("_state", F.struct("_d", *[F.col(column).alias(name) for name, column in changing.items()]))
         .select("l_salesorderdetailid", "l_salesorderid", "l_productid", "l_specialofferid", "h_orderdate", "h_customerid",
                 "h_salespersonid", "h_territoryid", "h_freight", "h_taxamt", "h_subtotal", "_state",
                 F.when(loadable, F.col("_d")).alias("_loadable"))
         .withColumns({"_ins": F.min("_loadable").over(per_line), "_last": F.max("_state").over(per_line)})
         .where(F.col("_state._d") == F.col("_ins")))
    inserted = line_measures(c.select(
        "*", *[F.col(f"_state.{name}") for name in changing], F.col("h_freight").alias("freight"),
        F.col("h_taxamt").alias("taxamt"), F.col("h_subtotal").alias("subtotal"))).withColumnsRenamed(
            {"unitpricediscount": "_discount", "standardcost": "_cost"})
    rows = profit_measures(inserted.withColumns({name: F.col(f"_last.{name}") for name in changing}))

    reps = salesperson_history(src["sales_person"], src["person"], src["sales_territory"],
                               first_run, last_run, runs)
    rep_from = F.broadcast(reps.groupBy(F.col("salesperson_id").alias("_s"))
                           .agg(F.min("valid_from").alias("_s_from")))
    terr_from = F.broadcast(_first_days(daily_states(src["sales_territory"], "territoryid", first_run,
                                                     last_run, runs=runs), "territoryid", "_t"))
    offer_from = F.broadcast(_first_days(daily_states(src["special_offer"], "specialofferid", first_run,
                                                      last_run, runs=runs), "specialofferid", "_o"))
    j = (rows.join(rep_from, F.col("h_salespersonid") == F.col("_s"), "left")
         .join(terr_from, F.col("h_territoryid") == F.col("_t"), "left")
         .join(offer_from, F.col("l_specialofferid") == F.col("_o"), "left"))

    def linked(id_col: str, since: str) -> F.Column:
        return F.when(F.col(since) <= F.col("_ins"), F.col(id_col))

    return j.select(
        F.col("l_salesorderdetailid").alias("line_id"), F.col("l_salesorderid").alias("order_id"),
        F.to_date("h_orderdate").alias("order_date"), F.col("l_productid").alias("product_id"),
        F.col("h_customerid").alias("customer_id"),
        linked("h_salespersonid", "_s_from").alias("salesperson_id"),
        linked("h_territoryid", "_t_from").alias("territory_id"),
        linked("l_specialofferid", "_o_from").alias("promotion_id"),
        F.col("orderqty").alias("quantity"), F.col("unitprice").alias("unit_price"),
        F.col("_discount").cast("decimal(19,4)").alias("discount_rate"),
        F.col("_cost").alias("standard_cost"),
        "gross_revenue", "net_revenue", "total_cost", "gross_profit", "margin",
        F.col("freight_allocated").alias("freight"), F.col("tax_allocated").alias("tax"),
        F.col("_ins").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_last._d").cast("timestamp_ntz").alias("updated_at"))
