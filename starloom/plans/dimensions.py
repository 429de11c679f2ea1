"""Dimension builders: source state → dimension rows, and their incremental loads.

Each ``*_rows`` function turns the landed change logs (already limited to
what is visible at the run time) into one candidate dimension row per natural
key, carrying ``source_modified_at``, the change time that decides whether
the load picks it up.  Each ``load_*`` function applies the process's
high-water mark and merges into the existing dimension.

Territories and subcategories are lists of a few dozen rows and are joined by
broadcast; all other joins are left to the planner.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.functions.literals import ts_lit
from starloom.operators.merge import MergeResult, changed_since, insert_missing, scd2_merge, upsert
from starloom.operators.state import change_time, first_per_key, latest_state
from starloom.schemas import EPOCH
from starloom.sources.files import written

# Labels the dimensions use for missing values, as shown in reports.
NOT_AVAILABLE = "N/A"
NO_SUBCATEGORY = "Sem Subcategoria"
NO_CATEGORY = "Sem Categoria"
CUSTOMER_INDIVIDUAL = "Individual"
CUSTOMER_STORE = "Loja"
UNKNOWN_NAME = "Desconhecido"


@dataclass
class DimensionLoad:
    """Outcome of one dimension load before it is written."""

    table: DataFrame
    inserted: DataFrame
    updated_keys: DataFrame
    extracted: DataFrame  # source rows past the mark; their change times move the mark
    contents: Callable[[DataFrame], DataFrame] | None = None  # merges the load into some parts of the table


# ---------------------------------------------------------------- calendar
def calendar_rows(order_header: DataFrame) -> DataFrame:
    """One row per day from 1 January of the first order's year to the last order date.

    Every visible header row counts; no orders give no days.  The span is
    found with one global min/max aggregate and expanded with ``sequence``;
    it holds one row per calendar day, so its size is bounded by the period.
    """
    span = order_header.agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi"))
    days = span.select(F.explode(F.sequence(F.trunc(F.to_date("lo"), "year"),
                                            F.to_date("hi"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def load_calendar(target: DataFrame, order_header: DataFrame) -> DimensionLoad:
    """Add only the missing days; existing days keep their rows and keys."""
    new_days = insert_missing(target, calendar_rows(order_header), ["full_date"])
    empty = target.limit(0).select("full_date")
    return DimensionLoad(target.unionByName(new_days), new_days, empty, new_days.limit(0))


# ---------------------------------------------------------------- territory
def territory_rows(sales_territory: DataFrame) -> DataFrame:
    st = latest_state(sales_territory, "territoryid")
    return st.select(
        F.col("territoryid").alias("territory_id"),
        F.col("name").alias("territory_name"),
        F.col("countryregioncode").alias("country"),
        F.col("grupo").alias("region"),
        F.col("modifieddate").alias("source_modified_at"),
    )


def load_territory(target: DataFrame, sales_territory: DataFrame, mark: datetime) -> DimensionLoad:
    """Type 1: new territories are inserted; name, country and region are overwritten."""
    extracted = changed_since(territory_rows(sales_territory), "source_modified_at", mark)
    merged = upsert(target, extracted.drop("source_modified_at"), "territory_id", "territory_key",
                    ["territory_name", "country", "region"])
    return _as_load(merged, extracted)


# ---------------------------------------------------------------- promotion
def promotion_rows(special_offer: DataFrame) -> DataFrame:
    so = latest_state(special_offer, "specialofferid")
    return so.select(
        F.col("specialofferid").alias("promotion_id"),
        "description",
        F.col("type").alias("discount_type"),
        "category",
        F.col("discountpct").alias("discount_rate"),
        F.col("minqty").alias("min_quantity"),
        F.col("maxqty").alias("max_quantity"),
        F.col("startdate").alias("starts_at"),
        F.col("enddate").alias("ends_at"),
        F.col("modifieddate").alias("source_modified_at"),
    )


def load_promotion(target: DataFrame, special_offer: DataFrame, mark: datetime) -> DimensionLoad:
    """New offers insert whole; known offers update only description and rate."""
    extracted = changed_since(promotion_rows(special_offer), "source_modified_at", mark)
    merged = upsert(target, extracted.drop("source_modified_at"), "promotion_id", "promotion_key",
                    ["description", "discount_rate"])
    return _as_load(merged, extracted)


# ---------------------------------------------------------------- product
def product_rows(product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    """Current catalogue state flattened with its subcategory and category."""
    p = latest_state(product, "productid")
    # The subcategory list is reference data of a few dozen rows.
    sub = F.broadcast(product_subcategory.dropDuplicates(["productsubcategoryid"]).select(
        F.col("productsubcategoryid").alias("_sub_id"), F.col("name").alias("_sub_name"),
        F.col("category_name").alias("_cat_name")))
    j = p.join(sub, p["productsubcategoryid"] == sub["_sub_id"], "left")
    na = F.lit(NOT_AVAILABLE)
    return j.select(
        F.col("productid").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("productnumber").alias("product_number"),
        F.coalesce("color", na).alias("color"),
        F.coalesce("size", na).alias("size"),
        "weight",
        F.col("listprice").alias("list_price"),
        F.col("standardcost").alias("standard_cost"),
        F.coalesce("_sub_name", F.lit(NO_SUBCATEGORY)).alias("subcategory"),
        F.coalesce("_cat_name", F.lit(NO_CATEGORY)).alias("category"),
        F.coalesce("class", na).alias("product_class"),
        F.coalesce("productline", na).alias("product_line"),
        F.to_date("sellstartdate").alias("valid_from"),
        F.col("modifieddate").alias("source_modified_at"),
    )


def load_product(target: DataFrame, product: DataFrame, product_subcategory: DataFrame,
                 mark: datetime, run_date: date) -> DimensionLoad:
    """Type 2 on the product row's own change time; versions start at the sell-start date."""
    extracted = changed_since(product_rows(product, product_subcategory), "source_modified_at", mark)
    return _as_load(scd2_merge(target, extracted, "product_id", "product_key", run_date), extracted)


# ---------------------------------------------------------------- customer
def contact_summary(contact_point: DataFrame) -> DataFrame:
    """Per person, the smallest e-mail and phone by code point, as stored."""
    return contact_point.groupBy("businessentityid").agg(
        F.min("emailaddress").alias("email"), F.min("phonenumber").alias("phone"))


def first_address(entity_address: DataFrame) -> DataFrame:
    """Per entity, its address with the smallest address id."""
    return first_per_key(entity_address, ["businessentityid"], [F.col("addressid").asc()]).select(
        "businessentityid", "city", "postalcode", "stateprovince")


def _touched_accounts(customer_account: DataFrame, person: DataFrame, retail_store: DataFrame,
                      after: datetime) -> DataFrame:
    """Accounts with a row changed after ``after``, directly or through their person or store.

    The mark is applied as a plain filter that Parquet pushes into each scan;
    only the touched ids are shuffled.
    """
    mark = ts_lit(after)
    persons = person.filter(F.col("modifieddate") > mark).select(F.col("businessentityid").alias("_p"))
    stores = retail_store.filter(F.col("modifieddate") > mark).select(F.col("businessentityid").alias("_s"))
    links = customer_account.select("customerid", "personid", "storeid")
    return (customer_account.filter(F.col("modifieddate") > mark).select("customerid")
            .unionByName(links.join(persons.distinct(), links["personid"] == F.col("_p"), "left_semi")
                         .select("customerid"))
            .unionByName(links.join(stores.distinct(), links["storeid"] == F.col("_s"), "left_semi")
                         .select("customerid"))
            .distinct())


def customer_rows(customer_account: DataFrame, person: DataFrame, retail_store: DataFrame,
                  contact_point: DataFrame, sales_territory: DataFrame,
                  entity_address: DataFrame, changed_after: datetime | None = None) -> DataFrame:
    """One row per customer account built from its person, store, contacts, territory and address.

    The address is the one registered under the customer's own id.  The
    change time is the latest of the account, person and store states.  With
    ``changed_after`` only accounts that may have changed since then are
    built (a superset; callers still filter on the change time), and person,
    store, contact and address rows are narrowed to those accounts first, so
    a daily load does work in proportion to the day's changes.
    """
    if changed_after is not None and changed_after > EPOCH:
        touched = written(_touched_accounts(customer_account, person, retail_store, changed_after),
                          "touched-customers")
        customer_account = written(customer_account.join(touched, "customerid", "left_semi"),
                                   "touched-accounts")
        people = customer_account.select(F.col("personid").alias("_p")).distinct()
        shops = customer_account.select(F.col("storeid").alias("_s")).distinct()
        ids = customer_account.select(F.col("customerid").alias("_c")).distinct()
        person = person.join(people, person["businessentityid"] == F.col("_p"), "left_semi")
        contact_point = contact_point.join(people, contact_point["businessentityid"] == F.col("_p"),
                                           "left_semi")
        retail_store = retail_store.join(shops, retail_store["businessentityid"] == F.col("_s"),
                                         "left_semi")
        entity_address = entity_address.join(ids, entity_address["businessentityid"] == F.col("_c"),
                                             "left_semi")
    acct = latest_state(customer_account, "customerid")
    ppl = latest_state(person, "businessentityid").select(
        F.col("businessentityid").alias("_pid"), "firstname", "lastname",
        F.col("modifieddate").alias("_person_mod"))
    store = latest_state(retail_store, "businessentityid").select(
        F.col("businessentityid").alias("_sid"), F.col("name").alias("_store"),
        F.col("modifieddate").alias("_store_mod"))
    contacts = contact_summary(contact_point).withColumnRenamed("businessentityid", "_cid")
    addr = first_address(entity_address).withColumnRenamed("businessentityid", "_aid")
    terr = F.broadcast(latest_state(sales_territory, "territoryid").select(
        F.col("territoryid").alias("_tid"), F.col("name").alias("_terr"),
        F.col("grupo").alias("_region"), F.col("countryregioncode").alias("_country")))
    # Most accounts have no store.  Negative stand-ins, which no row has as its
    # id, deal them to all tasks instead of one.
    person_id = F.coalesce(acct["personid"], -1 - acct["customerid"])
    store_id = F.coalesce(acct["storeid"], -1 - acct["customerid"])
    j = (acct.join(ppl, person_id == ppl["_pid"], "left")
         .join(store, store_id == store["_sid"], "left")
         .join(contacts, person_id == contacts["_cid"], "left")
         .join(terr, acct["territoryid"] == terr["_tid"], "left")
         .join(addr, acct["customerid"] == addr["_aid"], "left"))
    person_name = F.concat(F.col("firstname"), F.lit(" "), F.col("lastname"))
    return j.select(
        F.col("customerid").alias("customer_id"),
        F.coalesce(person_name, F.col("_store"), F.lit(UNKNOWN_NAME)).alias("full_name"),
        F.when(F.col("personid").isNotNull(), F.lit(CUSTOMER_INDIVIDUAL))
         .otherwise(F.lit(CUSTOMER_STORE)).alias("customer_type"),
        F.coalesce(F.col("_store"), F.lit("")).alias("store_name"),
        "email", "phone",
        F.col("_terr").alias("territory"),
        F.col("_region").alias("region"),
        F.col("_country").alias("country"),
        F.col("stateprovince").alias("state"),
        "city",
        F.col("postalcode").alias("postal_code"),
        change_time(F.col("modifieddate"), F.col("_person_mod"), F.col("_store_mod"))
        .alias("source_modified_at"),
    )


def load_customer(target: DataFrame, src: dict[str, DataFrame], mark: datetime,
                  run_date: date) -> DimensionLoad:
    """Type 2 on account, person and store changes; versions start on the run date."""
    rows = customer_rows(src["customer_account"], src["person"], src["retail_store"],
                         src["contact_point"], src["sales_territory"], src["entity_address"],
                         changed_after=mark)
    extracted = changed_since(rows, "source_modified_at", mark)
    changes = extracted.withColumn("valid_from", F.lit(run_date))
    return _as_load(scd2_merge(target, changes, "customer_id", "customer_key", run_date), extracted)


# ---------------------------------------------------------------- salesperson
def salesperson_rows(sales_person: DataFrame, person: DataFrame,
                     sales_territory: DataFrame) -> DataFrame:
    """Representatives that have a person state, with territory and pay targets.

    Representatives without an employee record (null job title) are kept
    here, because their change times still move the mark; the load leaves
    them out of the dimension.
    """
    sp = latest_state(sales_person, "businessentityid")
    # Few persons are representatives; the others are dropped before any shuffle.
    person = person.join(sales_person.select("businessentityid"), "businessentityid", "left_semi")
    ppl = latest_state(person, "businessentityid").select(
        F.col("businessentityid").alias("_pid"), "firstname", "lastname",
        F.col("modifieddate").alias("_person_mod"))
    terr = F.broadcast(latest_state(sales_territory, "territoryid").select(
        F.col("territoryid").alias("_tid"), F.col("name").alias("_terr"),
        F.col("grupo").alias("_region"), F.col("countryregioncode").alias("_country")))
    j = (sp.join(ppl, sp["businessentityid"] == ppl["_pid"], "inner")
         .join(terr, sp["territoryid"] == terr["_tid"], "left"))
    return j.select(
        F.col("businessentityid").alias("salesperson_id"),
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("full_name"),
        F.col("jobtitle").alias("job_title"),
        F.col("_terr").alias("territory"),
        F.col("_region").alias("region"),
        F.col("_country").alias("country"),
        F.col("salesquota").alias("annual_quota"),
        "bonus",
        F.col("commissionpct").alias("commission_rate"),
        change_time(F.col("modifieddate"), F.col("_person_mod")).alias("source_modified_at"),
    )


def load_salesperson(target: DataFrame, src: dict[str, DataFrame], mark: datetime,
                     run_date: date) -> DimensionLoad:
    """Type 2 on representative and person changes; versions start on the run date."""
    rows = salesperson_rows(src["sales_person"], src["person"], src["sales_territory"])
    extracted = changed_since(rows, "source_modified_at", mark)
    changes = (extracted.filter(F.col("job_title").isNotNull())
               .withColumn("valid_from", F.lit(run_date)))
    return _as_load(scd2_merge(target, changes, "salesperson_id", "salesperson_key", run_date),
                    extracted)


def _as_load(merged: MergeResult, extracted: DataFrame) -> DimensionLoad:
    return DimensionLoad(merged.table, merged.inserted, merged.updated_keys,
                         extracted.select("source_modified_at"), merged.contents)
