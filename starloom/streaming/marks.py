"""High-water marks of every load process, tracked while source tables arrive as streams.

Change times follow the batch loads: a dimension's own table; for customers
the latest of account, person and store; for salespeople the later of
representative and person; for the fact the later of header and line.  A
streaming aggregation keeps the newest times of every entity (a territory, an
order, a person ...), so no group grows with the data.  Each micro-batch folds the
entities that it changed into a table of six marks, which never fall.

An account counts its person and store only as long as its newest version names
them.  The newest accounts and the times of people and stores are therefore
kept in parts by id, of which a batch writes those that it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import (PROCESS_CUSTOMER, PROCESS_FACT, PROCESS_PRODUCT, PROCESS_PROMOTION,
                              PROCESS_SALESPERSON, PROCESS_TERRITORY)
from starloom.sources.warehouse import Warehouse

# Entities that count as soon as they arrive, and those that need both of their sides.
_DIRECT = {"territory": PROCESS_TERRITORY, "offer": PROCESS_PROMOTION, "product": PROCESS_PRODUCT}
_PAIRED = {"representative": PROCESS_SALESPERSON, "order": PROCESS_FACT}

MARKS_SCHEMA = "process string, watermark timestamp_ntz"
_ACCOUNTS = "id bigint, changed_at timestamp_ntz, person_id bigint, store_id bigint"
_OWNERS = "id bigint, changed_at timestamp_ntz"


def mark_events(streams: dict[str, DataFrame]) -> DataFrame:
    """One row per captured version and entity: ``entity``, ``id``, and the change time of its first or second side."""
    def event(table: str, entity: str, key: str, second: bool = False, links: bool = False) -> DataFrame:
        time, none = F.col("modifieddate"), F.lit(None)
        return streams[table].where(F.col(key).isNotNull()).select(
            F.lit(entity).alias("entity"), F.col(key).cast("bigint").alias("id"),
            (none if second else time).cast("timestamp_ntz").alias("first"),
            (time if second else none).cast("timestamp_ntz").alias("second"),
            (F.col("personid") if links else none).cast("bigint").alias("person_id"),
            (F.col("storeid") if links else none).cast("bigint").alias("store_id"))

    return reduce(DataFrame.unionByName, [
        event("sales_territory", "territory", "territoryid"), event("special_offer", "offer", "specialofferid"),
        event("product", "product", "productid"), event("customer_account", "account", "customerid", links=True),
        event("person", "person", "businessentityid"), event("retail_store", "store", "businessentityid"),
        event("sales_person", "representative", "businessentityid"),
        event("person", "representative", "businessentityid", second=True),
        event("order_header", "order", "salesorderid"), event("order_detail", "order", "salesorderid", second=True)])


def _customer_mark(wh: Warehouse, changed: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The latest change of all accounts and of the people and stores that they name, and the parts written."""
    parts: dict[str, str] = {}

    def held(name: str, schema: str, new: DataFrame) -> DataFrame:
        if not new.isEmpty():
            parts.update(wh.stage_changed_parts(name, wh.spark.createDataFrame([], schema).schema, "id", new,
                                                lambda stored: stored.join(new, "id", "left_anti").unionByName(new)))
        return wh.read_table(name, schema, wh.pointers() | parts)

    def of(entity: str) -> DataFrame:
        return changed.where(F.col("entity") == entity)

    accounts = held("accounts", _ACCOUNTS, of("account").select("id", "newest.*"))
    times = [accounts.select("changed_at")]
    for name in ("person", "store"):
        owners = held(name, _OWNERS, of(name).select("id", F.col("first").alias("changed_at")))
        named = accounts.select(F.col(f"{name}_id").alias("id")).where("id IS NOT NULL").distinct()
        times.append(owners.join(named, "id", "left_semi").select("changed_at"))
    latest = reduce(DataFrame.union, times).select(F.lit(PROCESS_CUSTOMER).alias("process"), F.col("changed_at").alias("watermark"))
    return latest, parts


def fold_changes(changed: DataFrame, store_root: str) -> None:
    """Raise the marks to the newest times of the entities that a micro-batch changed."""
    wh = Warehouse(changed.sparkSession, store_root)
    changed = changed.persist()

    def process_of(names: dict[str, str]):
        return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("entity")].alias("process")

    direct = changed.where(F.col("entity").isin(*_DIRECT)).select(process_of(_DIRECT), F.col("first").alias("watermark"))
    paired = (changed.where(F.col("entity").isin(*_PAIRED) & F.col("first").isNotNull() & F.col("second").isNotNull())
              .select(process_of(_PAIRED), F.greatest("first", "second").alias("watermark")))
    customers, parts = _customer_mark(wh, changed)
    marks = (wh.read_table("load_marks", MARKS_SCHEMA).union(direct).union(paired).union(customers)
             .groupBy("process").agg(F.max("watermark").alias("watermark")).where("watermark IS NOT NULL"))
    wh.commit_many(parts | {"load_marks": wh.write_unpublished("load_marks", marks)})
    changed.unpersist()


def start_load_marks(spark: SparkSession, events: DataFrame, store_root: str, checkpoint: str):
    """Start the query that folds the changes of every micro-batch into the marks."""
    account = F.when(F.col("entity") == "account", F.struct(F.col("first").alias("changed_at"), "person_id", "store_id"))
    newest = events.groupBy("entity", "id").agg(F.max("first").alias("first"), F.max("second").alias("second"),
                                                F.max(account).alias("newest"))
    return (newest.writeStream.outputMode("update").foreachBatch(lambda batch, _id: fold_changes(batch, store_root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_marks(spark: SparkSession, store_root: str) -> DataFrame:
    return Warehouse(spark, store_root).read_table("load_marks", MARKS_SCHEMA).orderBy("process")
