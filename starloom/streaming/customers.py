"""Customer account, person and store changes as streams, applied as Type 2 versions.

Each micro-batch folds its rows into the newest-version state of the three
tables (a version older than the one held, or a repeated row, changes
nothing), rebuilds the customers whose account, person or store changed,
and merges them into the customer dimension with the batch Type 2 merge.
The merge skips versions whose change time was already applied, so a batch
replayed after a failure adds nothing twice.  State tables and the dimension
are kept in parts by key, and a batch writes only the parts that it touches.
All are published together, so a stop between writes leaves the previous
consistent version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import scd2_merge
from starloom.operators.state import latest_state
from starloom.plans.dimensions import customer_rows
from starloom.schemas import SOURCE_COLUMNS, struct_type, warehouse_schema
from starloom.sources.warehouse import Warehouse

_TABLES = {"A": ("customer_account", "customerid"), "P": ("person", "businessentityid"),
           "S": ("retail_store", "businessentityid")}


def customer_change_events(account: DataFrame, person: DataFrame, store: DataFrame) -> DataFrame:
    """One stream of account, person and store versions tagged by kind."""
    parts = [account.select(F.lit("A").alias("kind"), "*"),
             person.select(F.lit("P").alias("kind"), "*"),
             store.select(F.lit("S").alias("kind"), "*")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def apply_customer_batch(spark: SparkSession, store_root: str, batch: DataFrame,
                         static: dict[str, DataFrame]) -> None:
    """Fold one micro-batch into the state tables and the customer dimension.

    A key changed when the batch brought a version newer than the one held;
    each customer whose account, person or store changed gets a new version.
    The new state tables and dimension are published in one commit.
    """
    wh = Warehouse(spark, store_root)
    batch = batch.persist()
    written, states, changed = {}, {}, {}
    for kind, (table, key) in _TABLES.items():
        schema, state = struct_type(SOURCE_COLUMNS[table]), f"{table}_state"
        held = wh.read_table(state, schema)
        arrived = batch.filter(F.col("kind") == kind).select(*schema.fieldNames())
        if arrived.isEmpty():
            # Nothing of this table in the batch: its state stays as published.
            states[table] = held
            changed[kind] = held.select(F.col(key).alias("_id")).limit(0)
            continue
        parts = wh.stage_changed_parts(state, schema, key, arrived,
                                       lambda stored, new=arrived, by=key: latest_state(stored.unionByName(new), by))
        written |= parts
        states[table] = wh.read_table(state, schema, wh.pointers() | parts)
        before = wh.read_table(state, schema, {p: wh.pointers()[p] for p in parts if p in wh.pointers()})
        before = before.select(F.col(key).alias("_id"), F.col("modifieddate").alias("_held"))
        now = wh.read_table(state, schema, parts).select(F.col(key).alias("_id"), "modifieddate")
        changed[kind] = (now.join(before, "_id", "left")
                         .filter(F.col("_held").isNull() | (F.col("modifieddate") != F.col("_held")))
                         .select("_id"))
    acct = states["customer_account"]
    affected = (changed["A"].withColumnRenamed("_id", "customerid")
                .unionByName(acct.join(changed["P"], acct["personid"] == F.col("_id"), "left_semi")
                             .select("customerid"))
                .unionByName(acct.join(changed["S"], acct["storeid"] == F.col("_id"), "left_semi")
                             .select("customerid"))
                .distinct())
    rows = customer_rows(acct.join(affected, "customerid", "left_semi"), states["person"],
                         states["retail_store"], static["contact_point"],
                         static["sales_territory"], static["entity_address"])
    changes = rows.withColumn("valid_from", F.to_date("source_modified_at"))
    dim = wh.read_table("dim_customer", warehouse_schema("dim_customer"))
    merged = scd2_merge(dim, changes, "customer_id", "customer_key", run_date=None,
                        skip_applied=False)
    if merged.inserted.count():
        written |= wh.stage_changed_parts("dim_customer", warehouse_schema("dim_customer"), "customer_id",
                                          merged.inserted, merged.contents)
    if written:
        wh.commit_many(written)
    batch.unpersist()


def start_customer_changes(spark: SparkSession, events: DataFrame, static: dict[str, DataFrame],
                           store_root: str, checkpoint: str):
    """Start the query applying customer changes batch by batch."""
    return (events.writeStream
            .foreachBatch(lambda batch, _id: apply_customer_batch(spark, store_root, batch, static))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


CUSTOMER_OUTPUT = ["customer_id", "full_name", "customer_type", "store_name", "email", "phone",
                   "territory", "region", "country", "state", "city", "postal_code"]


def current_customers(spark: SparkSession, store_root: str) -> DataFrame:
    dim = Warehouse(spark, store_root).read_table("dim_customer", warehouse_schema("dim_customer"))
    return dim.filter(F.col("is_current")).select(*CUSTOMER_OUTPUT)
