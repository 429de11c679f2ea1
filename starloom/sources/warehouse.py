"""The warehouse's Parquet storage.

Parquet folders cannot be updated in place, and overwriting a folder that the
same job reads empties it.  The store therefore writes every new content to a
new folder and never touches a published one:

* Small dimensions and the load-state table are written whole.
* The fact is kept by order month and the customer dimension in parts by customer
  id: a load writes the new contents of exactly the months and parts it changes.

A manifest names the current folder of every table, fact month and part.
Publishing writes one new manifest, so all changes of a load become visible
together, and a job that stops before it changes nothing.  Folders are named
relative to the warehouse, which can therefore be moved as a whole.  One
writer per warehouse is assumed.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import conform
from starloom.schemas import warehouse_schema
from starloom.sources import files

FACT = "fact_sales"
_MONTH = f"{FACT}@"

# Tables kept in parts by key: fewest parts, and rows of a part when the table is first loaded.
LEAST_PARTS, PART_ROWS = 64, 1 << 20


def part_of(key: str, count: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def dealt_by_month(df: DataFrame) -> DataFrame:
    """Fact rows sorted by month, day and line where they are, so that each task writes one sorted file a month.

    They are not shuffled for it, which would move the whole fact once more.
    Columns that follow from others are best added afterwards, so that they need not be sorted.
    """
    return df.sortWithinPartitions("order_month", "date_key", "line_id")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, str] | None = None
        self._lock = threading.RLock()

    # -- manifests --------------------------------------------------------
    @property
    def _manifests(self) -> str:
        return f"{self.root}/manifests"

    def _manifest(self, name: str) -> dict[str, str]:
        return json.loads(files.read_text(self.spark, f"{self._manifests}/{name}"))

    def manifests(self) -> list[dict[str, str]]:
        """The published contents after every commit, oldest first: table or fact month to folder."""
        return [self._manifest(n) for n in files.names_in(self.spark, self._manifests) if n.endswith(".json")]

    def pointers(self) -> dict[str, str]:
        """The current folder of every table and fact month."""
        with self._lock:
            if self._tables is None:
                names = [n for n in files.names_in(self.spark, self._manifests) if n.endswith(".json")]
                self._tables = self._manifest(names[-1]) if names else {}
            return dict(self._tables)

    def commit(self, table: str, path: str) -> None:
        self.commit_many({table: path})

    def commit_many(self, paths: dict[str, str], dropped: set[str] = frozenset()) -> None:
        """Publish several written tables, fact months or parts at once; ``dropped`` ones hold nothing any more."""
        with self._lock:
            tables = {name: path for name, path in (self.pointers() | paths).items() if name not in dropped}
            files.write_text(self.spark, f"{self._manifests}/{time.time_ns():020d}.json", json.dumps(tables, indent=1))
            self._tables = tables

    def exists(self, table: str) -> bool:
        return any(name.partition("@")[0] == table for name in self.pointers())

    def pointers_from(self, root: str, tables: dict[str, str] | None = None) -> dict[str, str]:
        """The published folders, or those of another manifest, as a warehouse beside this one names them."""
        if root.rpartition("/")[0] != self.root.rpartition("/")[0]:
            raise ValueError("warehouses that share folders lie in the same folder")
        here = self.root.rpartition("/")[2]
        return {name: path if path.startswith("../") else f"../{here}/{path}"
                for name, path in (self.pointers() if tables is None else tables).items()}

    def branch(self, root: str, earlier: dict[str, str] | None = None) -> Warehouse:
        """A new warehouse beside this one that starts with its published contents, without copying them.

        With the manifest ``earlier`` its history starts with those contents.
        """
        other = Warehouse(self.spark, root)
        if earlier is not None:
            other.commit_many(self.pointers_from(root, earlier))
        now = self.pointers_from(root)
        other.commit_many(now, dropped=set(earlier or ()) - set(now))
        return other

    # -- reading ----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The published contents of a table; an empty typed frame before its first write."""
        return self.read_table(table, warehouse_schema(table))

    def has_facts(self) -> bool:
        """Whether any order month of the fact was ever written."""
        return any(name.startswith(_MONTH) and name != f"{_MONTH}0" for name in self.pointers())

    def read_fact_months(self, months: list[int] | None) -> DataFrame:
        """The fact rows of some order months, or of all."""
        wanted = None if months is None else {f"{_MONTH}{m}" for m in months}
        folders = [path for name, path in sorted(self.pointers().items())
                   if name.startswith(_MONTH) and (wanted is None or name in wanted)]
        return self._scan(folders, warehouse_schema(FACT))

    def read_table(self, name: str, schema, tables: dict[str, str] | None = None) -> DataFrame:
        """Contents of any table by its schema, as now published or as another manifest names them."""
        tables = self.pointers() if tables is None else tables
        return self._scan([path for part, path in sorted(tables.items()) if part.partition("@")[0] == name], schema)

    def read_committed(self, table: str, path: str) -> DataFrame:
        """An earlier published version of a dimension or state table."""
        return self.read_folder(path, warehouse_schema(table))

    def read_folder(self, path: str, schema) -> DataFrame:
        """What a folder of the warehouse holds, published or not."""
        return self._scan([path], schema)

    def _scan(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    # -- writing ----------------------------------------------------------
    @staticmethod
    def _new_folder(table: str) -> str:
        return f"{table}/version={time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def write_unpublished(self, name: str, df: DataFrame) -> str:
        """Write a new version of a table without publishing it; returns its folder."""
        folder = self._new_folder(name)
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Write a new version of a table and publish it."""
        self.commit(name, self.write_unpublished(name, df))

    def stage_snapshot(self, table: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a full new version of a warehouse table without publishing it.

        Returns the folder and the written rows read back, so checks run on
        stored rows instead of recomputing the plan.
        """
        folder = self.write_unpublished(table, conform(df, warehouse_schema(table)))
        return folder, self.read_committed(table, folder)

    def stage_fact_months(self, df: DataFrame) -> dict[str, str]:
        """Write the new contents of some order months without publishing them; returns what to commit.

        The rows are written as ``dealt_by_month`` laid them out.
        """
        folder = self._new_folder(FACT)
        (conform(df, warehouse_schema(FACT)).withColumn("month", F.col("order_month"))
         .write.partitionBy("month").option("compression", "zstd").parquet(f"{self.root}/{folder}"))
        return {f"{_MONTH}{name.partition('=')[2]}": f"{folder}/{name}"
                for name in files.names_in(self.spark, f"{self.root}/{folder}") if name.startswith("month=")}

    def part_count(self, name: str, rows: int) -> int:
        """Parts of a table: fixed by its first rows, so that a key always stays in its part."""
        counts = [int(part.rpartition("of")[2]) for part in self.pointers() if part.startswith(f"{name}@") and "of" in part]
        return counts[0] if counts else max(LEAST_PARTS, 1 << (rows // PART_ROWS).bit_length())

    def stage_changed_parts(self, name: str, schema, key: str, changed: DataFrame,
                            contents: Callable[[DataFrame], DataFrame], keys_per_part: int | None = None) -> dict[str, str]:
        """Write anew the parts of a table that changed keys belong to, without publishing them; returns what to commit.

        ``changed`` has the keys that are new or change, and ``contents`` turns the stored
        rows of their parts into what these parts hold from now on.  All other parts are
        neither read nor written.  Keys are dealt to parts by hash, or by range with
        ``keys_per_part``, which suits keys that ascend with time.
        """
        if keys_per_part:
            part, suffix = F.floor(F.col(key) / keys_per_part), ""
        else:
            count = self.part_count(name, changed.count())
            part, suffix = part_of(key, count), f"of{count}"
        touched = {f"{name}@{row[0]}{suffix}" for row in changed.select(part).distinct().collect()}
        stored = self._scan([path for entry, path in sorted(self.pointers().items()) if entry in touched], schema)
        folder = self._new_folder(name)
        (conform(contents(stored), schema).withColumn("part", part).repartition("part")
         .write.partitionBy("part").parquet(f"{self.root}/{folder}"))
        return {f"{name}@{entry.partition('=')[2]}{suffix}": f"{folder}/{entry}"
                for entry in files.names_in(self.spark, f"{self.root}/{folder}") if entry.startswith("part=")}
