"""Helpers shared by the text jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_root

# Compression level of packed columns; they cross the network.
LEVEL = 9


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    The rows then survive lost executors and are computed once, however
    often they are read.  The folder is new for each call and is deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def documents_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``size`` bytes of ``text`` each, however long the texts of a batch are."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file (a vocabulary) from any store that Spark reads, or from a local path."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers; their bytes are grouped by significance first, which packs small ones well."""
    planes = np.ascontiguousarray(values, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), LEVEL)


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def pack_strings(values: list[str]) -> bytes:
    """Compress strings."""
    return zstandard.compress(json.dumps(values, ensure_ascii=False).encode(), LEVEL)


def unpack_strings(data: bytes) -> list[str]:
    """The strings that ``pack_strings`` compressed."""
    return json.loads(zstandard.decompress(data))


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Offset of each run when runs of these sizes lie end to end."""
    return np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start:start + size]``."""
    sizes = sizes.astype(np.int64)
    index = np.arange(int(sizes.sum())) + np.repeat(starts - starts_of(sizes), sizes)
    return values[index]


# Longest string whose result a memo keeps.  Text without spaces can make one word of a whole document.
LONGEST_KEY = 64


class Memo(dict):
    """Results of a function of short strings, kept for the strings that come again.

    Holds at most twice ``limit`` results, of strings of at most ``LONGEST_KEY``
    letters.  When full, it forgets those that no text asked for since it was full
    before, so frequent words stay.
    """

    def __init__(self, function, limit: int = 450_000):
        super().__init__()
        self._function, self._limit, self._older = function, limit, {}

    def __missing__(self, key: str):
        if len(key) > LONGEST_KEY:
            return self._function(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        self[key] = value
        return value
