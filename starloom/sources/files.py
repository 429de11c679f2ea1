"""Small driver-side file operations on any store that Spark reads."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.session import scratch_root


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _store(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return _store(spark, path).exists(_path(spark, path))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of a folder's entries; none if it does not exist."""
    if not exists(spark, folder):
        return []
    return sorted(s.getPath().getName() for s in _store(spark, folder).listStatus(_path(spark, folder)))


def read_text(spark: SparkSession, path: str) -> str:
    stream = _store(spark, path).open(_path(spark, path))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; readers see it whole or not at all."""
    partial = f"{path}.partial"
    stream = _store(spark, path).create(_path(spark, partial), True)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename(spark, partial, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    if not _store(spark, source).rename(_path(spark, source), _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, size and modification time of every file under the paths that exist."""
    digest = hashlib.sha256()
    for path in paths:
        if not exists(spark, path):
            continue
        files = _store(spark, path).listFiles(_path(spark, path), True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update("\n".join([path, *sorted(found)]).encode())
    return digest.hexdigest()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared scratch folder and read it back.

    The rows are computed once and survive lost executors, and Spark plans
    later joins by their real size.  The folder is deleted when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _store(spark, path).deleteOnExit(_path(spark, path))
    return spark.read.schema(df.schema).parquet(path)
