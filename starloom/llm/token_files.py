"""Writing the token ids of a corpus as packed binary files, and reading them back.

The files form a Parquet table with one row per block of documents.  A block
holds its ids in 64-bit words (see ``simple8b``), each document's id and size,
and where the block starts in its file, so that readers can decode any block
alone.  Spark commits the files, so a lost executor leaves no partial output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import simple8b
from starloom.llm.common import documents_text
from starloom.llm.vocabulary import lower_case_words

BLOCK_IDS = 1 << 18

_SCHEMA = ("part int, start bigint, doc_id array<bigint>, sizes array<bigint>, n_ids bigint, "
           "words binary, escaped binary")
_ARROW = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary()),
                    ("escaped", pa.binary())])


def write_token_files(docs: DataFrame, vocabulary: bytes, end_id: int, path: str) -> None:
    """Encode every document, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``vocabulary`` is the JSON of a tokenizer that drops white space.  A null
    or empty text has the end id alone.  A null ``doc_id`` comes first;
    documents that share one lie side by side.  ``path`` must not exist.
    """

    def blocks(batches):
        encoder, part, start = lower_case_words(vocabulary), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []

        def block():
            nonlocal start
            values = np.concatenate(ids)
            words, escaped = simple8b.encode(values)
            row = {"part": part, "start": start, "doc_id": list(names), "sizes": list(map(len, ids)),
                   "n_ids": len(values), "words": words, "escaped": escaped}
            start += len(values)
            ids.clear()
            names.clear()
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            size = 0
            for name, own in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids.append(np.append(own, np.uint32(end_id)))
                names.append(name)
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    size = 0
            if ids:
                yield block()

    (documents_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    # One row per file: small enough for one window and for every task.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("before"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = simple8b.decode(row["words"], row["escaped"], row["n_ids"]).astype(np.int32)
                offsets = np.concatenate(([0], ends)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_id"], pa.int64()),
                    "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))})

    return (blocks.join(F.broadcast(files), "part")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_id", "sizes", "n_ids", "words", "escaped")
            .mapInArrow(documents, "doc_id bigint, start bigint, ids array<int>"))
