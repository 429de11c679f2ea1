"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns the table that the next one
reads.  Toxic documents go, then all but one document of each group of near
duplicates; credentials are masked; what remains is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import near_duplicates, packing, secret_scan, toxicity
from starloom.llm.common import stored, table
from starloom.llm.queries import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones finds more probably clean."""
    return toxicity.keep_clean(docs, toxicity.train(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group."""
    return near_duplicates.first_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its credentials replaced by a mark and its length, if there is one, brought up to date."""
    masked = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal all tokens to training sequences."""
    return packing.pack_documents(docs, vocabulary(spark, "byte_bpe_50k.json"), 1)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("secrets", mask_secrets),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
