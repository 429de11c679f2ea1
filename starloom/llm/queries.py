"""Every text job over a folder of tables, as a function of (spark, folder).

Tables: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages``
(page_id, url), ``embeddings`` (vec_id, embedding, label), ``benchmark`` (text).
Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, centroids, fingerprints, near_duplicates, near_vectors, neighbours, packing, secret_scan
from starloom.llm import target_sampling, token_counts, token_files, toxicity, url_filter
from starloom.llm.common import read_bytes, table
from starloom.session import scratch_root

URL_RULES = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
             url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/")]


def vocabulary(spark: SparkSession, name: str) -> bytes:
    """The content of a vocabulary file."""
    return read_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    ranks = vocabulary(spark, "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary(spark, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the plain kinds, a digest of their places, and all places."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs).select("doc_id", "secrets")
    plain = ["assign", "access", "hex"]

    def places(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, plain),
                        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to packed files and describe what the files hold."""
    path = f"{scratch_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), vocabulary(spark, "word_bpe_49k.json"), 2, path)

    def digest(batches):
        for batch in batches:
            ids = [value.values.to_numpy() for value in batch["ids"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())})

    return token_files.read_token_files(spark, path).mapInArrow(
        digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by the rules for its address or else by the language models."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def _is_held_out(doc_id) -> F.Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels").where(~_is_held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_is_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edited(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document and how many others it resembles."""
    return near_duplicates.join_similar(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens dealt to training sequences of 2048."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary(spark, "byte_bpe_50k.json"), 1)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical vectors of each label."""
    return near_vectors.link_near_vectors(table(spark, folder, "embeddings"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with a digest of the cluster's centroid."""
    clustered = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, likelier the more they resemble the benchmark."""
    return target_sampling.resample_towards(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
