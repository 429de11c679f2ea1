"""Each stage of the corpus pipeline, and all of them together."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

WORDS = "lorem ipsum dolor sit amet consectetur elit sed".split()


def _folder(spark, rows, labels, columns=("*",)):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(*columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark):
    # A made-up word stands for an insult, and the credential does not exist.
    rng = random.Random(4)
    rows = []
    for k in range(400):
        words = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(40)]
        if k % 4 == 0:
            words[rng.randrange(40)] = "grobnik"
        rows.append((k, " ".join(words)))
    labels = [(k, int(k % 4 == 0)) for k in range(400)]
    rows += [(500, rows[1][1]), (501, rows[1][1] + " more"), (502, 'set password = "hunter2hunter" now'), (503, None), (None, "x")]
    return rows, labels


def test_toxic_documents_go_and_other_columns_stay(spark, corpus):
    rows, labels = corpus
    folder = _folder(spark, rows, labels, ("*", "7.0D AS score", "array(doc_id) AS terms"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    ids = {r["doc_id"] for r in found}
    assert all(r["score"] == 7 and r["terms"] == [r["doc_id"]] for r in found)
    assert len(ids & set(range(0, 400, 4))) <= 2 and len(ids - set(range(0, 400, 4))) >= 300


@pytest.mark.parametrize("length", [None, "bigint", "int"])
def test_masking_keeps_lengths_right(spark, corpus, length):
    columns = ["doc_id", "text"] + ([f"CAST(length(text) AS {length}) AS n_chars"] if length else [])
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string").selectExpr(*columns)
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.dtypes == docs.dtypes and masked.count() == docs.count()
    row = masked.where("doc_id = 502").first()
    assert row["text"] == 'set [SECRET]" now' and (not length or row["n_chars"] == len(row["text"]))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_all_stages(spark, corpus):
    rows, labels = corpus
    pieces = corpus_pipeline.run(spark, _folder(spark, rows, labels))
    kept = {r["doc_id"] for r in pieces.select("doc_id").collect()}
    assert {1, 2, 502, 503, None} <= kept and not kept & {500, 501}
    assert len(kept & set(range(0, 400, 4))) <= 2
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).count() == 0
