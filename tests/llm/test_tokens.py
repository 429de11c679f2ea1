"""Tokenization, token files and packing against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starloom.llm import byte_bpe, packing, simple8b, token_counts, token_files
from starloom.llm.common import read_bytes

# Made up for the test: odd spacing, special strings, several scripts, one very long word, repeats.
TEXTS = ["", None, " ", "  a  b \n \n c ", "Hello world, it's 2024!\n\n  Next line.", "x<|endoftext|> y  <|endoftext|>",
         "aaaaaaaaaaaaa aaaa", "naïve Ångström ΣΑΣ 中文字符   tab\there é", "word " * 3000, "z" * 5000,
         "Hello world, it's 2024!\n\n  Next line.", "İstanbul <|ENDOFTEXT|>", "trailing  "]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "other", 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int").repartition(3)


def _empty(docs):
    return docs.where("doc_id < 0")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, docs):
    data = read_bytes(spark, _file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.parse_ranks(data))
    rows = byte_bpe.decode_ids(byte_bpe.encode_documents(docs, data), data).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()
    assert byte_bpe.encode_documents(_empty(docs), data).count() == 0


def test_counts_equal_the_library(spark, docs):
    data = read_bytes(spark, _file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(data.decode())
    for row in token_counts.count_tokens(docs, data).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), text[:40]
        assert row["n_bytes"] == len(text.encode())
    assert token_counts.count_tokens(_empty(docs), data).count() == 0


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 16, 33, 60, 64):
        values = rng.integers(0, 2**bits, 1000, np.uint64, endpoint=False) if bits < 64 else \
            np.array([2**64 - 1, 0, 2**60, 5] * 9, np.uint64)
        assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()
    assert len(simple8b.decode(*simple8b.encode(np.zeros(0, np.uint64)), 0)) == 0


def test_token_files_hold_all_ids_in_order(spark, docs):
    data = read_bytes(spark, _file("word_bpe_49k.json"))
    library = Tokenizer.from_str(data.decode())
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(docs, data, 2, path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for k, row in enumerate(rows):
        ids = library.encode(TEXTS[k] or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["ids"]) == (k, start, ids), TEXTS[k]
        start += len(ids)
    token_files.write_token_files(_empty(docs), data, 2, path + "-none")
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_packing_keeps_every_id_with_little_padding(spark, docs):
    data = read_bytes(spark, _file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(data.decode())
    window = 256
    rows = packing.pack_documents(docs, data, 1, window).collect()
    for k, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for piece in sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(ids[at:at + piece["length"]].tobytes())
            at += piece["length"]
        assert at == len(ids)
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(row)
    padding = total = 0
    for pieces in sequences.values():
        size = 0
        for piece in sorted(pieces, key=lambda r: r["offset"]):
            assert piece["offset"] == size
            size += piece["length"]
        assert size <= window
        padding += 0 if size & (size - 1) == 0 else window - size
        total += size
    assert padding < 0.05 * total
    assert packing.pack_documents(_empty(docs), data, 1).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        positions = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 12))))
        penalties, window = rng.integers(0, 6, 13), 15
        cuts = packing.choose_cuts(positions, penalties, window)

        def cost(chosen):
            return sum(window - (positions[b] - positions[a]) + penalties[b] for a, b in zip(chosen, chosen[1:]))

        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + window - (positions[j] - positions[i]) + penalties[j]
                          for i in range(j) if positions[j] - positions[i] <= window)
        assert cost(cuts) == min(best[j] for j in range(13) if positions[-1] - positions[j] < window)


def test_cuts_do_not_depend_on_where_a_run_ends():
    rng = np.random.default_rng(5)
    positions = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 3000))))
    penalties, window = rng.integers(0, 6, 3001), 60
    whole, done = packing.choose_cuts(positions, penalties, window), [0]
    for seen in (700, 1500, 2600, 3001):
        at = done[-1]
        found = packing.choose_cuts(positions[at:seen], penalties[at:seen], window, final=seen == 3001)
        done += [at + k for k in found[1:]]
        assert seen == 3001 or len(done) > 1
    assert done == whole
