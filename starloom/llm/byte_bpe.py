"""Byte-level BPE encoding with one global pass over distinct words, and decoding.

Each task replaces its documents by positions in a dictionary of their
distinct words.  The dictionaries' words are shuffled so that equal words
meet in one task, which encodes each once; the ids return to the documents'
positions.  A word that fills a third of all text crosses the network once
per block of documents, not once per occurrence.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.chunks import ChunkDictionary
from starloom.llm.common import Memo, documents_text, gather, pack, pack_strings, pieces, starts_of, unpack
from starloom.llm.common import unpack_strings

# Where byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Bytes of text that share one dictionary of words.
PIECE = 1 << 23
# Documents that are decoded before they are passed on.
DECODED = 1000

_WORDS = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("slots", pa.binary()), ("words", pa.binary())])
_DOCUMENTS = pa.schema([("block", pa.string()), ("slots", pa.binary()), ("doc_id", pa.list_(pa.int64())), ("sizes", pa.binary())])


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (array of int).

    ``ranks`` is the content of a rank file.  A null or empty text has no
    ids.  Repeated documents stay repeated; other columns are ignored.

    The documents are read twice, once for their distinct words and once for
    the words' positions, which takes less disk than keeping both.  They must come in
    the same order each time, as from files; write the result of a
    shuffle first.  Otherwise an error is raised, so no wrong ids can result.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dictionaries(batches):
        """Per block of documents: its name, which its rows determine, its words, the documents' ids and positions."""
        for batch in (piece for whole in batches for piece in pieces(whole, PIECE)):
            words, slots, doc_ids = ChunkDictionary(), [], batch["doc_id"].to_pylist()
            digest = hashlib.blake2b(str(doc_ids).encode(), digest_size=16)
            for text in batch["text"].to_pylist():
                data = text.encode()
                digest.update(len(data).to_bytes(8) + data)
                slots.append(words.add(text))
            yield digest.hexdigest(), words.chunks, doc_ids, slots

    def words_of_blocks(batches):
        for name, words, _, _ in dictionaries(batches):
            bucket = np.array([zlib.crc32(w.encode()) % buckets for w in words], np.int64)
            order = np.argsort(bucket, kind="stable")
            rows = [{"block": name, "bucket": int(bucket[part[0]]), "slots": pack(np.diff(part, prepend=0)),
                     "words": pack_strings([words[k] for k in part])}
                    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)]
            yield pa.RecordBatch.from_pylist(rows, schema=_WORDS)

    def positions_of_blocks(batches):
        for name, _, doc_ids, slots in dictionaries(batches):
            sizes = np.array([len(s) for s in slots], np.uint32)
            yield pa.RecordBatch.from_pylist([{"block": name, "slots": pack(np.concatenate(slots)), "doc_id": doc_ids,
                                               "sizes": pack(sizes)}], schema=_DOCUMENTS)

    def encode(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=parse_ranks(ranks), special_tokens={})
        known = Memo(encoding.encode_ordinary)
        for batch in batches:
            for row in batch.to_pylist():
                ids = [known[word] for word in unpack_strings(row["words"])]
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "slots": row["slots"],
                                                   "sizes": pack(np.array([len(i) for i in ids])),
                                                   "ids": pack(np.array([i for word_ids in ids for i in word_ids]))}])

    def reassemble(documents: pa.Table, words: pa.Table) -> pa.Table:
        if not len(documents) or (not len(words) and any(unpack(size).any() for size in documents["sizes"].to_pylist())):
            raise ValueError("the documents came in another order when they were read again; write them first")
        of_word = [tuple(map(unpack, (r["slots"], r["sizes"], r["ids"]))) for r in words.to_pylist()]
        count = sum(len(slots) for slots, _, _ in of_word)
        starts, sizes, ids, base = np.zeros(count, np.int64), np.zeros(count, np.int64), [], 0
        for slots, lengths, values in of_word:
            slots = np.cumsum(slots)
            starts[slots], sizes[slots] = base + starts_of(lengths), lengths
            ids.append(values)
            base += len(values)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        out = []
        for row in documents.to_pylist():
            positions, at = unpack(row["slots"]), 0
            texts = []
            for size in unpack(row["sizes"]).tolist():
                own = positions[at:at + size]
                texts.append(gather(flat, starts[own], sizes[own]).astype(np.int32))
                at += size
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int32)
            values = np.concatenate(texts) if texts else np.zeros(0, np.int32)
            out.append(pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()),
                                 "ids": pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))}))
        return pa.concat_tables(out)

    texts = documents_text(docs)
    ids_of_words = (texts.mapInArrow(words_of_blocks, "block string, bucket int, slots binary, words binary")
                    .repartition(buckets, "bucket")
                    .mapInArrow(encode, "block string, slots binary, sizes binary, ids binary"))
    documents = texts.mapInArrow(positions_of_blocks, "block string, slots binary, doc_id array<bigint>, sizes binary")
    return (documents.groupBy("block").cogroup(ids_of_words.groupBy("block"))
            .applyInArrow(reassemble, "doc_id bigint, ids array<int>"))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``bytes``, what the ids stand for, to a table with an ``ids`` column.

    The table of token bytes has one row per vocabulary entry, so each task
    holds it whole.  Null ids decode to null, an empty array to no bytes.  Ids
    that the ranks lack raise an error.
    """

    def decode(batches):
        by_rank = sorted((rank, token) for token, rank in parse_ranks(ranks).items())
        known = np.array([rank for rank, _ in by_rank])
        lengths = np.array([len(token) for _, token in by_rank])
        flat, starts = np.frombuffer(b"".join(token for _, token in by_rank), np.uint8), starts_of(lengths)

        def text(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid:
                return None
            wanted = ids.values.to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            if (known[at] != wanted).any():
                raise ValueError(f"no token has the id {wanted[known[at] != wanted][0]}")
            return gather(flat, starts[at], lengths[at]).tobytes()

        for batch in batches:
            for row in range(0, len(batch), DECODED):
                part = batch.slice(row, DECODED)
                yield part.append_column("bytes", pa.array(map(text, part["ids"]), pa.binary()))

    fields = [f for f in encoded.schema.fields if f.name != "bytes"]
    kept = encoded.select(*[F.col(f"`{f.name}`") for f in fields])
    return kept.mapInArrow(decode, T.StructType([*fields, T.StructField("bytes", T.BinaryType())]))
