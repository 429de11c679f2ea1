"""Counting BPE tokens with numpy: all words merge at once, rank by rank.

Each distinct word of a batch is a run in one long array of symbols.  In every
pass each word joins its own lowest-ranked pair wherever it occurs, so the
number of passes follows the longest word, not the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starloom.llm.byte_bpe import SPLIT_PATTERN
from starloom.llm.chunks import ChunkDictionary
from starloom.llm.common import documents_text, starts_of
from starloom.llm.vocabulary import ByteLevelVocabulary, read_byte_level

_NEVER = np.int64(2**62)


class PairTable:
    """Rank and result of every mergeable pair of ids, by binary search."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        merges = np.array(vocabulary.merges, np.int64).reshape(-1, 3)
        keys = (merges[:, 0] << 32) | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.result = keys[order], order.astype(np.int64), merges[order, 2]
        self.byte_id = np.zeros(256, np.int64)
        for token, i in vocabulary.ranks.items():
            if len(token) == 1:
                self.byte_id[token[0]] = i

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left << 32) | right
        at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NEVER), self.result[at]


def count_symbols(words: list[bytes], pairs: PairTable) -> np.ndarray:
    """How many tokens each word becomes.  No word may be empty."""
    counts = np.array([len(w) for w in words], np.int64)
    symbols = pairs.byte_id[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), counts)
    while len(symbols) > 1:
        rank, result = pairs.look_up(symbols[:-1], symbols[1:])
        rank[word[:-1] != word[1:]] = _NEVER
        rank = np.append(rank, _NEVER)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.minimum.reduceat(rank, first)
        runs = np.diff(np.append(first, len(word)))
        chosen = (rank == np.repeat(lowest, runs)) & (rank < _NEVER)
        # In a run of one repeated symbol, pairs overlap: every second one merges.
        at = np.flatnonzero(chosen)
        new_run = np.append(True, np.diff(at) > 1) if len(at) else np.zeros(0, bool)
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0)) if len(at) else at
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols[at] = result[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        np.subtract.at(counts, word[at], 1)
        keep &= np.repeat(lowest < _NEVER, runs)
        symbols, word = symbols[keep], word[keep]
    return counts


def count_tokens(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Bytes and tokens of every document: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer.  Its special
    strings count as one token where a text holds them.  A null or empty text
    has no tokens.  Repeated documents stay repeated; other columns are ignored.
    """

    def count(batches):
        parsed = read_byte_level(vocabulary)
        pairs, special, split = PairTable(parsed), parsed.special, regex.compile(pattern)
        for batch in batches:
            chunks = ChunkDictionary(tuple(special))
            slots = [chunks.add(text.as_py()) for text in batch["text"]]
            words: dict[str, int] = {}
            owners, members = [], []
            for k, chunk in enumerate(chunks.chunks):
                for word in [chunk] if chunk in special else split.findall(chunk):
                    owners.append(k)
                    members.append(words.setdefault(word, len(words)))
            of_word = count_symbols([w.encode() for w in words], pairs)
            for word in special.keys() & words.keys():
                of_word[words[word]] = 1
            of_chunk = np.zeros(len(chunks.chunks), np.int64)
            np.add.at(of_chunk, owners, of_word[members]) if owners else None
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array([len(text.as_buffer()) if text.as_buffer() else 0 for text in batch["text"]], pa.int64()),
                "n_tokens": pa.array([int(of_chunk[s].sum()) for s in slots], pa.int64())})

    return documents_text(docs).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
