"""Reading public vocabulary files of byte-level BPE tokenizers (JSON)."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.chunks import ChunkMemo, id_bytes
from starloom.llm.common import gather, starts_of

# A character that may combine with others when normalized, or the null character.
_NOT_LATIN = "[^\x01-\u024f]"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 byte values.

    Printable bytes stand for themselves; the others take the letters from
    code point 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """Tokens as bytes with their ids, merges as pairs of ids, and special strings with their ids."""

    ranks: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_byte_level(data: bytes) -> ByteLevelVocabulary:
    """Parse the JSON of a byte-level BPE tokenizer.

    Raises ValueError when ids do not follow the order of the merges, since
    ids could then not serve as merge ranks.
    """
    spec = json.loads(data)
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    merges = []
    for merge in spec["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append((vocab[left], vocab[right], vocab[left + right]))
    merged = [result for _, _, result in merges]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow its merges")
    return ByteLevelVocabulary(ranks, merges, special)


def byte_level_memo(data: bytes, pattern: str) -> ChunkMemo:
    """An encoder of whole texts for the JSON of a byte-level BPE tokenizer."""
    vocabulary = read_byte_level(data)
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    return ChunkMemo(lambda chunk: id_bytes(encoding.encode_ordinary(chunk)), vocabulary.special)


class LowerCaseWords:
    """Encodes texts by the JSON of a tokenizer of lower-case words that drops white space.

    Such tokenizers normalize a text, find words by a pattern and merge the
    letters of each, where a word's last letter differs from the same letter
    elsewhere.  No word crosses white space, so each distinct run of visible
    characters is encoded once for a whole batch.  Latin runs are encoded
    together by a rank table in which a null character marks a word's end; runs
    in other scripts go through the tokenizer itself.
    """

    def __init__(self, data: bytes):
        spec = json.loads(data)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"not a tokenizer of lower-case words: it normalizes by {steps}")
        self._tokenizer = Tokenizer.from_str(data.decode())
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern + r"|\n")
        letters, end = byte_letters(), spec["model"]["end_of_word_suffix"]
        ranks = {bytes(letters[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end): i
                 for token, i in spec["model"]["vocab"].items() if token not in self._special}
        self._ranks = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n\0"]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; no text may be null."""
        for special in self._special:
            texts = pc.replace_substring(texts, special, f" {special} ")
        runs = pc.ascii_split_whitespace(texts)
        numbered = runs.flatten().dictionary_encode()
        number = numbered.indices.to_numpy()
        ids, starts, sizes = self._encode_runs(numbered.dictionary)
        total = np.concatenate(([0], np.cumsum(sizes[number])))
        ends = total[np.cumsum(pc.list_value_length(runs).to_numpy())]
        return np.split(gather(ids, starts[number], sizes[number]), ends)[:-1]

    def _encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all runs, and where those of each run start and how many they are."""
        apart = pc.or_(pc.match_substring_regex(runs, _NOT_LATIN), pc.is_in(runs, pa.array(list(self._special), pa.string())))
        latin = pc.invert(apart)
        lines = "\n".join([*runs.filter(latin).to_numpy(zero_copy_only=False), ""]).lower()
        ids = self._ranks.encode_to_numpy("\0".join([*self._words.findall(lines), ""]))
        ends = np.flatnonzero(ids == self._line_end)
        others = [[self._special[run]] if run in self._special else self._tokenizer.encode(run, add_special_tokens=False).ids
                  for run in runs.filter(apart).to_pylist()]
        starts, sizes = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        latin, apart = latin.to_numpy(zero_copy_only=False), apart.to_numpy(zero_copy_only=False)
        starts[latin] = np.concatenate(([0], ends + 1))[:-1]
        sizes[latin] = ends - starts[latin]
        sizes[apart] = [len(own) for own in others]
        starts[apart] = len(ids) + starts_of(sizes[apart])
        return np.concatenate((ids, np.array([i for own in others for i in own], np.uint32))), starts, sizes


@lru_cache(maxsize=1)
def lower_case_words(data: bytes) -> LowerCaseWords:
    """The encoder for a vocabulary; a worker keeps it for its next tasks."""
    return LowerCaseWords(data)
