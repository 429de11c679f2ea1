"""Cutting texts where no token can cross, so that repeated chunks are tokenized once.

Byte-level vocabularies split a text by a pattern before merging bytes, and
that pattern always starts a new match at a space followed by a visible
character.  Chunks cut there can be encoded apart and their ids joined.
"""

from __future__ import annotations

import re
from array import array

import numpy as np

from starloom.llm.common import Memo

# A space before more white space or at the end of a run needs the general cut.
_LONG_GAP = re.compile(r" \s")
_CUT = re.compile(r"(?= \S)")


def cut(text: str) -> list[str]:
    """The chunks of a text; joined, they give the text."""
    return [chunk for chunk in _CUT.split(text) if chunk]


class _Slots(dict):
    """Number of each chunk, given at its first look-up; keys omit the shared prefix."""

    def __init__(self, chunks: list[str], prefix: str):
        super().__init__()
        self.chunks, self.prefix = chunks, prefix

    def __missing__(self, part: str) -> int:
        slot = self[part] = len(self.chunks)
        self.chunks.append(self.prefix + part)
        return slot


class ChunkDictionary:
    """Numbers the distinct chunks of many texts.

    ``special`` strings (such as an end-of-text marker that the vocabulary
    treats as one token) are cut out first and become chunks of their own.
    """

    def __init__(self, special: tuple[str, ...] = ()):
        self.chunks: list[str] = []
        self._whole = _Slots(self.chunks, "")
        self._after_space = _Slots(self.chunks, " ")
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def add(self, text: str) -> np.ndarray:
        """The text as chunk numbers."""
        if self._special and self._special.search(text):
            parts = [c for k, piece in enumerate(self._special.split(text)) for c in ([piece] if k % 2 else cut(piece))]
            slots = [self._whole[c] for c in parts]
        elif _LONG_GAP.search(text):
            slots = [self._whole[c] for c in cut(text)]
        elif text:
            parts = text.split(" ")
            slots = list(map(self._after_space.__getitem__, parts[1:]))
            if parts[0]:
                slots.insert(0, self._whole[parts[0]])
        else:
            slots = []
        return np.array(slots, np.uint32)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as 32-bit integers."""
    return array("I", ids).tobytes()


class ChunkMemo:
    """Encodes texts chunk by chunk, remembering the ids of chunks that come again.

    ``encode`` maps a string to its ids, as bytes; ``special`` gives the strings that a
    vocabulary treats as one id.
    """

    def __init__(self, encode, special: dict[str, int]):
        self._ids_of = special
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._whole = Memo(encode)
        self._after_space = Memo(lambda part: encode(" " + part))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self._special and self._special.search(text):
            pieces = self._special.split(text)
            return b"".join(id_bytes([self._ids_of[piece]]) if k % 2 else self._ordinary(piece)
                            for k, piece in enumerate(pieces))
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        if not text:
            return b""
        if _LONG_GAP.search(text):
            return b"".join(map(self._whole.__getitem__, cut(text)))
        first, *rest = text.split(" ")
        return (self._whole[first] if first else b"") + b"".join(map(self._after_space.__getitem__, rest))
