"""Word-aligned packing of integers: each 64-bit word holds as many values as fit in equal widths.

The top four bits of a word select how many values it holds.  A value of more
than 60 bits takes an escape word; the values themselves follow the words.
"""

from __future__ import annotations

import numpy as np

# (values in a word, bits of each), by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60)]
ESCAPE = len(LAYOUTS)
_COUNTS = np.array([count for count, _ in LAYOUTS] + [1])


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The words and the escaped values; the number of values must be kept beside them."""
    values = np.asarray(values, np.uint64)
    size = len(values)
    padded = np.concatenate((values, np.zeros(60, np.uint64)))
    selector = np.full(size, ESCAPE, np.int8)
    # From the fewest values a word to the most, so that the fullest layout that fits stays.
    for k in reversed(range(len(LAYOUTS))):
        count, width = LAYOUTS[k]
        wide = np.zeros(len(padded) + 1, np.int64)
        np.cumsum(padded >= np.uint64(1 << width), out=wide[1:])
        fits = wide[count:count + size] == wide[:size]
        if not fits.any():
            break  # then more and narrower values fit nowhere either
        np.copyto(selector, k, where=fits)
    step, at, chain = _COUNTS[selector].tolist(), 0, []
    while at < size:
        chain.append(at)
        at += step[at]
    first = np.array(chain, np.int64)
    kind = selector[first].astype(np.int64)
    words = kind.astype(np.uint64) << np.uint64(60)
    for k in np.unique(kind[kind < ESCAPE]):
        count, width = LAYOUTS[k]
        own = np.flatnonzero(kind == k)
        for slot in range(count):
            words[own] |= padded[first[own] + slot] << np.uint64(slot * width)
    return words.astype("<u8").tobytes(), values[first[kind == ESCAPE]].astype("<u8").tobytes()


def decode(words: bytes, escaped: bytes, size: int) -> np.ndarray:
    """The ``size`` values that ``encode`` packed."""
    packed = np.frombuffer(words, "<u8")
    kind = (packed >> np.uint64(60)).astype(np.int64)
    start = np.concatenate(([0], np.cumsum(_COUNTS[kind])))
    out = np.zeros(max(size, int(start[-1])), np.uint64)
    for k in np.unique(kind[kind < ESCAPE]):
        count, width = LAYOUTS[k]
        own = np.flatnonzero(kind == k)
        for slot in range(count):
            out[start[own] + slot] = (packed[own] >> np.uint64(slot * width)) & np.uint64((1 << width) - 1)
    out[start[:-1][kind == ESCAPE]] = np.frombuffer(escaped, "<u8")
    return out[:size]
