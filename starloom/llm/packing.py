"""Packing tokenized documents into training sequences of a fixed length.

Documents keep their order.  Where a sequence ends is chosen by dynamic
programming over all possible cuts: it minimises padding plus a penalty for
cutting a document, which is smaller at the end of a sentence.  The best
earlier cut within one window comes from a monotone queue, so the time is
linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.byte_bpe import SPLIT_PATTERN
from starloom.llm.common import documents_text
from starloom.llm.vocabulary import byte_level_memo, read_byte_level

# Penalties count as so many tokens of padding.
SENTENCE_PENALTY, TRUNCATION_PENALTY = 2, 8
# Inside a sentence, a document may be cut at every so many tokens.
CUT_STEP = 32
# Tokens after which the cuts that no later text can change are written.
RUN_TOKENS = 1 << 21


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int, final: bool = True) -> list[int]:
    """The cheapest cuts, as indexes into ``positions``, from the first position to one near the last.

    ``positions`` ascend by at most ``window`` at a time.  What lies after the
    last cut is less than a window.  If more text follows (``final`` is off), only the cuts that
    are right whatever comes are returned: those that all ways to the last window share.
    """
    at, penalty = positions.tolist(), penalties.tolist()
    came_from = [0] * len(at)
    cost = [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # ascending cost + position, and its index
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > window:
            queue.popleft()
        least, came_from[j] = queue[0]
        cost[j] = least + window - here + penalty[j]
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    last = int(np.searchsorted(positions, positions[-1] - window, side="right"))
    if final:
        j = min(range(last, len(at)), key=lambda k: (cost[k], -k))
    else:
        open_ends = set(range(last, len(at)))
        while len(open_ends) > 1:
            j = max(open_ends)
            open_ends.remove(j)
            open_ends.add(came_from[j])
        j = open_ends.pop()
    cuts = [j]
    while j:
        j = came_from[j]
        cuts.append(j)
    return cuts[::-1]


def tail_lengths(size: int) -> list[int]:
    """The powers of two that add up to ``size``, largest first; such sequences need no padding."""
    return [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int, window: int = 2048) -> DataFrame:
    """Deal the ids of all documents to sequences of at most ``window`` ids.

    Each document's ids end with ``end_id``.  Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence).  Every task packs its own documents in their order; its last
    ids go to sequences whose lengths are powers of two.  A null or empty text
    is the end id alone.  Repeated documents are packed as often as they come.
    """

    def pieces(batches):
        memo = byte_level_memo(vocabulary, SPLIT_PATTERN)
        ranks = read_byte_level(vocabulary).ranks
        ends_sentence = np.zeros(max(ranks.values()) + 2, bool)
        ends_sentence[[i for token, i in ranks.items() if token[-1:] in b".!?\n"]] = True
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids, names, starts, totals = [], [], [], []  # the open run: ids, and each document's name, start and size

        def flush(final: bool):
            nonlocal sequence
            flat = np.frombuffer(b"".join(ids), "<u4")
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            doc_ends = np.cumsum(sizes)
            kind = np.full(len(flat) + 1, -1, np.int8)
            offsets = np.arange(len(flat)) - np.repeat(doc_ends - sizes, sizes)
            kind[:-1][offsets % CUT_STEP == 0] = TRUNCATION_PENALTY
            kind[1:][ends_sentence[np.minimum(flat, len(ends_sentence) - 1)]] = SENTENCE_PENALTY
            kind[doc_ends], kind[0] = 0, 0
            positions = np.flatnonzero(kind >= 0)
            cuts = positions[choose_cuts(positions, kind[positions], window, final)]
            if final:
                cuts = np.append(cuts, cuts[-1] + np.cumsum(tail_lengths(int(len(flat) - cuts[-1])))).astype(np.int64)
            bounds = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
            left, right = bounds[:-1], bounds[1:]
            doc = np.searchsorted(doc_ends, left, side="right")
            window_no = np.searchsorted(cuts, left, side="right") - 1
            data = flat.tobytes()
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array([names[d] for d in doc], pa.int64()),
                "start": pa.array(left - (doc_ends - sizes)[doc] + np.array(starts, np.int64)[doc], pa.int64()),
                "length": pa.array(right - left, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(left.tolist(), right.tolist())],
                                      pa.int64()),
                "doc_tokens": pa.array(np.array(totals, np.int64)[doc], pa.int64()),
                "sequence_id": pa.array(sequence + window_no, pa.int64()),
                "offset": pa.array(left - cuts[window_no], pa.int64())})
            sequence += len(cuts) - 1
            # The documents after the last cut stay open.
            first = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
            cut_off = int(cuts[-1] - (doc_ends - sizes)[first]) if first < len(ids) else 0
            for column in (ids, names, starts, totals):
                del column[:first]
            if ids:
                ids[0] = ids[0][4 * cut_off:]
                starts[0] += cut_off
            return out

        size, full = 0, RUN_TOKENS
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                ids.append(memo.encode(text.as_py()) + end)
                names.append(name.as_py())
                starts.append(0)
                totals.append(len(ids[-1]) // 4)
                size += totals[-1]
                if size >= full:
                    yield flush(final=False)
                    size = sum(len(i) // 4 for i in ids)
                    full = size + RUN_TOKENS
        if ids:
            yield flush(final=True)

    return documents_text(docs).mapInArrow(
        pieces, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
