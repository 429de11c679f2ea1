"""Scoring documents for toxicity with a factorization machine over hashed terms.

Besides a weight for every term, the model learns a short vector for each; the
product of two terms' vectors weighs their meeting in one text, such as an
insult and the mention of a group.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import Memo, documents_text

# Most labelled documents of each class that the fit reads, and frequent terms whose pairs it examines.
EXAMPLES_PER_CLASS = 4000
PAIRED_TERMS = 2048
FACTORS = 8

_WORD = re.compile(r"\w+")
_HASHES = 1 << 22


def terms_of(chunk: str) -> list[int]:
    """Hashes of the words in a piece of text and of their stems of 4 to 6 letters, which inflected forms share."""
    out = []
    for word in _WORD.findall(chunk.lower()):
        out.append(zlib.crc32(word.encode()) % _HASHES)
        out += [zlib.crc32(b"^" + word[:n].encode()) % _HASHES for n in (4, 5, 6) if len(word) > n]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """The kept term hashes, ascending, with weights and vectors, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    intercept: float

    def score(self, present: np.ndarray) -> float:
        """Probability for a text that has the terms at these indexes."""
        vectors = self.vectors[present]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[present].sum() + pairs, -30, 30))))


def _gain(hits: np.ndarray, total: np.ndarray, rate: float) -> np.ndarray:
    """How much shorter labels can be described that share a sign: ``hits`` of ``total`` texts with it are toxic."""
    share = (hits + rate) / (total + 1)
    return total * (share * np.log(share / rate) + (1 - share) * np.log(np.maximum(1 - share, 1e-9) / (1 - rate)))


def _select_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose presence, alone or in a pair, tells about the label.

    A term must save more on describing the labels than naming it costs, which
    keeps out those that match a few labels by chance.  A pair must save that
    much more than both of its terms do alone.
    """
    terms, positive = (np.unique(np.concatenate([t for t, y in zip(texts, toxic) if y >= low] or [np.zeros(0, np.int64)]),
                                 return_counts=True) for low in (0, 1))
    hits = np.zeros(len(terms[0]))
    hits[np.searchsorted(terms[0], positive[0])] = positive[1]
    total, rate = terms[1], toxic.mean()
    gain = _gain(hits, total, rate)
    useful = gain > np.log(max(len(gain), 1))

    often = np.sort(np.argsort(-total, kind="stable")[:PAIRED_TERMS])
    present = np.zeros((len(texts), len(often)), np.float32)
    for k, text in enumerate(texts):
        present[k, np.isin(terms[0][often], text)] = 1
    together = present.T @ present
    pairs = _gain(present[toxic == 1].T @ present[toxic == 1], together, rate) - gain[often] - gain[often][:, None]
    np.fill_diagonal(pairs, 0)
    useful[often[(pairs > 2 * np.log(max(len(gain), 1))).any(axis=1)]] = True
    return terms[0][useful]


def fit(texts: list[np.ndarray], toxic: np.ndarray, base_rate: float, epochs: int = 30, seed: int = 7) -> ToxicityModel:
    """Fit the model to distinct term hashes per text and 0/1 labels.

    ``base_rate`` is the share of toxic documents among all labelled ones; the
    intercept is shifted to it, since the classes are sampled apart.  With one
    class only, every text scores that rate.
    """
    log_odds = float(np.log((base_rate + 1e-4) / (1 - base_rate + 1e-4)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)), log_odds)
    kept = _select_terms(texts, toxic)
    rows = [np.searchsorted(kept, t[np.isin(t, kept)]) for t in texts]
    rng = np.random.default_rng(seed)
    weights, vectors, intercept = np.zeros(len(kept)), rng.normal(0, 0.01, (len(kept), FACTORS)), 0.0
    square_w, square_v, square_b = np.full(len(kept), 1e-8), np.full((len(kept), FACTORS), 1e-8), 1e-8
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = np.array([len(rows[k]) for k in batch])
            index, of = np.concatenate([rows[k] for k in batch]), np.repeat(np.arange(len(batch)), sizes)
            own, sums = vectors[index], np.zeros((len(batch), FACTORS))
            np.add.at(sums, of, own)
            squares = np.bincount(of, (own ** 2).sum(axis=1), len(batch))
            raw = intercept + np.bincount(of, weights[index], len(batch)) + ((sums ** 2).sum(axis=1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[batch]
            grad_w = np.bincount(index, error[of], len(kept)) / len(batch) + 1e-4 * weights
            grad_v = np.zeros_like(vectors)
            np.add.at(grad_v, index, error[of, None] * (sums[of] - own))
            grad_v = grad_v / len(batch) + 1e-3 * vectors
            grad_b = error.mean()
            square_w += grad_w ** 2
            square_v += grad_v ** 2
            square_b += grad_b ** 2
            weights -= 0.2 * grad_w / np.sqrt(square_w)
            vectors -= 0.02 * grad_v / np.sqrt(square_v)
            intercept -= 0.2 * grad_b / np.sqrt(square_b)
    sampled = toxic.mean()
    shift = log_odds - float(np.log(sampled / (1 - sampled)))
    return ToxicityModel(kept, weights, vectors, intercept + shift)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    At most ``EXAMPLES_PER_CLASS`` documents of each class are read, chosen by
    a hash of their ids, so the fit takes the same memory for any corpus.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    chosen = None
    for label in counts:
        part = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return fit([], np.zeros(0), 0.0)

    def hashed(batches):
        for batch in batches:
            terms = [np.unique(np.array(terms_of(text.as_py()), np.int32)) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "terms": pa.array(terms, pa.list_(pa.int32()))})

    rows = (documents_text(docs).join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(hashed, "toxic int, terms array<int>").toArrow())
    return fit([np.array(terms, np.int64) for terms in rows["terms"].to_pylist()],
               np.array(rows["toxic"].to_pylist(), float), counts.get(1, 0) / sum(counts.values()))


def _scores(texts: pa.Array, model: ToxicityModel, memo: Memo) -> np.ndarray:
    out = np.zeros(len(texts))
    for k, text in enumerate(texts):
        present = {term for chunk in set((text.as_py() or "").split()) for term in memo[chunk]}
        out[k] = model.score(np.array(sorted(present), np.int64))
    return out


def _known_terms(model: ToxicityModel) -> Memo:
    """Places of a word's terms in the model, remembered for words that come again."""
    def known(chunk: str) -> tuple[int, ...]:
        hashes = np.array(terms_of(chunk), np.int64)
        at = np.searchsorted(model.terms, hashes)
        return tuple(int(a) for a, h in zip(at, hashes) if a < len(model.terms) and model.terms[a] == h)
    return Memo(known)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The table with ``score`` added: the probability, 0 to 1, that a text is toxic.

    A null or empty text scores as one without known terms.  An input column
    named ``score`` is replaced.
    """
    kept = docs.drop("score")

    def score(batches):
        memo = _known_terms(model)
        for batch in batches:
            yield batch.append_column("score", pa.array(_scores(batch["text"], model, memo), pa.float64()))

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    def keep(batches):
        memo = _known_terms(model)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model, memo) < limit))

    return docs.mapInArrow(keep, docs.schema)
