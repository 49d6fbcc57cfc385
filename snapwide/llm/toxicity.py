"""Toxicity: a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each; the
inner product of two terms' vectors is the weight of their meeting in one
text. So an insult together with the mention of a group can weigh more than
both alone.

Terms are words and the first four and five bytes of longer words, which catch
inflected forms. Of all hashed terms the fit keeps those whose presence
differs most between toxic and other texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwide.llm import words as W
from snapwide.llm.labelled import labelled_sample

_BUCKET_BITS = 20
_PREFIXES = (4, 5)


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_rows`` bounds the labelled texts that the fit sees; scoring
    always covers every text whole."""

    terms: int = 512
    factors: int = 4
    steps: int = 300
    rate: float = 0.05
    l2: float = 1e-4
    min_texts: int = 4
    max_rows: int = 8000


@dataclass
class FactorizationMachine:
    """Terms in ascending order of hash, with their weights and vectors."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def logits(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.bias)
        if not len(self.terms):
            return out
        wanted = np.zeros(1 << _BUCKET_BITS, bool)
        wanted[_bucket(self.terms)] = True
        for lo, hi, data, offsets in W.slices(column):
            text, term = _present(data, offsets, self.terms, wanted)
            linear = np.bincount(text, self.weights[term], hi - lo)
            pairs = np.zeros(hi - lo)
            for v in self.vectors.T:
                pairs += np.bincount(text, v[term], hi - lo) ** 2 - np.bincount(text, v[term] ** 2, hi - lo)
            out[lo:hi] += linear + pairs / 2
        return out


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every term of a slice; prefixes hash apart from words."""
    found = W.find_words(data, offsets, W.LETTERS_AND_MARKS[data] & 1)
    texts, hashes = [found.texts()], [found.hashes()]
    for n in _PREFIXES:
        longer = found.ends - found.starts > n
        starts = found.starts[longer]
        texts.append(texts[0][longer])
        hashes.append(W.mix(found.hash_ranges(starts, starts + n) + np.uint64(n)))
    return np.concatenate(texts), np.concatenate(hashes)


def _present(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray,
             wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, index of term) for the known terms in each text, once each."""
    text, h = _terms(data, offsets)
    near = wanted[_bucket(h)]
    text, h = text[near], h[near]
    at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
    known = terms[at] == h
    both = np.unique(text[known] * len(terms) + at[known])
    return both // len(terms), both % len(terms)


def _choose_terms(column: pa.Array, y: np.ndarray, s: ToxicitySettings) -> np.ndarray:
    """Hashes of the terms that tell the labels apart best. Buckets are
    counted first, so only terms of promising buckets are held."""
    def strength(hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        share = y.mean()
        expected = hits * share
        z = (toxic - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9))
        return np.where(hits >= s.min_texts, np.abs(z), 0)

    hits, toxic = np.zeros(1 << _BUCKET_BITS), np.zeros(1 << _BUCKET_BITS)
    for lo, _, data, offsets in W.slices(column):
        text, h = _terms(data, offsets)
        both = np.unique((text << _BUCKET_BITS) + _bucket(h))
        bucket, label = both & ((1 << _BUCKET_BITS) - 1), y[lo + (both >> _BUCKET_BITS)]
        hits += np.bincount(bucket, minlength=len(hits))
        toxic += np.bincount(bucket, label, len(hits))
    scores = strength(hits, toxic)
    promising = np.zeros(len(hits), bool)
    promising[np.argsort(-scores, kind="stable")[:4 * s.terms]] = True
    promising &= scores > 3
    found: dict[int, list[float]] = {}
    for lo, _, data, offsets in W.slices(column):
        text, h = _terms(data, offsets)
        near = promising[_bucket(h)]
        for t, x in {*zip(text[near].tolist(), h[near].tolist())}:
            n = found.setdefault(x, [0, 0])
            n[0] += 1
            n[1] += y[lo + t]
    if not found:
        return np.empty(0, np.uint64)
    terms = np.array(sorted(found), np.uint64)
    counts = np.array([found[int(t)] for t in terms])
    scores = strength(counts[:, 0], counts[:, 1])
    best = np.argsort(-scores, kind="stable")[:s.terms]
    return np.sort(terms[best[scores[best] > 3]])


def fit_machine(texts: list[str], labels: list[float], s: ToxicitySettings) -> FactorizationMachine:
    """Fit by full-batch gradient steps with adaptive rates."""
    y = np.array(labels, np.float64)
    share = min(max(float(y.mean()) if len(y) else 0.5, 0.001), 0.999)
    bias = float(np.log(share / (1 - share)))
    column = pa.array(texts, pa.string())
    terms = _choose_terms(column, y, s) if 0 < y.sum() < len(y) else np.empty(0, np.uint64)
    if not len(terms):
        return FactorizationMachine(terms, np.zeros(0), np.zeros((0, s.factors)), bias)
    x = np.zeros((len(y), len(terms)), np.float32)
    wanted = np.zeros(1 << _BUCKET_BITS, bool)
    wanted[_bucket(terms)] = True
    for lo, _, data, offsets in W.slices(column):
        text, term = _present(data, offsets, terms, wanted)
        x[lo + text, term] = 1
    start = np.random.default_rng(7).normal(0, 0.01, (len(terms), s.factors))
    p = np.concatenate([start, np.zeros((len(terms), 1))], axis=1).astype(np.float32)
    p = np.vstack([p, np.zeros((1, s.factors + 1), np.float32)])
    p[-1, -1] = bias
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, s.steps + 1):
        vectors, weights = p[:-1, :-1], p[:-1, -1]
        sums = x @ vectors
        logit = p[-1, -1] + x @ weights + ((sums ** 2).sum(1) - x @ (vectors ** 2).sum(1)) / 2
        g = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)).astype(np.float32)
        back = x.T @ np.column_stack([g[:, None] * sums, g])
        grad = np.zeros_like(p)
        grad[:-1, :-1] = back[:, :-1] - vectors * back[:, -1:]
        grad[:-1, -1] = back[:, -1]
        grad[:-1] += s.l2 * p[:-1]
        grad[-1, -1] = g.sum()
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad ** 2
        p -= s.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, p[:-1, -1].astype(np.float64), p[:-1, :-1].astype(np.float64), float(p[-1, -1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic",
                   settings: ToxicitySettings = ToxicitySettings(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely label 1 is.

    Labels are taken only from ids for which ``usable`` holds. A NULL or empty
    text, or one without a known term, gets the model's base rate; without any
    usable label that is 0.5. All rows and columns of ``docs`` are kept; a
    column named ``score`` is replaced."""
    sample = labelled_sample(docs, labels, F.col(label), usable, settings.max_rows, id_col, text_col)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"label": [], "text": []}), *batches])
        f = fit_machine(list(rows["text"]), list(rows["label"]), settings)
        yield pd.DataFrame({"terms": [f.terms.tobytes()], "weights": [f.weights.tobytes()],
                            "vectors": [f.vectors.tobytes()], "bias": [f.bias]})

    fitted = sample.coalesce(1).mapInPandas(fit, "terms binary, weights binary, vectors binary, bias double").collect()
    model = FactorizationMachine(np.empty(0, np.uint64), np.zeros(0), np.zeros((0, settings.factors)), 0.0)
    for row in fitted:
        model = FactorizationMachine(
            np.frombuffer(bytes(row.terms), np.uint64), np.frombuffer(bytes(row.weights), np.float64),
            np.frombuffer(bytes(row.vectors), np.float64).reshape(-1, settings.factors), row.bias)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(model.logits(column), -30, 30))))

    return docs.withColumn("score", score(F.col(text_col)))
