"""Text quality: logistic regression over hashed word n-grams, trained with
follow-the-regularised-leader updates.

A text's features are its words and pairs of neighbouring words, hashed into
``2**bits`` slots and weighted by their share of the text's words. A pair is
hashed as the exclusive-or of its words, so every doubled word is one and the
same feature, whatever the word.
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


@dataclass(frozen=True)
class QualitySettings:
    """``max_rows`` bounds the labelled texts that the fit sees; scoring
    always covers every text whole."""

    bits: int = 18
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    max_rows: int = 8000


def _slots(found: W.Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word, and of each word paired with the one before it in
    the same text (a text's first word is paired with nothing)."""
    h = found.hashes()
    before = np.zeros_like(h)
    before[1:] = h[:-1]
    before[found.first[:-1][np.diff(found.first) > 0]] = 0
    shift = np.uint64(64 - bits)
    return ((h >> shift).astype(np.int64),
            (W.mix((h ^ before) + np.uint64(1)) >> shift).astype(np.int64))


def _example(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    found = W.find_words(data, np.array([0, len(data)]), W.LETTERS_AND_MARKS[data], fold_case=False)
    slots, counts = np.unique(np.concatenate(_slots(found, bits)), return_counts=True)
    return slots, counts / max(1, len(found.starts))


def fit_ftrl(texts: list[str], labels: list[float], s: QualitySettings) -> tuple[np.ndarray, float]:
    """Weights by slot and the intercept. The intercept is the log-odds of
    the labels and is not penalised."""
    share = min(max(float(np.mean(labels)) if labels else 0.5, 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    z, n = np.zeros(1 << s.bits), np.zeros(1 << s.bits)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        w = -(zi - np.sign(zi) * s.l1) / ((s.beta + np.sqrt(ni)) / s.alpha + s.l2)
        return np.where(np.abs(zi) <= s.l1, 0.0, w)

    examples = [_example(t, s.bits) for t in texts]
    for _ in range(s.epochs):
        for (slots, x), y in zip(examples, labels):
            zi, ni = z[slots], n[slots]
            w = weights(zi, ni)
            p = 1 / (1 + np.exp(-np.clip(w @ x + bias, -30, 30)))
            g = (p - y) * x
            z[slots] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / s.alpha * w
            n[slots] = ni + g * g
    return weights(z, n).astype(np.float32), bias


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
                  settings: QualitySettings = QualitySettings(), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely label 1 is.

    Labels are taken only from ids for which ``usable`` holds. A NULL or empty
    text gets the score of a text without features, the labels' base rate.
    Without any usable label every score is 0.5. All rows and columns of
    ``docs`` are kept; a column named ``score`` is replaced."""
    sample = labelled_sample(docs, labels, F.col(label), usable, settings.max_rows, id_col, text_col)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"label": [], "text": []}), *batches])
        w, bias = fit_ftrl(list(rows["text"]), list(rows["label"]), settings)
        yield pd.DataFrame({"weights": [w.tobytes()], "bias": [bias]})

    model = sample.coalesce(1).mapInPandas(fit, "weights binary, bias double").collect()
    weights = np.frombuffer(bytes(model[0].weights), np.float32) if model else np.zeros(1 << settings.bits, np.float32)
    bias, bits = (model[0].bias if model else 0.0), settings.bits
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = np.empty(len(column))
        for lo, hi, data, offsets in W.slices(column):
            found = W.find_words(data, offsets, W.LETTERS_AND_MARKS[data], fold_case=False)
            one, two = _slots(found, bits)
            total = W.sums_by_text(shared.value[one] + shared.value[two], found.first)
            out[lo:hi] = total / np.maximum(1, np.diff(found.first)) + bias
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn("score", score(F.col(text_col)))
