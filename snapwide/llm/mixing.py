"""Mixing documents so that soft domains reach target totals.

A document belongs to every domain in part, by the posteriors that a classifier
gives it. Each gets a rate, the expected number of its copies in the mix. The
rates are fitted by projected gradient steps on a least-squares problem: the
expected tokens of each domain, summed over all documents, should meet the
domain's target, and no rate is negative.

All rates start at 1. The gradient for a document's rate is the inner product
of its posteriors with one short vector, the same for all documents. Steps are
added up before negative rates are set to 0, so a rate follows from the
posteriors and the sum of the vectors, and the fit ends at the rates closest to
1 that meet the targets. A step costs one aggregation. It is whitened by the
domains' products over the documents whose rate is above zero, since only those
can give way, and halved where it overshoots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from snapwide.llm import words as W
from snapwide.llm.quality import score_quality
from snapwide.llm.staging import stage
from snapwide.llm.toxicity import score_toxicity

#: Domains of reviewed texts, with their shares of the mix.
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words between ASCII blanks; none for NULL."""
    return pa.array(np.concatenate([np.empty(0, np.int64), *(
        np.diff(W.find_words(data, offsets).first) for _, _, data, offsets in W.slices(texts))]).astype(np.int64))


def domain_posteriors(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``docs`` with ``posteriors``: how likely each text is clean, of low
    quality though not toxic, and toxic, as learnt from a table of labels.

    The classifiers are held back from certainty, so a plainly clean text still
    has a few hundredths of the other domains. Summed over a corpus, that alone
    would exceed their targets. Squared odds undo it."""
    def surer(score: Column) -> Column:
        return score * score / (score * score + (1 - score) * (1 - score))

    scored = score_toxicity(docs, labels, usable).withColumn("_toxic", surer(F.col("score"))).drop("score")
    scored = score_quality(scored, labels, usable).withColumn("score", surer(F.col("score")))
    harmless = 1 - F.col("_toxic")
    return (scored.withColumn("posteriors", F.array(harmless * F.col("score"), harmless * (1 - F.col("score")), F.col("_toxic")))
            .drop("_toxic", "score"))


def mix_documents(docs: DataFrame, labels: DataFrame, usable: Column,
                  targets: dict[str, float] = TARGETS, grow: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``posteriors`` and ``rate``, such
    that clean texts keep their tokens and the other domains meet their
    ``targets``. Without ``grow``, what is below its target already stays.
    Columns of those names are replaced. NULL and empty texts hold no tokens
    and get the rate of their posteriors."""
    scored = domain_posteriors(docs, labels, usable).withColumn("n_tokens", count_words("text"))
    rate = fit_rates(stage(scored.select("n_tokens", "posteriors"), "domains"), list(targets.values()), anchor=0,
                     grow=grow)
    return scored.withColumn("rate", rate)


def _rate(posteriors: Column, moved: np.ndarray) -> Column:
    change = sum((posteriors[k] * float(x) for k, x in enumerate(moved)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1.0 - change)


def fit_rates(docs: DataFrame, targets: list[float], anchor: int | None = None, grow: bool = True,
              posteriors: str = "posteriors", tokens: str = "n_tokens", tolerance: float = 1e-3, max_steps: int = 100) -> Column:
    """The rate of each document as a column over ``posteriors`` (an array in
    the order of ``targets``).

    ``targets`` are shares of the mix. Its size is the present number of
    tokens, or with ``anchor`` such that this domain keeps its present total.
    Without ``grow`` no domain is raised above its present total.
    Steps end when all totals are within ``tolerance`` of the mix's size, which
    takes about ten; ``max_steps`` ends a fit whose targets cannot be met. A
    domain that no document belongs to cannot be filled and is passed over. An
    empty table gives rate 1."""
    p = [F.col(posteriors)[k] for k in range(len(targets))]

    def totals(moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Each domain's expected tokens, the products of the domains over the
        documents that are in the mix, and the tokens by squared rate."""
        used, rate = F.when(F.col("_rate") > 0, F.col(tokens)), F.col("_rate") * F.col(tokens)
        row = (docs.withColumn("_rate", _rate(F.col(posteriors), moved))
               .agg(F.sum(rate * F.col("_rate")), *(F.sum(rate * x) for x in p), *(F.sum(used * a * b) for a in p for b in p)).first())
        found = np.array([float(x or 0) for x in row])
        return found[1:len(p) + 1], found[len(p) + 1:].reshape(len(p), len(p)), found[0]

    moved = np.zeros(len(p))
    now, products, squares = totals(moved)
    if not now.sum():
        return F.lit(1.0)
    share = np.array(targets) / sum(targets)
    size = now.sum() if anchor is None else now[anchor] / share[anchor]
    target = np.where(now > 0, size * share, 0) if grow else np.minimum(now, size * share)
    step = np.linalg.pinv(products, rcond=1e-9) @ (now - target)
    for _ in range(max_steps):
        if np.abs(now - target).max() <= tolerance * size:
            break
        tried, products, tried_squares = totals(moved + step)
        # The dual of the least-squares problem, which a good step lowers.
        if tried_squares / 2 + target @ step < squares / 2:
            moved, now, squares = moved + step, tried, tried_squares
            step = np.linalg.pinv(products, rcond=1e-9) @ (now - target)
        else:
            step = step / 2
    return _rate(F.col(posteriors), moved)


def copies(rate: Column, *key: str) -> Column:
    """A whole number of copies whose expectation is the rate; the same key
    always draws the same number."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *key), 11) + 0.5) / float(1 << 53)
    return F.floor(rate + u).cast("int")
