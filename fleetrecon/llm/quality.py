"""A text-quality classifier learned from good examples and unlabelled text.

Positive-unlabelled learning needs trusted positives, any unlabelled text, and the share of
positives among all text (the class prior).  What a classifier loses on negatives is estimated as
its loss on the unlabelled text minus the part that the positives in it cause.  That estimate
can't really be below zero; once it falls there, the model has begun to learn its sample by heart,
and a step back is taken instead (the non-negative risk estimator of Kiryo et al., 2017).

The model is logistic, on the shares of the 256 byte values and a few measures of form, all from
the whole text.  It is fitted on a bounded sample and then scores every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.sampling import first_by_hash
from fleetrecon.llm.words import words_of

SYMBOLS = list(b"!#$%&*+/<=>@^_`{|}~")
FORM = 7
N_FEATURES = 256 + FORM
BYTE_WEIGHT = 0.03  # against 1 for the measures of form; few texts can't teach 256 values


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of all byte values; then the share of words seen before, of
    words equal to the one before and of lines seen before, mean word length, the share of
    capitals among letters, the share of symbols, and 1 if the text is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(N_FEATURES, np.float32)
    words = words_of(text)
    if not words:
        out[-1] = 1
        return out
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    in_a_row = sum(map(eq, words, words[1:]))
    out[:256] = np.sqrt(counts / len(raw))
    out[256:-1] = (
        1 - len(set(words)) / len(words), in_a_row / len(words), 1 - len(set(lines)) / len(lines),
        min(len(raw) / len(words), 50) / 50, capitals / max(1, capitals + small),
        counts[SYMBOLS].sum() / len(raw),
    )
    return out


@dataclass(frozen=True)
class Model:
    """``sigmoid(x @ weights + bias)`` estimates the probability that a text is good."""

    weights: np.ndarray
    bias: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -50, 50)))

    def score_column(self, text: str) -> Column:
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            x = np.zeros((len(texts), N_FEATURES), np.float32)
            for i, value in enumerate(texts):
                x[i] = features(value)
            return pd.Series(self.scores(x).astype(float))

        return score(text)


def fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float,
    weight: np.ndarray | float = 1.0, steps: int = 600, rate: float = 0.05, decay: float = 1e-3,
) -> Model:
    """Minimises ``prior * L+(positive) + max(0, L-(unlabelled) - prior * L-(positive))`` for the
    logistic loss, with Adam steps over the whole sample.

    Features with a small ``weight`` need more evidence.  If a sample is empty, every text gets the prior as its score."""
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(N_FEATURES), start)
    mean, scale = unlabelled.mean(axis=0), (unlabelled.std(axis=0) + 1e-3) / weight
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = start
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) for x in (p, u))
        negative_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        as_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        as_positive = prior * (p.T @ (sp - 1)) / len(p)
        slope = as_positive + as_negative if negative_risk >= 0 else -as_negative
        slope = slope + decay * np.r_[w[:-1], 0]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(w[:-1] / scale, float(w[-1] - (mean / scale) @ w[:-1]))


def _sample(docs: DataFrame, n: int, among: DataFrame | None = None) -> np.ndarray:
    """Features of ``n`` documents (id, text) at random, by the hash of their id, so always the
    same ones; only of those whose id is in ``among``, if given.

    The sample is chosen by the ids alone.  They are few, so the texts are then picked out where
    they lie."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: features(x).tobytes())

    ids = docs.select("id") if among is None else docs.select("id").join(among, "id", "left_semi")
    chosen = first_by_hash(ids.dropna(), F.xxhash64(F.lit("sample"), "id"), n, "id").collect()
    few = docs.sparkSession.createDataFrame(chosen, ids.schema)
    rows = docs.join(F.broadcast(few), "id", "left_semi").select("id", packed("text").alias("x"))
    found = [np.frombuffer(r.x, np.float32) for r in sorted(rows.collect())]
    return np.array(found).reshape(-1, N_FEATURES)


def train(
    docs: DataFrame, labels: DataFrame, may_learn: Callable[[str], Column],
    doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 8000,
) -> Model:
    """A model from the documents for which ``may_learn``, given the name of an id column, holds.

    Labels of 1 mark the trusted positives; all such documents, labelled or not, serve as the
    unlabelled text.  The class prior is the share of 1 among all labels that may be learned
    from.  ``sample`` bounds how many texts of either kind the model is fitted on."""
    known = (
        labels.filter(F.col(label).isin(0, 1))
        .select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
        .filter(may_learn("id"))
    )
    good, n = known.agg(F.sum("label"), F.count("label")).first()
    prior = min(max((good or 0) / n, 0.01), 0.99) if n else 0.5
    unlabelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter(
        may_learn("id")
    )
    trusted = known.filter(F.col("label") == 1)
    return fit(
        _sample(unlabelled, sample, trusted), _sample(unlabelled, sample), prior,
        np.r_[np.full(256, BYTE_WEIGHT), np.ones(FORM)],
    )
