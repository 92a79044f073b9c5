"""Quality rules judged together by an isolation forest.

Each rule measures one thing in a text (symbols, repeated lines, repeated phrases, ...).  Fixed
limits on single measures miss texts that are odd only in combination.  An isolation forest splits
the space of measures at random: ordinary texts lie close together and take many splits to set
apart, odd ones take few.  The path length that separates good from bad is taken from labelled
documents.  Two plain rules stay beside it: a text must have enough words, and at most half of
them may stand in repeated phrases.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.sampling import first_by_hash
from fleetrecon.llm.words import words_of

SYMBOLS = b"#*$%&|<>"
STOPS = b".,;:!?"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPE = ("n_lines", "n_capitals", "n_letters", "n_stops")
STATISTICS = "struct<" + ", ".join(f"{x}: bigint" for x in COUNTS + SHAPE) + ">"
PHRASE = 3


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a phrase of three words that the text has twice or more."""
    phrases = list(zip(words, words[1:], words[2:], strict=False))
    count = Counter(phrases)
    if len(count) == len(phrases):
        return 0
    starts = np.fromiter((count[x] > 1 for x in phrases), bool, len(phrases))
    inside = np.zeros(len(words), bool)
    for i in range(PHRASE):
        inside[i : i + len(starts)] |= starts
    return int(inside.sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS and SHAPE for a whole text; zeros for None."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    joined = b"".join(words)
    code_points = len(joined.decode("utf-8", "surrogatepass"))
    capitals = len(joined) - len(joined.translate(None, bytes(range(65, 91))))
    small = len(joined) - len(joined.translate(None, bytes(range(97, 123))))
    return (
        len(words), code_points, len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
        len(lines), capitals, capitals + small, len(joined) - len(joined.translate(None, STOPS)),
    )


def statistics_column(text: str) -> Column:
    @F.pandas_udf(STATISTICS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(x) for x in texts], columns=[*COUNTS, *SHAPE], dtype="int64")

    return measure(text)


def fails_plain_rules(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    return (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent
    )


def measures(stats: pd.DataFrame) -> np.ndarray:
    """What the forest sees: shares, which don't depend on a text's length, in whole tenths, those of
    repetition in halves, and the mean word length in steps of two.  Finer values would set
    ordinary texts apart for trifles, such as one repeated line in a short text."""
    s = stats.astype(float)
    words, chars = s["n_words"].clip(lower=1), s["word_chars"].clip(lower=1)
    return np.column_stack([
        10 * s["n_symbols"] / chars, 10 * s["n_stops"] / chars,
        10 * s["n_capitals"] / s["n_letters"].clip(lower=1),
        2 * s["n_dup_lines"] / s["n_lines"].clip(lower=1), 2 * s["n_repeat_words"] / words,
        s["word_chars"] / words / 2,
    ]).round()


def average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, float)
    more = np.maximum(n, 2)
    return np.where(n > 1, 2 * (np.log(np.maximum(more - 1, 1)) + 0.5772156649) - 2 * (more - 1) / more, 0)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays over nodes; node i has the children 2i + 1 and 2i + 2.  A leaf has the
    limit infinity, so that every point stays on its left, and keeps its path length."""

    feature: np.ndarray  # trees x nodes
    limit: np.ndarray
    path: np.ndarray
    expected: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; about 0.5 is ordinary."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        depth = int(np.log2(self.feature.shape[1] + 1)) - 1
        for feature, limit, path in zip(self.feature, self.limit, self.path, strict=True):
            at = np.zeros(len(x), int)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] >= limit[at])
            total += path[at]
        return 2.0 ** (-total / len(self.feature) / self.expected)


def grow(sample: np.ndarray, trees: int = 100, points: int = 256, seed: int = 0) -> Forest:
    """A forest whose trees each isolate ``points`` random rows of the sample."""
    rng = np.random.default_rng(seed)
    points = min(points, len(sample))
    depth = max(1, int(np.ceil(np.log2(max(points, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, nodes), int)
    limit, path = np.full((trees, nodes), np.inf), np.zeros((trees, nodes))

    def split(tree: int, node: int, level: int, x: np.ndarray) -> None:
        low, high = (x.min(axis=0), x.max(axis=0)) if len(x) else (np.zeros(1), np.zeros(1))
        open_features = np.flatnonzero(high > low)
        if level == depth or not len(open_features):
            leaf = node
            for _ in range(depth - level):  # points walk on to the lowest level on the left
                leaf = 2 * leaf + 1
            path[tree, leaf] = level + average_path(len(x))
            return
        k = rng.choice(open_features)
        at = rng.uniform(low[k], high[k])
        feature[tree, node], limit[tree, node] = k, at
        split(tree, 2 * node + 1, level + 1, x[x[:, k] < at])
        split(tree, 2 * node + 2, level + 1, x[x[:, k] >= at])

    for tree in range(trees):
        split(tree, 0, 0, sample[rng.choice(len(sample), points, replace=False)])
    return Forest(feature, limit, path, float(max(average_path(points), 1e-9)))


def anomaly_column(forest: Forest) -> Column:
    @F.pandas_udf("double")
    def anomaly(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.scores(measures(stats)))

    return anomaly(F.struct(*COUNTS, *SHAPE))


def fit_forest(stats: DataFrame, sample: int = 20_000) -> Forest | None:
    """A forest from at most ``sample`` documents at random, always the same ones; None if there
    are no documents.  ``stats`` has a row per document with ``doc_id`` and the statistics."""
    rows = first_by_hash(stats, F.xxhash64(F.lit("forest"), "doc_id", *COUNTS), sample, *COUNTS)
    x = measures(rows.select(*COUNTS, *SHAPE).toPandas())
    return grow(x) if len(x) else None


def calibrate(scored: DataFrame, labels: DataFrame, label: str = "quality", steps: int = 1000) -> float:
    """The anomaly from which on a document is rejected: the limit that gets most labels right.
    1 if one kind of label is missing.

    All labelled documents count; they come to the driver as at most ``steps`` + 1 sums."""
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    steps_of = scored.join(known, "doc_id").groupBy(F.floor(F.col("anomaly") * steps).alias("step"))
    sums = steps_of.agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    table = sums.orderBy("step").toPandas()
    good, bad = table["good"].to_numpy(float), table["bad"].to_numpy(float)
    if not good.sum() or not bad.sum():
        return 1.0
    right = np.cumsum(good) - np.cumsum(bad)
    return float((table["step"].iloc[int(np.argmax(right))] + 1) / steps)


def judge(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (a plain rule is broken), ``anomaly`` and ``kept`` to the statistics.

    A document is kept if it breaks no plain rule and is no more anomalous than the limit found
    with the labelled documents.  A NULL or empty text has no words, so a plain rule rejects it."""
    stats = stats.withColumn("base_failed", fails_plain_rules())
    forest = fit_forest(stats.filter(~F.col("base_failed")))
    if forest is None:  # nothing to judge
        return stats.withColumns({"anomaly": F.lit(1.0), "kept": F.lit(False)})
    scored = stats.withColumn("anomaly", anomaly_column(forest))
    limit = calibrate(scored.filter(~F.col("base_failed")), labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
