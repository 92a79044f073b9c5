"""Both quality models on labelled documents they haven't seen, and counts against plain loops."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrecon.llm import quality, quality_rules, queries
from fleetrecon.llm.sampling import first_by_hash
from tests.llm.rows import documents, odd_documents


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_classifier_is_right_on_held_out_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.quality_scores(spark, tables).join(known, "doc_id").filter("held_out").collect()
    right = Counter((r.quality, r.quality == r.predicted) for r in rows)
    assert right[1, True] >= 0.97 * (right[1, True] + right[1, False])
    assert right[0, True] >= 0.75 * (right[0, True] + right[0, False])


def test_classifier_takes_odd_rows(spark):
    docs = documents(spark)
    known = labels(spark, [(i, i % 2, 0) for i in range(0, 30)] + [(None, 1, 0), (5, None, 0)])
    model = quality.train(docs, known, lambda key: F.lit(True))
    scores = [r[0] for r in docs.select(model.score_column("text")).collect()]
    assert len(scores) == len(odd_documents()) and all(0 <= x <= 1 for x in scores)


def test_without_labels_or_documents_the_prior_decides(spark):
    docs = documents(spark)
    model = quality.train(docs, labels(spark), lambda key: F.lit(True))
    assert {r[0] for r in docs.select(model.score_column("text")).collect()} == {0.5}
    quality.train(documents(spark, []), labels(spark, [(1, 1, 0)]), lambda key: F.lit(True))


def test_risk_never_rewards_negative_loss():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (400, 5)), rng.normal(-1, 1, (1000, 5))
    model = quality.fit(good[:200], np.r_[good[200:], bad[:800]], 0.2)
    assert (model.scores(good) > 0.5).mean() > 0.9 and (model.scores(bad) < 0.5).mean() > 0.9


def test_samples_are_the_smallest_hashes(spark):
    rows, hashed = spark.range(20_000), F.xxhash64("id")
    for n in (0, 1, 300, 30_000):
        want = [r.id for r in rows.orderBy(hashed).collect()[:n]]
        assert [r.id for r in first_by_hash(rows, hashed, n).collect()] == want


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_rule_counts():
    texts = [r[1] for r in odd_documents()] + [
        "a b c a b c", "x x x x", "a b c d a b c", "# $ | <>\n\n# $ | <>\n \n", "é é é é ß|ß",
    ]
    for text in texts:
        assert quality_rules.statistics(text)[:5] == plain_counts(text), repr(text)


def test_rules_agree_with_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.rule_verdicts(spark, tables).join(known, "doc_id").filter("not base_failed").collect()
    kept = Counter((r.quality, r.kept) for r in rows)
    assert kept[1, True] >= 0.97 * (kept[1, True] + kept[1, False])
    assert kept[0, False] >= 0.9 * (kept[0, True] + kept[0, False])


def test_forest_sets_odd_points_apart():
    rng = np.random.default_rng(1)
    x = np.r_[rng.normal(0, 1, (1000, 3)), [[9, 9, 9]]]
    scores = quality_rules.grow(x).scores(x)
    assert scores[-1] > np.quantile(scores[:-1], 0.999) and (scores > 0).all() and (scores < 1).all()


def test_rules_without_labels_or_documents(spark):
    def stats(rows):
        s = documents(spark, rows).select("doc_id", quality_rules.statistics_column("text").alias("s"))
        return s.select("doc_id", "s.*")

    judged = quality_rules.judge(stats(None), labels(spark)).collect()
    assert len(judged) == len(odd_documents())
    assert all(r.kept != r.base_failed for r in judged)  # nothing to calibrate with: all pass
    assert quality_rules.judge(stats([]), labels(spark)).count() == 0


@pytest.mark.parametrize("doc_id", [1, 3])
def test_samples_survive_repeated_ids(spark, doc_id):
    rows = spark.range(60_000).select(F.lit(doc_id).alias("id"), F.col("id").alias("n"))
    assert first_by_hash(rows, F.xxhash64("id"), 500, "n").count() == 500
