"""The class model: exact counts and base scores, real probabilities, better held-out scores."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetrecon.llm import class_lm, queries
from fleetrecon.llm.words import words_of
from tests.llm.rows import documents, odd_documents


def small_model(monkeypatch):
    """Most words outside the lexicon and several chunks, so that both ways of counting are used."""
    for name, value in {"LEXICON": 20, "OTHER": 21, "CLASSES": 4, "END_CLASS": 4, "NO_CLASS": 5,
                        "NEIGHBOURS": 6, "TOKENS_IN_CHUNK": 500}.items():
        monkeypatch.setattr(class_lm, name, value)


@pytest.mark.parametrize("lexicon", ["large", "small"])
def test_counts_and_base_scores(spark, run_dir, monkeypatch, lexicon):
    if lexicon == "small":
        small_model(monkeypatch)
    held_out = F.col("doc_id") % 5 == 0
    rows = odd_documents()
    got = class_lm.score_texts(documents(spark, rows), held_out, run_dir).collect()
    tokens = [(r[0], [*words_of(r[1], lower=True), None]) for r in rows]
    seen = Counter(t for i, ts in tokens if i % 5 for t in ts)
    total, types = sum(seen.values()), len(seen)
    norm = math.log10(total + 0.1 * (types + 1))
    want = [
        (i, i % 5 == 0, len(ts), sum(seen[t] > 0 for t in ts), total,
         pytest.approx(sum(math.log10(seen[t] + 0.1) - norm for t in ts)))
        for i, ts in tokens
    ]
    assert sorted(tuple(r)[:6] for r in got) == sorted(want, key=lambda x: x[:5])
    assert all(r.score < 0 for r in got)


def test_most_frequent_words(spark):
    rows = [(f"w{i:02}".encode(), n) for i, n in enumerate([1, 8, 7, 8, 3, 4, 15, 16, 1, 4])]
    counts = spark.createDataFrame(rows, "word binary, n long")
    for size in (1, 3, 6, 9, 20):
        want = sorted(rows, key=lambda r: (-r[1], r[0]))[:size]
        got = class_lm.most_frequent(counts, size).collect()
        assert [(bytes(r.word), r.n) for r in got] == want
    assert class_lm.most_frequent(counts.limit(0), 3).count() == 0


def test_scores_equal_a_plain_class_model(spark, run_dir, monkeypatch):
    """The same model in plain Python, from the classes found: scores agree, and after any class
    the probabilities of all words, the end and one unseen word add up to 1."""
    small_model(monkeypatch)
    rows = [*odd_documents(), (None, "an id that is NULL", None, None, 0, None, 0),
            (2**60 + 1, "the the neverseen neverseen the", None, None, 0, None, 0)]
    held_out = (F.col("doc_id") % 5 == 0) | (F.col("doc_id") > 2**60)
    got = class_lm.score_texts(documents(spark, rows), held_out, run_dir).collect()
    table = {bytes(r.word): (r["class"], r.n) for r in spark.read.parquet(f"{run_dir}/classes").collect()}
    texts = [(r[0], [*words_of(r[1], lower=True), None]) for r in rows]
    train = [ts for i, ts in texts if i is not None and i % 5 and i <= 2**60]
    assert {w: n for w, (_, n) in table.items()} == Counter(w for ts in train for w in ts[:-1])

    types = Counter(k for k, _ in table.values())
    unseen = min(types, key=lambda k: (-types[k], k))
    table[None], types["end"] = ("end", len(train)), 1
    types[unseen] += 1
    pairs, words = Counter(), Counter()
    for ts in train:
        before = "end"
        for t in ts:
            kind = table[t][0]
            pairs[before, kind] += 1
            pairs["unseen", kind] += 1
            words[kind] += 1
            before = kind

    def probability(before, word):
        kind, n = table.get(word, (unseen, 0))
        after = sum(pairs[before, k] + 0.1 for k in types)
        return (pairs[before, kind] + 0.1) / after * (n + 0.1) / (words[kind] + 0.1 * types[kind])

    for before in [*types, "unseen"]:
        assert sum(probability(before, w) for w in [*table, b"neverseen"]) == pytest.approx(1)
    want = []
    for i, ts in texts:
        kinds = ["end", *(table.get(t, ("unseen", 0))[0] for t in ts)]
        want.append((str(i), len(ts), sum(math.log10(probability(b, t)) for b, t in zip(kinds, ts, strict=False))))
    found = sorted((str(r.doc_id), r.n_tokens, r.score) for r in got)
    assert [(i, n, pytest.approx(s)) for i, n, s in sorted(want)] == found


def test_exchange_never_ends_less_likely_than_it_began(spark, monkeypatch):
    small_model(monkeypatch)
    docs = documents(spark).select(F.col("doc_id").cast("string"), F.lit(False).alias("held_out"), "text")
    words = class_lm.most_frequent(class_lm.count_words(docs), class_lm.LEXICON).collect()
    encoded = class_lm.encode(docs, [bytes(r.word) for r in words])
    fits = []
    for passes in (0, 1, 3):
        monkeypatch.setattr(class_lm, "PASSES", passes)
        classes, _ = class_lm.exchange(encoded)
        fits.append(class_lm.class_fit(class_lm.neighbour_counts(encoded, classes), classes))
    assert fits == sorted(fits) and fits[0] < fits[-1]


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_dir):
    rows = queries.text_likelihood(spark, os.path.join(data_dir, "sf0.01")).filter("held_out")
    score, base, n = rows.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score / n > base / n + 0.1


def test_without_training_texts(spark, run_dir):
    got = class_lm.score_texts(documents(spark), F.lit(True), run_dir).collect()
    assert len(got) == len(odd_documents()) and all(r.n_known == r.train_tokens == 0 for r in got)
    assert class_lm.score_texts(documents(spark, []), F.lit(True), f"{run_dir}/none").count() == 0
