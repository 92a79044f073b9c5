"""The stages of the corpus pipeline one after the other, and all of them as one run."""

from __future__ import annotations

import os

import corpus_pipeline
from fleetrecon.jobs import read_table
from fleetrecon.llm.words import words_of


def test_every_stage_passes_documents_on(spark, data_dir, run_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, tables, "documents")
    columns, known = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, tables).write.parquet(f"{run_dir}/{i}")
        docs = spark.read.parquet(f"{run_dir}/{i}")
        counts.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert {r.doc_id for r in docs.select("doc_id").collect()} <= known
    assert 0 < counts[0] < len(known) and counts[1] == counts[0] and 0 < counts[2] <= counts[1]
    assert docs.groupBy("doc_id").count().count() == before.select("doc_id").distinct().count()
    words = sum(len(words_of(r.text)) for r in before.collect())
    assert docs.agg({"length": "sum"}).first()[0] > words  # at least one token a word


def test_the_whole_run_packs_full_sequences(spark, data_dir):
    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    filled = [r["sum(length)"] for r in pieces.groupBy("sequence_id").sum("length").orderBy("sequence_id").collect()]
    assert len(filled) > 10 and set(filled[:-1]) == {1024}
