"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and returns the
documents that go on to the next stage, with the columns of the table ``documents``; the last
returns the packed pieces.  Every stage is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.jobs import read_table
from fleetrecon.llm import line_dedup, mixing, packing, quality, simhash
from fleetrecon.llm.queries import GOOD_SCORE
from fleetrecon.llm.words import word_count
from fleetrecon.plans.versions import new_run_dir, write_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  It learns from all labels."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), lambda key: F.lit(True))
    return docs.filter(model.score_column("text") >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without the lines that their source repeats on many pages."""
    kept = line_dedup.drop_boilerplate_lines(docs, new_run_dir(spark, "pipeline_lines"))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[
        changed.get(c, F.col("page").getField(c)).alias(c) for c in docs.columns
    ])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be repeated or NULL."""
    run_dir = new_run_dir(spark, "pipeline_duplicates")
    rows = write_table(
        docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
        f"{run_dir}/rows",
    )
    groups = simhash.simhash_groups(rows, run_dir, doc_id="row", text="doc.text")
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).getField("row")
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
        .groupBy("component_id").agg(first.alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of all sources by target weights, repeated where a source gets more than one
    epoch."""
    mixed = mixing.mix_sources(
        docs, word_count("text"), F.col("source"), new_run_dir(spark, "pipeline_mix")
    )
    return mixing.repeat_documents(mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 1024, with a record for each piece."""
    return packing.pack_documents(docs, new_run_dir(spark, "pipeline_packing"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the result of the last one."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
