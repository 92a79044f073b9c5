"""The operators of this package applied to whole tables.

Every query takes (spark, tables_dir): the folder that holds ``documents.parquet`` (doc_id, text,
lang, source, n_chars), ``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet``
(vec_id, embedding).  Intermediate tables go to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.jobs import read_table
from fleetrecon.llm import (
    alignment,
    class_lm,
    licenses,
    line_dedup,
    mixing,
    packing,
    quality,
    quality_rules,
    secrets,
    simhash,
    token_files,
    vector_search,
)
from fleetrecon.llm.words import word_count
from fleetrecon.plans.versions import new_run_dir, write_table

GOOD_SCORE = 0.7


def fold(key: str, n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def mix_documents(spark, tables_dir) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2, 3 in turn
    and three epochs of a source at most."""
    run_dir = new_run_dir(spark, "mix_documents")
    docs = read_table(spark, tables_dir, "documents")
    sizes = write_table(
        docs.select("doc_id", "source", word_count("text").alias("size")), f"{run_dir}/sizes"
    )
    mixed = mixing.mix_sources(sizes, F.col("size"), F.col("source"), run_dir)
    return mixed.select(
        F.col("doc").getField("doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
        F.col("doc").getField("source").alias("source"),
    )


def near_duplicates(spark, tables_dir) -> DataFrame:
    """Groups of near-duplicate documents by SimHash over four-word shingles, four bits apart."""
    docs = read_table(spark, tables_dir, "documents")
    groups = simhash.simhash_groups(docs, new_run_dir(spark, "near_duplicates"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def site_line_dedup(spark, tables_dir) -> DataFrame:
    """The text of every document without the lines that its source repeats on many pages, and how
    many characters went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    kept = line_dedup.drop_boilerplate_lines(docs, new_run_dir(spark, "site_line_dedup"))
    whole = F.col("page").getField("text")
    return kept.select(
        F.col("page").getField("doc_id").alias("doc_id"), F.col("kept_text").alias("text"),
        (F.length(whole) - F.length("kept_text")).cast("long").alias("dropped_chars"),
    )


def quality_scores(spark, tables_dir) -> DataFrame:
    """A quality score for every document, learned without the labels of the fourth that is held
    out to measure it."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.train(docs, labels, lambda key: fold(key, 4) != 2)
    scored = docs.select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(True)).alias("held_out"), model.score_column("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def token_file_round_trip(spark, tables_dir) -> DataFrame:
    """Writes the token ids of every document to compressed files and reads them back."""
    folder = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(manifest, folder)


def nearest_embeddings(spark, tables_dir) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings").filter(vector_search.usable("embedding"))
    rows = rows.select("vec_id", vector_search.quantized("embedding").alias("vector"))
    return vector_search.top_k(rows.filter(F.col("vec_id") % 50 == 0), rows)


def text_likelihood(spark, tables_dir) -> DataFrame:
    """The log-probability of every document under a class-based bigram model, learned without the
    tenth that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    return class_lm.score_texts(docs, fold("doc_id", 10) == 0, new_run_dir(spark, "text_likelihood"))


def rule_verdicts(spark, tables_dir) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    stats = write_table(
        docs.select("doc_id", quality_rules.statistics_column("text").alias("s")).select("doc_id", "s.*"),
        f"{new_run_dir(spark, 'rule_verdicts')}/statistics",
    )
    judged = quality_rules.judge(stats, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "anomaly")


def license_notices(spark, tables_dir) -> DataFrame:
    """The license notices found in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def pack_sequences(spark, tables_dir) -> DataFrame:
    """Packs the token ids of all documents into sequences of 1024."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, new_run_dir(spark, "pack_sequences"))


def aligned_tokens(spark, tables_dir) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual the linked
    pairs of tokens are in the whole table."""
    run_dir = new_run_dir(spark, "aligned_tokens")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align_texts(read_table(spark, tables_dir, "documents"))
    aligned = write_table(
        aligned.withColumn("groups_sha256", digest).drop("groups"), f"{run_dir}/aligned"
    )
    return alignment.link_statistics(aligned, run_dir)


def secret_spans(spark, tables_dir) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the three plain kinds."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    plain = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
          for kind in plain],
        F.sha2(listed(F.filter("spans", lambda x: x.kind.isin(*plain))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
