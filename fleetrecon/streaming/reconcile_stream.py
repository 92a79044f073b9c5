"""Keeping the dimension current while export files land, with Structured Streaming.

The exports of both feeds are file streams.  ``foreachBatch`` reads a batch's rows once and reduces
them to the latest row per feed, night and serial, as the greatest of several such rows is that of all
rows behind them.  It writes them to a folder of their own, then a record that makes them count.  A
batch replayed after a failure gives a second record, of which readers take one; a row that comes
twice changes no maximum.  So neither the order of the files nor their division into batches matters,
and no exported row is read again.

:func:`apply_nights` brings the dimension up to date.  It goes through the nights in date order
and logs a dimension version for each.  A version is used again only if it was made from the
version before it and from all the batches known now; otherwise the night is applied anew.  So a
file that lands behind later nights makes the job go on from the version before its night, and a
stop at any point only repeats the night in work.  Nothing is overwritten.

Staging follows the nightly job: a feed without rows for a night keeps those of its latest earlier
night, and the run time of night D is D + 1 day at 03:00, whatever the processing time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetrecon.functions.text import serial_key
from fleetrecon.operators import dedup, dimension, staging
from fleetrecon.plans import nightly, versions
from fleetrecon.plans.reconcile import default_run_time, rule_columns
from fleetrecon.spec import CLOUD, CLOUD_TEXT_COLUMNS, FEED_SPECS, FEEDS, ONPREM_TEXT_COLUMNS, export_schema

TEXT_COLUMNS = tuple(dict.fromkeys([*CLOUD_TEXT_COLUMNS, *ONPREM_TEXT_COLUMNS]))
NIGHT_KEY = ["snapshot_date", "serial_key"]


def export_stream(spark: SparkSession, folders: dict[str, str], files_per_batch: int) -> DataFrame:
    """Rows of both feeds as they land, with ``feed`` and every text column of either."""
    parts = []
    for feed in FEEDS:
        columns = CLOUD_TEXT_COLUMNS if feed == CLOUD else ONPREM_TEXT_COLUMNS
        rows = (
            spark.readStream.schema(export_schema(columns))
            .option("maxFilesPerTrigger", files_per_batch).parquet(folders[feed])
        )
        missing = {c: F.lit(None).cast("string") for c in TEXT_COLUMNS if c not in columns}
        parts.append(rows.withColumns({"feed": F.lit(feed), **missing}))
    return parts[0].unionByName(parts[1])


def _latest(rows: DataFrame, feed: str) -> DataFrame:
    """The latest row per night and serial of one feed, with what a later call of this needs.  Rows
    without a serial count as one serial, which tells that the feed has the night."""
    spec = FEED_SPECS[feed]
    payload = dict.fromkeys([spec.recency_column, *dedup.TIEBREAK, *rule_columns(feed)])
    return dedup.latest_per_key(rows, dedup.text_order(spec), list(payload), key=NIGHT_KEY, count=False)


def record_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Writes a batch's latest rows, then the record that makes them count."""
    tag, latest, seen = f"{batch_id}-{uuid.uuid4().hex}", [], Observation()
    for feed in FEEDS:
        rows = staging.staged_values(batch.filter(F.col("feed") == feed), FEED_SPECS[feed])
        rows = _latest(rows.withColumn("serial_key", serial_key("serial_number")), feed)
        latest.append(rows.withColumn("feed", F.lit(feed)))
    night = F.struct("feed", F.col("snapshot_date").cast("string"))
    both = latest[0].unionByName(latest[1], allowMissingColumns=True)
    both.observe(seen, F.collect_set(night).alias("nights")).write.partitionBy("feed", "snapshot_date").parquet(
        f"{state_dir}/latest/batch={tag}"
    )
    nights = {f: sorted(n for feed, n in seen.get["nights"] if feed == f) for f in FEEDS}
    versions.write_json_log(
        batch.sparkSession, f"{state_dir}/received_log/{tag}", {"batch": batch_id, "tag": tag, "nights": nights}
    )


def _log(spark: SparkSession, path: str) -> list[dict]:
    return versions.read_json_log(spark, path) if versions.path_exists(spark, path) else []


def received_batches(spark: SparkSession, state_dir: str) -> list[dict]:
    """One record per batch: the first by name, should a batch have been replayed."""
    first: dict[int, dict] = {}
    for r in sorted(_log(spark, f"{state_dir}/received_log"), key=lambda r: r["tag"]):
        first.setdefault(r["batch"], r)
    return [r for r in first.values() if any(r["nights"].values())]


def latest_rows(
    spark: SparkSession, batches: list[dict], state_dir: str, feed: str, night: str | None = None
) -> DataFrame | None:
    """The latest row per night and serial of a feed over all batches, or of one night.  Reads only the
    nights' own folders.  None if the feed has no rows."""
    parent = f"{state_dir}/latest"
    paths = [
        f"{parent}/batch={r['tag']}/feed={feed}" + (f"/snapshot_date={night}" if night else "")
        for r in batches if (night in r["nights"][feed] if night else r["nights"][feed])
    ]
    if not paths:
        return None
    rows = spark.read.option("basePath", parent).parquet(*paths)
    rows = rows.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return _latest(rows.filter(F.col("serial_key").isNotNull()), feed)


def apply_nights(spark: SparkSession, dim: DataFrame, state_dir: str) -> DataFrame:
    """The dimension after all nights received so far, starting from ``dim``."""
    batches = received_batches(spark, state_dir)
    nights_of = [sorted({n for found in r["nights"].values() for n in found}) for r in batches]
    known = {(r["night"], r["base"], r["batches"]): r for r in _log(spark, f"{state_dir}/applied")}
    run = {"dimension": ""}
    for night in sorted({n for nights in nights_of for n in nights}):
        base, n_batches = run["dimension"], sum(nights[0] <= night for nights in nights_of)
        if (night, base, n_batches) in known:
            run = known[night, base, n_batches]
            continue
        if base:
            current = versions.read_bucketed(spark, base, dimension.KEY, run["buckets"])
        else:
            current = dim
            dimension.require_valid(dim)
        folder = f"{state_dir}/nights/{night}-{uuid.uuid4().hex}"
        _, counts = nightly.reconcile(
            current, _winners(spark, batches, state_dir, night), default_run_time(dt.date.fromisoformat(night)),
            folder, run.get("buckets"),
        )
        run = {"night": night, "base": base, "batches": n_batches, **counts}
        versions.write_json_log(spark, f"{state_dir}/applied/{uuid.uuid4().hex}", run)
    if not run["dimension"]:
        return dim
    return versions.read_bucketed(spark, run["dimension"], dimension.KEY, run["buckets"])


def _winners(spark: SparkSession, batches: list[dict], state_dir: str, night: str) -> dict[str, DataFrame]:
    """Each feed's latest rows of the night, or of its latest earlier night if it has none."""
    found = {}
    for feed in FEEDS:
        own = max((n for r in batches for n in r["nights"][feed] if n <= night), default=None)
        rows = latest_rows(spark, batches, state_dir, feed, own) if own else None
        if rows is None:
            schema = export_schema(CLOUD_TEXT_COLUMNS if feed == CLOUD else ONPREM_TEXT_COLUMNS)
            nothing = staging.staged_values(spark.createDataFrame([], schema), FEED_SPECS[feed])
            rows = _latest(nothing.withColumn("serial_key", F.lit("")), feed)
        found[feed] = rows.drop("snapshot_date")
    return found


def receive(
    spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_batch: int = 1000
) -> None:
    """Records every export file that has landed since the last call, then returns."""
    query = (
        export_stream(spark, folders, files_per_batch)
        .writeStream.foreachBatch(lambda batch, n: record_batch(batch, n, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_reconcile(
    spark: SparkSession, folders: dict[str, str], dim: DataFrame, state_dir: str
) -> DataFrame:
    """Receives what has landed in the two feeds' ``folders`` and returns the dimension after it.
    Call it again whenever more files have landed, with the same ``state_dir``."""
    receive(spark, folders, state_dir)
    return apply_nights(spark, dim, state_dir)


def latest_per_serial(spark: SparkSession, folders: dict[str, str], state_dir: str) -> DataFrame:
    """Receives what has landed and returns the winning row of every night, feed and serial."""
    receive(spark, folders, state_dir)
    batches = received_batches(spark, state_dir)
    found = spark.createDataFrame(
        [], "snapshot_date date, feed string, serial_key string, source_file string, row_in_file bigint"
    )
    for feed in FEEDS:
        rows = latest_rows(spark, batches, state_dir, feed)
        if rows is not None:
            found = found.unionByName(
                rows.select("snapshot_date", F.lit(feed).alias("feed"), "serial_key", "source_file", "row_in_file")
            )
    return found
