"""The nightly job: load staging, reconcile, publish a new dimension version, log the run.

Every table of a run (staging, unified rows, quarantine, new keys, the new dimension) is written into
a folder of its own and read back, which both cuts the lineage and leaves an audit trail.  The run's
record in the log below the root is written last and names the new version, so a run that stops
leaves the version before it current, and nothing that is being read is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.operators import dedup, dimension, merge, staging
from fleetrecon.plans import versions
from fleetrecon.plans.reconcile import Exports, default_run_time, rule_columns
from fleetrecon.spec import CLOUD, FEED_SPECS, FEEDS, ONPREM


def validate_export(df: DataFrame, feed: str) -> None:
    """Checks that an export carries every column staging needs, before anything is replaced."""
    need = {"source_file", "row_in_file", "snapshot_date", "landed_at", *FEED_SPECS[feed].text_columns}
    missing = sorted(need - set(df.columns))
    if missing:
        raise ValueError(f"{feed} export lacks columns {missing}; staging left unchanged")


def load_staging(
    exports: Exports, night: dt.date, load_time: dt.datetime, run_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replaces each feed's staging with the night's rows, or keeps the feed's previous staging
    (its latest earlier night) when the night has no rows for it.

    Returns the per-feed report (feed, snapshot_date, status, rows_loaded) and the staging
    table of each feed, read back from the run folder."""
    spark = exports.cloud.sparkSession
    tables: dict[str, DataFrame] = {}
    report = []
    for feed in FEEDS:
        src = exports.of(feed)
        validate_export(src, feed)
        eff = exports.staging_night(feed, night)
        status = "loaded" if eff == night else "skipped"
        staged = staging.staged_values(staging.rows_of_night(src, eff), FEED_SPECS[feed])
        # A skipped feed keeps the load time of the night its rows came with.
        loaded_at = default_run_time(eff) if eff and status == "skipped" else load_time
        staged = staged.withColumn("ingested_at", F.lit(loaded_at).cast("timestamp_ntz"))
        table = versions.write_table(staged, f"{run_dir}/staging/{feed}")
        tables[feed] = table
        rows = table.count() if status == "loaded" else 0
        report.append((feed, night, status, rows))
    out = spark.createDataFrame(
        report, "feed string, snapshot_date date, status string, rows_loaded bigint"
    )
    return out, tables


def winning_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The latest row per serial of each feed's staging table, with what the merge reads of it."""
    return {
        f: dedup.latest_per_key(
            dedup.keyed_rows(tables[f], FEED_SPECS[f], distinct=False), dedup.text_order(FEED_SPECS[f]),
            ["source_file", "row_in_file", *rule_columns(f)], count=False,
        )
        for f in FEEDS
    }


def reconcile(
    dim: DataFrame, winners: dict[str, DataFrame], run_time: dt.datetime, run_dir: str,
    buckets: int | None = None,
) -> tuple[DataFrame, dict]:
    """Merges the winning rows, sets aside those that break a constraint, and upserts the rest.

    Writes the unified rows, the quarantine (with the rule broken), the keys of new serials and the
    new dimension, which it returns with the counts of the run.  ``buckets`` are the dimension's, if
    it is a version that was written here before; it then stays where it is while the night's rows
    are brought to it."""
    unified = versions.write_table(merge.unify_winners(winners), f"{run_dir}/unified")
    versions.write_table(dimension.constraint_violations(unified), f"{run_dir}/quarantine")
    passing = dimension.split_quarantine(unified)
    keys = versions.write_table(dimension.new_keys(dim, passing, buckets), f"{run_dir}/new_keys")
    before, inserted = dim.count(), keys.count()
    new = dimension.upsert(dim, passing, run_time, keys, buckets)
    if not buckets:  # else the upsert has left the rows in their buckets
        buckets = versions.buckets_for(before + inserted)
        new = new.repartition(buckets, dimension.KEY)
    new = versions.write_bucketed(new, f"{run_dir}/dimension", dimension.KEY, buckets)
    # A serial has a winner in a feed exactly if its unified row says that the feed holds it.
    n = dimension.broken_rules(unified).agg(
        F.count(F.lit(1)).alias("unified"), F.count_if(F.size("_rules") > 0).alias("quarantined"),
        F.count_if(F.col("in_intune") == 1).alias("cloud_keys"),
        F.count_if(F.col("in_sccm") == 1).alias("onprem_keys"),
    ).first().asDict()
    updated = n["unified"] - n["quarantined"] - inserted
    return new, {
        **n, "updated": updated, "inserted": inserted, "untouched": before - updated,
        "dimension_rows": before + inserted, "dimension": f"{run_dir}/dimension", "buckets": buckets,
    }


def published_runs(spark: SparkSession, root: str) -> list[dict]:
    """The records of the run log below ``root`` in order; the last one names what is current."""
    if not versions.path_exists(spark, f"{root}/runs"):
        return []
    return sorted(versions.read_json_log(spark, f"{root}/runs"), key=lambda r: (r["published_at"], r["night"]))


def publish(spark: SparkSession, root: str, *runs: dict) -> None:
    """Adds runs to the log below ``root``, under a path of its own.  What they name must be written."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    versions.write_json_log(spark, f"{root}/runs/{uuid.uuid4().hex}", *[{**r, "published_at": now} for r in runs])


def published_dimension(spark: SparkSession, root: str) -> DataFrame | None:
    """The dimension that the last run below ``root`` published."""
    runs = published_runs(spark, root)
    return _read_version(spark, runs[-1]) if runs else None


def _read_version(spark: SparkSession, run: dict) -> DataFrame:
    if "buckets" not in run:
        return spark.read.parquet(run["dimension"])
    return versions.read_bucketed(spark, run["dimension"], dimension.KEY, run["buckets"])


def run_night(
    dim: DataFrame, exports: Exports, night: dt.date, run_time: dt.datetime, root: str, last: dict | None
) -> dict:
    """Runs one night from what the run ``last`` published, or from ``dim`` if there was none, and
    publishes the result.  Returns the run's record.

    A feed with rows for the night gets a new staging table.  One without keeps the table of the
    last run, load time included, or gets that of its latest earlier night."""
    spark, folder = dim.sparkSession, f"{root}/{night.isoformat()}-{uuid.uuid4().hex[:12]}"
    staged, loaded_at = (dict(last[x]) if last and x in last else {} for x in ("staging", "loaded_at"))
    tables = {}
    for feed in FEEDS:
        validate_export(exports.of(feed), feed)
        own = exports.staging_night(feed, night)
        if own == night or feed not in staged:
            rows = staging.staged_values(staging.rows_of_night(exports.of(feed), own), FEED_SPECS[feed])
            staged[feed] = f"{folder}/staging/{feed}"
            if own:
                loaded_at[feed] = (run_time if own == night else default_run_time(own)).isoformat()
            tables[feed] = versions.write_table(rows, staged[feed])
        else:
            tables[feed] = spark.read.parquet(staged[feed])
    if last:
        dim = _read_version(spark, last)
    else:
        dimension.require_valid(dim)
    _, counts = reconcile(
        dim, winning_rows(tables), run_time, folder, last and last.get("buckets")
    )
    run = {"night": night.isoformat(), "staging": staged, "loaded_at": loaded_at, **counts}
    publish(spark, root, run)
    return run


def nightly_refresh(
    dim: DataFrame, exports: Exports, night: dt.date, run_time: dt.datetime | None, root: str
) -> DataFrame:
    """The whole nightly job for one night: updates the dimension published below ``root``, or ``dim``
    if there is none yet, and publishes the result there.  Returns one row of run counts."""
    spark, runs = dim.sparkSession, published_runs(dim.sparkSession, root)
    run = run_night(dim, exports, night, run_time or default_run_time(night), root, runs[-1] if runs else None)
    names = ("cloud_keys", "onprem_keys", "unified", "quarantined", "updated", "inserted", "untouched",
             "dimension_rows")
    rows = [spark.read.parquet(run["staging"][f]).count() for f in (CLOUD, ONPREM)]
    return spark.createDataFrame(
        [(night, *rows, *(run[c] for c in names))],
        "snapshot_date date, cloud_staged bigint, onprem_staged bigint, "
        + ", ".join(f"{c} bigint" for c in names),
    )


def catch_up(dim: DataFrame, exports: Exports, root: str) -> DataFrame:
    """Runs the nightly job for every night that the log below ``root`` lacks, in date order, each from
    what the run before it published.  A run that stopped before its record was written is repeated
    in new folders.  Returns one row per night."""
    spark, runs = dim.sparkSession, published_runs(dim.sparkSession, root)
    done = {r["night"] for r in runs}
    for night in exports.night_list():
        if night.isoformat() in done:
            continue
        if runs and night.isoformat() < runs[-1]["night"]:
            raise ValueError(f"{night} came after {runs[-1]['night']} was published; replay the nights")
        runs.append(run_night(dim, exports, night, default_run_time(night), root, runs[-1] if runs else None))

    def time(r: dict, feed: str) -> dt.datetime | None:
        return dt.datetime.fromisoformat(r["loaded_at"][feed]) if feed in r["loaded_at"] else None

    counts = ("unified", "quarantined", "updated", "inserted", "untouched", "dimension_rows")
    return spark.createDataFrame(
        [(dt.date.fromisoformat(r["night"]), time(r, CLOUD), time(r, ONPREM), *(r[c] for c in counts))
         for r in runs],
        "snapshot_date date, cloud_loaded_at timestamp_ntz, onprem_loaded_at timestamp_ntz, "
        + ", ".join(f"{c} bigint" for c in counts),
    )


def replay_nights(dim: DataFrame, exports: Exports, root: str | None = None) -> DataFrame:
    """The dimension after the nightly job has run for every night in date order."""
    root = root or versions.new_run_dir(dim.sparkSession, "replay")
    catch_up(dim, exports, root)
    return published_dimension(dim.sparkSession, root)
