"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``<name>.parquet``) and returns a DataFrame.  Parameters have defaults that describe the usual
nightly run: the night is the latest night present in the exports, the run time is 03:00 the
next morning, and jobs that write put their output in a fresh run folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.functions.text import loose_key, serial_key
from fleetrecon.operators import dedup, dimension, merge, staging
from fleetrecon.plans import history, inventory, nightly, quality, reports, sharing, versions
from fleetrecon.plans.reconcile import Exports, default_run_time, unified_staging as _unified
from fleetrecon.plans.reconcile import keyed, rule_columns, winners
from fleetrecon.sources import landing as landing_files
from fleetrecon.spec import (
    CLOUD,
    CLOUD_TEXT_COLUMNS,
    DIMENSION_COLUMNS,
    FEED_SPECS,
    FEEDS,
    ONPREM,
    ONPREM_TEXT_COLUMNS,
    export_schema,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, tables_dir: str) -> Exports:
    """Both export tables, read with their declared schema (every export field as text), so a
    field that arrives with another type fails the read instead of being converted."""
    root = tables_dir.rstrip("/")
    return Exports(
        spark.read.schema(export_schema(CLOUD_TEXT_COLUMNS)).parquet(f"{root}/cloud_export.parquet"),
        spark.read.schema(export_schema(ONPREM_TEXT_COLUMNS)).parquet(
            f"{root}/onprem_export.parquet"
        ),
    )


def _night(exports: Exports, night: dt.date | None) -> dt.date:
    return night if night is not None else exports.latest_night()


# --- staging -------------------------------------------------------------------------------


def _stage(spark, tables_dir, feed, night, load_time, run_dir) -> DataFrame:
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    staged = staging.stage_export(
        ex.of(feed), FEED_SPECS[feed], night, load_time or default_run_time(night)
    )
    # The staging table appears only when the whole night has been read and written.
    run_dir = run_dir or versions.new_run_dir(spark, f"stage_{feed}_export")
    return versions.write_table(staged, f"{run_dir}/staging/{feed}")


def stage_cloud_export(spark, tables_dir, night=None, load_time=None, run_dir=None) -> DataFrame:
    """One night's cloud export as the typed staging table (tokens as NULL, load time),
    written to a new staging folder and returned from it."""
    return _stage(spark, tables_dir, CLOUD, night, load_time, run_dir)


def stage_onprem_export(spark, tables_dir, night=None, load_time=None, run_dir=None) -> DataFrame:
    """One night's on-prem export as the typed staging table (integer resource id), written to
    a new staging folder and returned from it."""
    return _stage(spark, tables_dir, ONPREM, night, load_time, run_dir)


def load_staging(spark, tables_dir, night=None, load_time=None, run_dir=None) -> DataFrame:
    """Loads both feeds' staging for a night into a run folder; one report row per feed."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    run_dir = run_dir or versions.new_run_dir(spark, "load_staging")
    report, _ = nightly.load_staging(ex, night, load_time or default_run_time(night), run_dir)
    return report


# --- keys and deduplication -----------------------------------------------------------------


def _raw_serials(ex: Exports) -> DataFrame:
    return (
        ex.cloud.select("serial_number")
        .unionByName(ex.onprem.select("serial_number"))
        .filter(F.col("serial_number").isNotNull())
        .distinct()
    )


def normalize_serials(spark, tables_dir) -> DataFrame:
    """Every distinct raw serial spelling with the reconciliation's match key."""
    raw = _raw_serials(read_exports(spark, tables_dir))
    return raw.select(
        F.col("serial_number").alias("raw_serial"), serial_key("serial_number").alias("serial_key")
    )


def normalize_serials_loose(spark, tables_dir) -> DataFrame:
    """Every distinct raw serial with the offline matcher's looser key."""
    raw = _raw_serials(read_exports(spark, tables_dir))
    return raw.select(
        F.col("serial_number").alias("raw_serial"), loose_key("serial_number").alias("loose_key")
    )


def latest_per_serial(spark, tables_dir, night=None, feeds=FEEDS) -> DataFrame:
    """Winning row per (feed, serial key) of a night, recency compared as text."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    parts = [
        winners(ex, f, night, columns=[]).select(
            F.lit(f).alias("feed"), "serial_key", "source_file", "row_in_file", "n_rows"
        )
        for f in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_serial_parsed(spark, tables_dir, night=None, feeds=FEEDS) -> DataFrame:
    """Winning row per (feed, serial key) of a night, recency compared as a parsed time."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    parts = [
        winners(ex, f, night, by="parsed", columns=[]).select(
            F.lit(f).alias("feed"), "serial_key", "source_file", "row_in_file",
            "recency_time", "n_rows",
        )
        for f in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ranking(spark, tables_dir, night=None) -> DataFrame:
    """Every staged row of keys with two or more rows, with its rank (1 wins)."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    parts = []
    for f in FEEDS:
        spec = FEED_SPECS[f]
        rows = keyed(ex, f, night).select("serial_key", spec.recency_column, *dedup.TIEBREAK)
        ranked = dedup.rank_rows(rows, dedup.text_order(spec))
        parts.append(
            ranked.filter(F.col("n_rows") >= 2).select(
                F.lit(f).alias("feed"),
                "source_file",
                "row_in_file",
                "serial_key",
                F.col("rank").cast("int").alias("rank"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.col(spec.recency_column).isNotNull().alias("has_recency"),
            )
        )
    return parts[0].unionByName(parts[1])


def blank_key_rejects(spark, tables_dir) -> DataFrame:
    """Distinct export rows (all nights) dropped for a missing or blank serial."""
    ex = read_exports(spark, tables_dir)
    parts = []
    for f in FEEDS:
        df = ex.of(f)
        parts.append(
            df.filter(serial_key("serial_number").isNull())
            .dropDuplicates(["source_file", "row_in_file"])
            .select(
                F.lit(f).alias("feed"), "source_file", "row_in_file", "snapshot_date",
                F.col("serial_number").alias("raw_serial"),
            )
        )
    return parts[0].unionByName(parts[1])


# --- merge and upsert -----------------------------------------------------------------------


def unified_staging(spark, tables_dir, night=None) -> DataFrame:
    """One merged row per device of a night, cloud values first."""
    ex = read_exports(spark, tables_dir)
    return _unified(ex, _night(ex, night))


def constraint_violations(spark, tables_dir, night=None) -> DataFrame:
    """Unified rows of a night that break a dimension constraint, one row per rule."""
    ex = read_exports(spark, tables_dir)
    return dimension.constraint_violations(_unified(ex, _night(ex, night)))


def assign_surrogate_keys(spark, tables_dir, night=None) -> DataFrame:
    """Surrogate keys for the night's serials that are new to the dimension."""
    ex = read_exports(spark, tables_dir)
    dim = read_table(spark, tables_dir, "endpoint_dim")
    passing = dimension.split_quarantine(_unified(ex, _night(ex, night)))
    new = passing.select("ssot_serial_number").join(
        dim.select("ssot_serial_number"), "ssot_serial_number", "left_anti"
    )
    return dimension.assign_surrogate_keys(new, dim)


def upsert_dimension(spark, tables_dir, night=None) -> DataFrame:
    """Action (updated, inserted, untouched) and key of every serial after a night's merge."""
    ex = read_exports(spark, tables_dir)
    dim = read_table(spark, tables_dir, "endpoint_dim")
    passing = dimension.split_quarantine(_unified(ex, _night(ex, night)))
    return dimension.upsert_actions(dim, passing)


def reconcile_endpoints(spark, tables_dir, night=None, run_time=None, run_dir=None) -> DataFrame:
    """The reconciliation of a night against the stored dimension; writes the new version to
    a fresh folder and returns it read back."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    dim = _dim(spark, tables_dir)
    dimension.require_valid(dim)
    run_dir = run_dir or versions.new_run_dir(spark, "reconcile_endpoints")
    best = {f: winners(ex, f, night, counts=False, columns=rule_columns(f)) for f in FEEDS}
    return nightly.reconcile(dim, best, run_time or default_run_time(night), run_dir)[0]


def nightly_refresh(spark, tables_dir, night=None, run_time=None, root=None) -> DataFrame:
    """The whole nightly job from exports to a new dimension version; one row of counts.  With a
    lasting ``root``, the run goes on from the version published there, and reports given the same
    ``root`` read the new one."""
    ex = read_exports(spark, tables_dir)
    root = root or versions.new_run_dir(spark, "nightly_refresh")
    return nightly.nightly_refresh(_dim(spark, tables_dir), ex, _night(ex, night), run_time, root)


def replay_snapshots(spark, tables_dir, root=None) -> DataFrame:
    """The dimension rebuilt by applying every night in date order to the stored one.

    All nights are computed in one set-based job (see :mod:`fleetrecon.plans.history`) and published
    below ``root``, each as a version of its own.  Returns the version after the last night."""
    root = root or versions.new_run_dir(spark, "replay_snapshots")
    return _replay(read_exports(spark, tables_dir), _dim(spark, tables_dir), root)


def _replay(ex: Exports, dim: DataFrame, root: str) -> DataFrame:
    nights = ex.night_list()
    if not nights:
        return dim
    # Rebalancing gives each night few files of a sensible size, and more than one if it is large.
    hist = _history(ex, dim, root).hint("rebalance", "snapshot_date")
    hist.write.partitionBy("snapshot_date").parquet(f"{root}/dimension")
    nightly.publish(dim.sparkSession, root, *[
        {"night": n.isoformat(), "dimension": f"{root}/dimension/snapshot_date={n.isoformat()}"} for n in nights
    ])
    return nightly.published_dimension(dim.sparkSession, root)


def initial_load(spark, tables_dir, root=None) -> DataFrame:
    """A first deployment: creates empty staging tables and an empty dimension, then builds the
    dimension from the exports of all nights.  The stored dimension is not read."""
    root = root or versions.new_run_dir(spark, "initial_load")
    tables = versions.init_tables(spark, f"{root}/tables")
    return _replay(read_exports(spark, tables_dir), spark.read.parquet(tables["dimension"]), root)


def _history(ex: Exports, dim: DataFrame, run_dir: str) -> DataFrame:
    """Dimension after every night, from all nights' unified rows written once to the run
    folder (they feed several joins, so they are computed a single time)."""
    unified = versions.write_table(history.unified_all(ex), f"{run_dir}/unified")
    violations = versions.write_table(history.violations_all(unified), f"{run_dir}/quarantine")
    return history.dimension_history(ex, dim, unified, violations)


def replay_nightly_loop(spark, tables_dir, root=None) -> DataFrame:
    """The same replay run as the literal nightly job, one night after another."""
    return nightly.replay_nights(_dim(spark, tables_dir), read_exports(spark, tables_dir), root)


def catch_up_refresh(spark, tables_dir, root=None) -> DataFrame:
    """The nightly job for every night in turn, each from what the run before it published; one
    row of counts per night.  With a lasting ``root``, only nights not yet run are run."""
    root = root or versions.new_run_dir(spark, "catch_up_refresh")
    return nightly.catch_up(_dim(spark, tables_dir), read_exports(spark, tables_dir), root)


def refresh_and_audit(spark, tables_dir, root=None) -> DataFrame:
    """Brings the dimension up to the latest night, then audits what was published: devices per
    management state, gaps in the data, and devices that no run has matched for over a week."""
    root = root or versions.new_run_dir(spark, "refresh_and_audit")
    catch_up_refresh(spark, tables_dir, root)
    reporting_view(spark, tables_dir, root)
    last = nightly.published_runs(spark, root)[-1:]
    night = dt.date.fromisoformat(last[0]["night"]) if last else dt.date.min
    return reports.fleet_audit(_dim(spark, tables_dir, root), default_run_time(night))


def _landed(tables_dir: str) -> dict[str, str]:
    """Patterns of both feeds' exports that fit a table of one file as well as a folder of files."""
    return {f: f"{tables_dir.rstrip('/')}/{f}_export*" for f in FEEDS}


def stream_latest_per_serial(spark, tables_dir, state_dir=None) -> DataFrame:
    """The winning export row of every night, feed and serial, kept up to date as files land.  With a
    lasting ``state_dir``, only files not yet seen are read."""
    from fleetrecon.streaming import reconcile_stream

    state_dir = state_dir or versions.new_run_dir(spark, "stream_latest_per_serial")
    return reconcile_stream.latest_per_serial(spark, _landed(tables_dir), state_dir)


def stream_reconcile(spark, tables_dir, state_dir=None) -> DataFrame:
    """The dimension after all export files that have landed, read as a stream.  With a lasting
    ``state_dir``, only files not yet seen are read."""
    from fleetrecon.streaming import reconcile_stream

    state_dir = state_dir or versions.new_run_dir(spark, "stream_reconcile")
    return reconcile_stream.stream_reconcile(spark, _landed(tables_dir), _dim(spark, tables_dir), state_dir)


def dimension_as_of(spark, tables_dir, night=dt.date(2026, 11, 7)) -> DataFrame:
    """The dimension as it stood after a night, whatever was exported later."""
    ex, dim = read_exports(spark, tables_dir), _dim(spark, tables_dir)
    until = F.col("snapshot_date") <= F.lit(night)
    ex = Exports(ex.cloud.filter(until), ex.onprem.filter(until))
    if not ex.night_list():
        return dim.select(*DIMENSION_COLUMNS)
    return history.dimension_after(ex, dim)


def dimension_history(spark, tables_dir) -> DataFrame:
    """One row per device and period in which none of its attributes changed."""
    ex, dim = read_exports(spark, tables_dir), _dim(spark, tables_dir)
    hist = _history(ex, dim, versions.new_run_dir(spark, "dimension_history"))
    return history.attribute_periods(dim, hist)


def device_activity_report(spark, tables_dir) -> DataFrame:
    """Export rows and devices per night, feed and device attributes, through the surrogate key."""
    ex = read_exports(spark, tables_dir)
    return quality.device_activity(ex, reports.reporting_view(history.dimension_after(ex, _dim(spark, tables_dir))))


def recover_blank_serials(spark, tables_dir) -> DataFrame:
    """For every row dropped for its blank serial, the serial that the same machine has elsewhere."""
    return quality.recovered_serials(read_exports(spark, tables_dir))


def kpi_trend(spark, tables_dir) -> DataFrame:
    """Dashboard measures of the replayed dimension after every night."""
    return history.kpi_trend(read_exports(spark, tables_dir), _dim(spark, tables_dir))


# --- reports (of the dimension published below ``root``, or else of the stored one) ------------


def _dim(spark, tables_dir, root=None) -> DataFrame:
    """The dimension that the last run below ``root`` published; the stored one without a run."""
    published = nightly.published_dimension(spark, root) if root else None
    return read_table(spark, tables_dir, "endpoint_dim") if published is None else published


def validate_dimension(spark, tables_dir, root=None, run_dir=None) -> DataFrame:
    """Rows of the dimension that break each rule of its table definition.  The rows themselves are
    listed in ``faults`` in the run's folder; a dimension that has any is not updated."""
    run_dir = run_dir or versions.new_run_dir(spark, "validate_dimension")
    faults = versions.write_table(
        dimension.table_faults(_dim(spark, tables_dir, root)), f"{run_dir}/faults"
    )
    rules = spark.createDataFrame([(r,) for r in dimension.TABLE_RULES], "rule string")
    return rules.join(faults.groupBy("rule").count(), "rule", "left").select(
        "rule", F.coalesce("count", F.lit(0)).alias("n_rows")
    )


def reporting_view(spark, tables_dir, root=None) -> DataFrame:
    """The dashboard view, also registered as a temporary view."""
    return reports.publish_view(reports.reporting_view(_dim(spark, tables_dir, root)))


def state_audit(spark, tables_dir, root=None) -> DataFrame:
    """Device count and share per presence-flag pair."""
    return reports.state_audit(_dim(spark, tables_dir, root))


def gap_audit(spark, tables_dir, placeholder=None, root=None) -> DataFrame:
    """One-row integrity audit of the dimension."""
    dim = _dim(spark, tables_dir, root)
    return reports.gap_audit(dim, placeholder) if placeholder else reports.gap_audit(dim)


def stale_audit(spark, tables_dir, as_of=None, days=7, root=None) -> DataFrame:
    """Rows not reconciled for more than ``days`` calendar days before ``as_of``; by default
    as of the dimension's latest reconcile time."""
    dim = _dim(spark, tables_dir, root)
    if as_of is None:
        as_of = dim.agg(F.max("modified_date")).scalar()
    return reports.stale_audit(dim, as_of, days)


def kpi_summary(spark, tables_dir, root=None) -> DataFrame:
    """The five dashboard measures over the reporting view."""
    return reports.kpis(reports.reporting_view(_dim(spark, tables_dir, root)))


def kpi_by_slice(spark, tables_dir, by="os_family", where=None, root=None) -> DataFrame:
    """The dashboard measures for each value of a slice column."""
    return reports.kpis(reports.reporting_view(_dim(spark, tables_dir, root)), by=[by], where=where)


def kpi_cube(spark, tables_dir, root=None) -> DataFrame:
    """The dashboard measures per OS family, per manufacturer, for both together and in total."""
    view = reports.reporting_view(_dim(spark, tables_dir, root))
    return reports.kpi_cube(view, ("os_family", "hardware_manufacturer"))


def compliance_exceptions(spark, tables_dir, root=None) -> DataFrame:
    """Devices with a present, non-compliant status."""
    return reports.compliance_exceptions(_dim(spark, tables_dir, root))


def ownerless_devices(spark, tables_dir, root=None) -> DataFrame:
    """Devices with no owner in the view."""
    return reports.ownerless_devices(reports.reporting_view(_dim(spark, tables_dir, root)))


def user_device_counts(spark, tables_dir, root=None) -> DataFrame:
    """Devices per primary user."""
    return reports.user_device_counts(_dim(spark, tables_dir, root))


def hostname_collisions(spark, tables_dir, root=None) -> DataFrame:
    """Host names carried by several dimension rows."""
    return reports.hostname_collisions(_dim(spark, tables_dir, root))


def baseline_drift(spark, tables_dir, night=None, run_time=None, run_dir=None) -> DataFrame:
    """State distribution before and after a night's reconcile."""
    before = _dim(spark, tables_dir)
    after = reconcile_endpoints(spark, tables_dir, night, run_time, run_dir)
    return reports.baseline_drift(before, after)


# --- offline matcher ------------------------------------------------------------------------


def _offline_inputs(spark, tables_dir, night, nulls_match):
    """Both exports of exactly one night, staged, with the loose match key.  The matcher needs
    both files of the night, so a missing export fails the job."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    sides = {}
    for f in FEEDS:
        if night not in ex.feed_nights()[f]:
            raise FileNotFoundError(f"the {f} export of {night} is missing")
        rows = staging.rows_of_night(ex.of(f), night)
        key = loose_key("serial_number")
        if nulls_match:
            # The literal matcher reads every missing serial as the text 'NAN'.
            key = F.coalesce(key, F.lit("NAN"))
        sides[f] = staging.staged_values(rows, FEED_SPECS[f]).withColumn("match_key", key)
    return sides


def offline_match(spark, tables_dir, night=None, run_dir=None) -> DataFrame:
    """Full outer match of a night's raw exports on the loose key, duplicates kept.  Writes the
    match table as CSV and logs the rows per match status beside it; returns the table read
    back from the CSV."""
    from fleetrecon.sources.csv_files import read_csv_text, write_csv

    s = _offline_inputs(spark, tables_dir, night, nulls_match=False)
    rows = merge.outer_match(s[CLOUD], s[ONPREM])
    run_dir = run_dir or versions.new_run_dir(spark, "offline_match")
    write_csv(rows, f"{run_dir}/unified_endpoints", compression="gzip")
    counts = merge.outer_match_counts(s[CLOUD], s[ONPREM]).collect()
    versions.write_json_log(spark, f"{run_dir}/match_counts",
                            {r.match_status: r.n_rows for r in counts})
    back = read_csv_text(spark, f"{run_dir}/unified_endpoints", rows.columns)
    return back.withColumns({c: F.col(c).cast("int") for c in ("in_sccm", "in_intune")})


def offline_match_nulls_match(spark, tables_dir, night=None) -> DataFrame:
    """The offline match where every missing serial becomes 'NAN' and they all match."""
    s = _offline_inputs(spark, tables_dir, night, nulls_match=True)
    return merge.outer_match(s[CLOUD], s[ONPREM])


def offline_match_counts(spark, tables_dir, night=None) -> DataFrame:
    """Rows per match status of the offline match, largest first (computed from per-key
    counts, without building the pairs)."""
    s = _offline_inputs(spark, tables_dir, night, nulls_match=False)
    return merge.outer_match_counts(s[CLOUD], s[ONPREM]).orderBy(
        F.col("n_rows").desc(), F.col("match_status").asc()
    )


def offline_match_by_key(spark, tables_dir, night=None, run_dir=None) -> DataFrame:
    """The offline match with one row per loose key instead of one per pair: the rows on each side,
    the match status and the merged fields.  Written as CSV and returned from it."""
    from fleetrecon.sources.csv_files import read_csv_text, write_csv

    s = _offline_inputs(spark, tables_dir, night, nulls_match=False)
    rows = merge.match_by_key(s[CLOUD], s[ONPREM])
    path = f"{run_dir or versions.new_run_dir(spark, 'offline_match_by_key')}/unified_endpoints"
    write_csv(rows, path)
    back = read_csv_text(spark, path, rows.columns)
    return back.withColumns({c: F.col(c).cast("long") for c in ("n_sccm", "n_intune")})


# --- history over all nights ----------------------------------------------------------------


def fleet_state_history(spark, tables_dir) -> DataFrame:
    """Management-state distribution of every night's unified devices."""
    return history.fleet_state_history(history.unified_all(read_exports(spark, tables_dir)))


def migration_transitions(spark, tables_dir) -> DataFrame:
    """Device moves between management states from one night to the next."""
    ex = read_exports(spark, tables_dir)
    return history.migration_transitions(ex, history.unified_all(ex))


def device_lifecycle(spark, tables_dir) -> DataFrame:
    """Per device: first and last night seen, nights present per feed, latest state."""
    ex = read_exports(spark, tables_dir)
    return history.device_lifecycle(ex, history.unified_all(ex))


def device_churn(spark, tables_dir) -> DataFrame:
    """Serial keys added, removed and kept per feed and night."""
    return history.device_churn(read_exports(spark, tables_dir))


def owner_changes(spark, tables_dir) -> DataFrame:
    """Cloud devices whose primary user changed overnight."""
    return history.owner_changes(read_exports(spark, tables_dir))


def quarantine_history(spark, tables_dir) -> DataFrame:
    """Every night's constraint violations, with how many nights each keeps failing."""
    ex = read_exports(spark, tables_dir)
    return history.quarantine_history(history.violations_all(history.unified_all(ex)))


def compliance_episodes(spark, tables_dir) -> DataFrame:
    """Unbroken runs of nights on which a device fails compliance, and what ended them."""
    return history.compliance_episodes(read_exports(spark, tables_dir))


def dimension_changes(spark, tables_dir, night=None) -> DataFrame:
    """Field-level change log of a night's upsert for existing devices."""
    ex = read_exports(spark, tables_dir)
    passing = dimension.split_quarantine(_unified(ex, _night(ex, night)))
    return dimension.attribute_changes(_dim(spark, tables_dir), passing)


def full_fleet_inventory(spark, tables_dir, night=None, run_dir=None) -> DataFrame:
    """All machines of a night, those without a usable serial included.  Rows that have no host name
    either are listed in ``unidentified`` in the run's folder."""
    ex = read_exports(spark, tables_dir)
    machines, lost = inventory.full_inventory(ex, _night(ex, night))
    run_dir = run_dir or versions.new_run_dir(spark, "full_fleet_inventory")
    versions.write_table(lost, f"{run_dir}/unidentified")
    return machines


def match_without_serials(spark, tables_dir) -> DataFrame:
    """Cloud rows and the on-premises rows of the same machine, told by host name, user and build."""
    return inventory.match_without_serials(read_exports(spark, tables_dir))


def share_safe_exports(spark, tables_dir, secret: bytes | None = None) -> DataFrame:
    """Both exports with pseudonyms for serials, host names and users.  Without a ``secret``, a new one
    is drawn and forgotten, so that nobody can link two such copies."""
    return sharing.share_safe(read_exports(spark, tables_dir), secret or secrets.token_bytes(32))


# --- export audits --------------------------------------------------------------------------


def missing_value_profile(spark, tables_dir) -> DataFrame:
    """NULLs, tokens and space-only values per export column."""
    return quality.missing_value_profile(read_exports(spark, tables_dir))


def resource_id_audit(spark, tables_dir) -> DataFrame:
    """Resource-id texts by category."""
    return quality.resource_id_audit(read_exports(spark, tables_dir).onprem)


def exact_duplicate_rows(spark, tables_dir) -> DataFrame:
    """Export lines delivered more than once."""
    return quality.exact_duplicate_rows(read_exports(spark, tables_dir))


def recency_format_audit(spark, tables_dir) -> DataFrame:
    """Recency text formats per feed and night."""
    return quality.recency_format_audit(read_exports(spark, tables_dir))


def serial_variants(spark, tables_dir) -> DataFrame:
    """Match keys reached by several raw spellings."""
    return quality.serial_variants(read_exports(spark, tables_dir))


def placeholder_serials(spark, tables_dir, threshold=10) -> DataFrame:
    """Serial keys shared by many cloud devices."""
    return quality.placeholder_serials(read_exports(spark, tables_dir).cloud, threshold)


def snapshot_feed_summary(spark, tables_dir) -> DataFrame:
    """Per feed and night: files, rows, duplicates, blank keys, devices, landing times."""
    return quality.snapshot_feed_summary(read_exports(spark, tables_dir))


def late_files(spark, tables_dir) -> DataFrame:
    """Export files overtaken by files of later nights."""
    return quality.late_files(read_exports(spark, tables_dir))


def feed_landing_lag(spark, tables_dir) -> DataFrame:
    """How long after each night its export files landed, and whether they were overtaken."""
    return quality.feed_landing_lag(read_exports(spark, tables_dir))


def approx_distinct_devices(spark, tables_dir) -> DataFrame:
    """Estimated distinct devices per feed and night."""
    return quality.approx_distinct_devices(read_exports(spark, tables_dir))


def approx_top_models(spark, tables_dir, k=20) -> DataFrame:
    """Most common cloud hardware models."""
    return quality.approx_top_models(read_exports(spark, tables_dir).cloud, k)


def approx_checkin_quantiles(spark, tables_dir) -> DataFrame:
    """Median and 95th percentile of check-in age per feed and night."""
    return quality.approx_checkin_quantiles(read_exports(spark, tables_dir))


def cross_feed_conflicts(spark, tables_dir, night=None) -> DataFrame:
    """Devices in both feeds whose host name or user disagree."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    return quality.cross_feed_conflicts(
        winners(ex, CLOUD, night, counts=False, columns=["device_name", "primary_user_email"]),
        winners(ex, ONPREM, night, counts=False, columns=["name", "primary_users"]),
    )


def multi_user_devices(spark, tables_dir, night=None) -> DataFrame:
    """On-prem winners listing several primary users."""
    ex = read_exports(spark, tables_dir)
    return quality.multi_user_devices(
        winners(ex, ONPREM, _night(ex, night), counts=False, columns=["primary_users"])
    )


def key_export_rows(spark, tables_dir) -> DataFrame:
    """Every distinct export row with its dimension surrogate key."""
    return quality.key_export_rows(read_exports(spark, tables_dir), _dim(spark, tables_dir))


def text_order_flips(spark, tables_dir, feed=CLOUD, night=None) -> DataFrame:
    """Keys whose winner changes when recency is compared as time instead of text."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    t = winners(ex, feed, night, counts=False, columns=[]).select(
        "serial_key", F.col("source_file").alias("text_file"), F.col("row_in_file").alias("text_row")
    )
    p = winners(ex, feed, night, by="parsed", counts=False, columns=[]).select(
        "serial_key", F.col("source_file").alias("parsed_file"),
        F.col("row_in_file").alias("parsed_row"),
    )
    j = t.join(p, "serial_key")
    return j.filter(
        (F.col("text_file") != F.col("parsed_file")) | (F.col("text_row") != F.col("parsed_row"))
    )


def checkin_staleness(spark, tables_dir, feed=CLOUD, night=None, days=14) -> DataFrame:
    """Winners whose parsed check-in is older than ``days`` days on the night, or unknown."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    w = winners(ex, feed, night, by="parsed", counts=False, columns=[])
    age = F.datediff(F.lit(night), F.to_date("recency_time"))
    return w.select("serial_key", "recency_time", age.alias("age_days")).filter(
        F.col("age_days").isNull() | (F.col("age_days") > F.lit(days))
    )


def reconcile_by_mapping(spark, tables_dir, night=None) -> DataFrame:
    """The night's merge driven by the field-map table instead of fixed rules."""
    ex = read_exports(spark, tables_dir)
    night = _night(ex, night)
    mapping = read_table(spark, tables_dir, "field_mapping").collect()
    rules = merge.rules_from_mapping(mapping)
    w = {f: winners(ex, f, night, counts=False, columns=rule_columns(f, rules)) for f in FEEDS}
    return merge.unify_winners(w, rules)


def device_identity_clusters(spark, tables_dir, run_dir=None) -> DataFrame:
    """Serial keys grouped into physical machines through shared ids and host names."""
    from fleetrecon.operators.components import connected_components

    ex = read_exports(spark, tables_dir)
    nodes, edges = quality.identity_edges(ex)
    run_dir = run_dir or versions.new_run_dir(spark, "device_identity_clusters")
    edges = versions.write_table(edges, f"{run_dir}/edges")
    cc = connected_components(nodes, edges, run_dir)
    return cc.select(
        "serial_key", F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


# --- landing folder -------------------------------------------------------------------------


def _landing(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def discover_exports(spark, tables_dir) -> DataFrame:
    """Comma-separated files and workbooks of the landing folder; fails when there is none."""
    found = landing_files.discover_exports(_landing(spark, tables_dir))
    if found.limit(1).count() == 0:
        raise FileNotFoundError("no .csv or .xlsx export in the landing folder")
    return found


def detect_encoding(spark, tables_dir) -> DataFrame:
    """UTF-8, Windows-1252 or unreadable, per landing CSV file."""
    return landing_files.detect_encoding(_landing(spark, tables_dir))


def parse_exports(spark, tables_dir) -> DataFrame:
    """Long-form cells of every readable landing CSV, parsed by its own header."""
    return landing_files.parse_exports(_landing(spark, tables_dir))


def profile_exports(spark, tables_dir, run_dir=None) -> DataFrame:
    """Column dictionary of the landing exports, also written as CSV to the run folder."""
    discover_exports(spark, tables_dir)
    from fleetrecon.sources.csv_files import write_csv

    run_dir = run_dir or versions.new_run_dir(spark, "profile_exports")
    prof = versions.write_table(
        landing_files.profile_exports(_landing(spark, tables_dir)), f"{run_dir}/profile"
    )

    write_csv(prof, f"{run_dir}/column_dictionary")
    return prof


def sample_exports(spark, tables_dir, n=5, run_dir=None) -> DataFrame:
    """The first ``n`` records of every export file under its own header, for mapping its columns.
    Files that can't be read are listed in ``unreadable`` in the run's folder."""
    discover_exports(spark, tables_dir)
    landing = _landing(spark, tables_dir)
    run_dir = run_dir or versions.new_run_dir(spark, "sample_exports")
    versions.write_table(landing_files.unreadable_files(landing), f"{run_dir}/unreadable")
    return landing_files.sample_records(landing, n)


def validate_export_headers(spark, tables_dir) -> DataFrame:
    """Header check of each readable landing CSV against the staging schemas."""
    return landing_files.validate_export_headers(_landing(spark, tables_dir))


def reconcile_landing_folder(
    spark, tables_dir, run_time=dt.datetime(2026, 11, 15, 3), run_dir=None, dim=None
) -> DataFrame:
    """Loads all accepted files of a landing folder as one night and returns the new dimension.

    Files that were rejected or can't be read are listed in ``file_problems`` in the run's folder,
    beside the quarantine and the new version; they don't stop the others."""
    landing = _landing(spark, tables_dir)
    dim = _dim(spark, tables_dir) if dim is None else dim
    run_dir = run_dir or versions.new_run_dir(spark, "reconcile_landing_folder")
    rejected = landing_files.validate_export_headers(landing).filter(F.col("status") == "rejected")
    reason = F.when(F.col("feed").isNull(), F.lit("neither feed's key column")).otherwise(
        F.concat(F.lit("unknown columns: "), F.array_join("unknown_columns", ", "))
    )
    versions.write_table(
        rejected.select("path", reason.alias("reason")).union(landing_files.unreadable_files(landing)),
        f"{run_dir}/file_problems",
    )
    staged = versions.write_table(
        landing_files.stage_landing_exports(landing, keep=["modified_at"]), f"{run_dir}/staged"
    )
    tables = {
        f: staged.filter(F.col("feed") == f).select(
            F.col("path").alias("source_file"), F.col("record_no").alias("row_in_file"),
            F.col("modified_at").alias("landed_at"), *FEED_SPECS[f].text_columns,
        )
        for f in FEEDS
    }
    dimension.require_valid(dim)
    return nightly.reconcile(dim, nightly.winning_rows(tables), run_time, run_dir)[0]


def stage_landing_exports(spark, tables_dir) -> DataFrame:
    """Records of every accepted landing CSV in the staging shape, bound by header name."""
    return landing_files.stage_landing_exports(_landing(spark, tables_dir))


def export_offline_csv(spark, tables_dir, night=None, run_dir=None) -> DataFrame:
    """Writes the offline match table as a CSV folder and returns it read back as text."""
    from fleetrecon.sources.csv_files import read_csv_text, write_csv

    s = _offline_inputs(spark, tables_dir, night, nulls_match=False)
    rows = merge.outer_match(s[CLOUD], s[ONPREM])
    run_dir = run_dir or versions.new_run_dir(spark, "export_offline_csv")
    path = f"{run_dir}/unified_endpoints"
    write_csv(rows, path, compression="gzip")
    return read_csv_text(spark, path, rows.columns)
