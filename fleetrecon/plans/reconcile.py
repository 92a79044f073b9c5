"""The reconciliation of one night, as a composition of the operators.

staging -> keyed rows -> latest row per key (per feed) -> unified rows -> quarantine -> upsert.
Each feed is shuffled once on its serial key for the winner aggregation; the unified join then
meets two inputs that already have one row per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.recency import parse_recency
from fleetrecon.operators import dedup, merge, staging
from fleetrecon.spec import CLOUD, FEED_SPECS, ONPREM, UNIFIED_RULES


@dataclass
class Exports:
    """The two export tables (all nights)."""

    cloud: DataFrame
    onprem: DataFrame

    def __post_init__(self) -> None:
        self._feed_nights: dict[str, list[dt.date]] | None = None

    def of(self, feed: str) -> DataFrame:
        return self.cloud if feed == CLOUD else self.onprem

    def nights(self) -> DataFrame:
        """Distinct nights with rows in either export (small: one row per night)."""
        return (
            self.cloud.select("snapshot_date")
            .unionByName(self.onprem.select("snapshot_date"))
            .distinct()
        )

    def feed_nights(self) -> dict[str, list[dt.date]]:
        """Nights present in each feed, ascending.  One small query reads only the
        snapshot_date column (one row per feed and night reaches the driver), and the answer
        is kept, so resolving staging nights costs no further scans."""
        if self._feed_nights is None:
            rows = (
                self.cloud.select(F.lit(CLOUD).alias("feed"), "snapshot_date")
                .unionByName(self.onprem.select(F.lit(ONPREM).alias("feed"), "snapshot_date"))
                .distinct()
                .collect()
            )
            out: dict[str, list[dt.date]] = {CLOUD: [], ONPREM: []}
            for r in rows:
                out[r.feed].append(r.snapshot_date)
            self._feed_nights = {f: sorted(v) for f, v in out.items()}
        return self._feed_nights

    def latest_night(self) -> dt.date:
        """The latest night present in either export."""
        return max(n for v in self.feed_nights().values() for n in v)

    def night_list(self) -> list[dt.date]:
        """All nights in ascending order."""
        return sorted({n for v in self.feed_nights().values() for n in v})

    def staging_night(self, feed: str, night: dt.date) -> dt.date | None:
        """The night a feed's staging holds on ``night``: its own, else its latest earlier."""
        earlier = [n for n in self.feed_nights()[feed] if n <= night]
        return earlier[-1] if earlier else None


def staged(exports: Exports, feed: str, night: dt.date) -> DataFrame:
    """Staged rows of a feed for a night (its latest earlier night when it has none)."""
    rows = staging.rows_of_night(exports.of(feed), exports.staging_night(feed, night))
    return staging.staged_values(rows, FEED_SPECS[feed])


def keyed(exports: Exports, feed: str, night: dt.date, distinct: bool = True) -> DataFrame:
    """Staged rows of a night with a non-blank serial key (exact repeats once by default)."""
    return dedup.keyed_rows(staged(exports, feed, night), FEED_SPECS[feed], distinct)


def rule_columns(feed: str, rules=UNIFIED_RULES) -> list[str]:
    """The staged columns of a feed that the merge rules read.  Carrying only these through the
    winner aggregation lets the scan skip the rest (fields inside an aggregate's struct are not
    pruned by the optimizer)."""
    return sorted({col for _, sources in rules for f, col in sources if f == feed})


def winners(
    exports: Exports,
    feed: str,
    night: dt.date,
    by: str = "text",
    counts: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Latest row per serial key of one feed: serial_key, source_file, row_in_file, the staged
    text columns and, with ``counts``, n_rows (distinct rows of the key).  ``by`` is 'text'
    (recency compared as text) or 'parsed' (as a time; the winner's parsed time is added as
    recency_time)."""
    spec = FEED_SPECS[feed]
    order = dedup.text_order(spec) if by == "text" else dedup.parsed_order(spec)
    payload = ["source_file", "row_in_file", *(columns if columns is not None else spec.text_columns)]
    extra = [parse_recency(spec.recency_column).alias("recency_time")] if by == "parsed" else []
    rows = keyed(exports, feed, night, distinct=counts)
    return dedup.latest_per_key(rows, order, payload, extra=extra, count=counts)


def unified_staging(exports: Exports, night: dt.date, rules=UNIFIED_RULES) -> DataFrame:
    """One merged row per serial key with a winner in either feed."""
    w = {
        feed: winners(exports, feed, night, counts=False, columns=rule_columns(feed, rules))
        for feed in (CLOUD, ONPREM)
    }
    return merge.unify_winners(w, rules)


def default_run_time(night: dt.date) -> dt.datetime:
    """Run time of the nightly job for a night: 03:00 the next morning."""
    return dt.datetime.combine(night + dt.timedelta(days=1), dt.time(3, 0))
