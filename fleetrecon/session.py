"""Session settings the jobs are designed around.

* Adaptive execution re-plans at run time: it coalesces small shuffle partitions, switches a
  join to broadcast when one side turns out small (the measured size, not a guess), and splits
  skewed partitions of inner, left and anti joins.
* Shuffle and scan partitions aim at a fixed size per task instead of a fixed count, so the
  same job fits executor memory at any scale.
* Timestamps carry no zone in the data; the session zone is pinned so nothing shifts them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_conf(
    partition_bytes: str = "256m",
    shuffle_partitions: int = 2000,
) -> dict[str, str]:
    """Settings for a large cluster.  ``shuffle_partitions`` is the starting count that adaptive
    execution coalesces down to ``partition_bytes`` per task; set it to roughly the largest
    shuffle's size divided by ``partition_bytes``."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(
    app: str = "fleetrecon", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :func:`cluster_conf` applied, plus any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**cluster_conf(), **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
