"""Publishing the dimension to a relational database over JDBC.

The table's own definition (keys, widths, defaults) is kept: the load empties the table with
TRUNCATE and bulk-inserts in batches, instead of dropping and re-creating it.  Rows are written
by many tasks in parallel; ``num_partitions`` caps the concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetrecon.spec import DIMENSION_COLUMNS


def publish_dimension(
    dim: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Replaces the rows of ``table`` with the dimension, keeping its definition."""
    (
        dim.select(*DIMENSION_COLUMNS)
        .coalesce(num_partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )
