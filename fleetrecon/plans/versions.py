"""Where jobs write: run folders and versioned tables under the cluster's shared folder.

The root is the folder the session names in ``spark.checkpoint.dir`` (shared storage on a
cluster), so intermediate tables written to cut lineage survive the loss of an executor.  Every
job run gets a fresh folder; nothing here deletes or overwrites an existing path.

A dimension *version* is a Parquet folder, bucketed by the serial.  It counts as published once a run
log names it, which happens after all of it is written; so a reader never sees half a version.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required (a machine-local folder would not survive the loss of
    an executor).  A local-mode session without it gets a fresh temporary folder, which is then
    also used as the context's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="fleetrecon-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path for one run of a job (created lazily by the first write)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/fleetrecon/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is there, in any store that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder and returns it read back, which cuts the
    lineage: later stages start from the written files, not from a recomputation."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


BUCKET_ROWS = 50_000  # a bucket is read, joined and written by one task


def buckets_for(rows: int) -> int:
    """How many buckets a table of this size gets."""
    return max(1, math.ceil(rows / BUCKET_ROWS))


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """:func:`write_table` with the rows in buckets by ``key``.  Joins and groupings on the key read
    matching buckets, without a shuffle of the table.

    Only tables of the catalog have buckets, so the folder is a table there for a moment."""
    name = f"written_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return _taken_from_catalog(df.sparkSession, name)


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Reads a folder of :func:`write_bucketed` together with its buckets."""
    name = f"read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
        f"INTO {buckets} BUCKETS LOCATION '{quoted}'"
    )
    return _taken_from_catalog(spark, name)


def _taken_from_catalog(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files are not the catalog's own
    return table


def write_json_log(spark: SparkSession, path: str, *records: dict) -> None:
    """Writes JSON records (run counts, applied nights), one a line, as a small text table."""
    lines = [(json.dumps(r, default=str),) for r in records]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("errorifexists").text(path)


def read_json_log(spark: SparkSession, path: str) -> list[dict]:
    """Reads back the records written by :func:`write_json_log` under ``path``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    return [json.loads(r.value) for r in reader.text(path).collect()]


def init_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Creates the empty staging tables of both feeds and an empty dimension under ``root``
    (a new folder); returns their paths."""
    from pyspark.sql import types as T

    from fleetrecon.spec import DIMENSION_SCHEMA, FEED_SPECS

    paths = {}
    for feed, spec in FEED_SPECS.items():
        fields = [T.StructField("source_file", T.StringType()),
                  T.StructField("row_in_file", T.LongType())]
        fields += [
            T.StructField(c, T.IntegerType() if c == "resource_id" else T.StringType())
            for c in spec.text_columns
        ]
        fields.append(T.StructField("ingested_at", T.TimestampNTZType()))
        paths[f"staging_{feed}"] = f"{root}/staging/{feed}"
        spark.createDataFrame([], T.StructType(fields)).write.mode("errorifexists").parquet(
            paths[f"staging_{feed}"]
        )
    paths["dimension"] = f"{root}/dimension"
    spark.createDataFrame([], DIMENSION_SCHEMA).write.mode("errorifexists").parquet(
        paths["dimension"]
    )
    return paths
