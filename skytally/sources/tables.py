"""Parquet tables under one root folder.

A table named ``t`` lives at ``<root>/t.parquet``, either one Parquet file or a
folder of part files (optionally partitioned). Every read declares its
schema, so column pruning and filter pushdown reach the scan and nothing is
inferred from the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.schemas import (
    CHANGE_EVENT_SCHEMA,
    OBSERVATION_SCHEMA,
    SNAPSHOT_BODY_SCHEMA,
    TREND_SCHEMA,
)

# Last partition column of tables that rows are appended to: who wrote them.
RUN_PARTITION = "run"

TABLE_SCHEMAS: dict[str, StructType] = {
    "snapshot_bodies": SNAPSHOT_BODY_SCHEMA,
    "relay_bodies": SNAPSHOT_BODY_SCHEMA,
    "flight_observations": OBSERVATION_SCHEMA,
    "change_events": CHANGE_EVENT_SCHEMA,
    "trend_csv": TREND_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object, via the session's JVM."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream that starts with the files already there.

    A folder table is watched directly. A single-file table is watched through
    its parent folder with a glob filter on its file name, because a file
    source lists folders.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when something is stored at ``path``."""
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table with ``schema`` at ``path`` when none exists.

    Returns True when the table was created.
    """
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), run: str | None = None) -> None:
    """Add rows to the table at ``path``, in folders ``run=<run>`` of their own.

    Writing the same ``run`` again replaces its rows and no others, so a step
    that is repeated after a failure leaves them once. Without ``run`` the name is new.
    """
    named = df.withColumn(RUN_PARTITION, F.lit(run or f"batch-{uuid.uuid4().hex}"))
    writer = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, RUN_PARTITION).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace every row of the table at ``path`` with the rows of ``df``.

    ``df`` must not read from ``path`` itself. Parquet overwrite deletes, then
    writes, so readers may see an empty table in between.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a batch scan reads (0 when it reads no files)."""
    total = 0
    for name in df.inputFiles():
        fs, hadoop_path = file_system(df.sparkSession, name)
        total += int(fs.getFileStatus(hadoop_path).getLen())
    return total


def spread_rows(
    df: DataFrame,
    min_partitions: int | None = None,
    bytes_per_task: int = 512 * 1024,
) -> DataFrame:
    """Spread a narrow batch scan over more tasks when its rows are costly.

    A scan is split by file and row group, so a small table stored as one
    large row group is read by one task. When the scan yields fewer
    partitions than ``min_partitions`` (default: the cluster's parallelism),
    its rows are round-robin repartitioned into one task per
    ``bytes_per_task`` of stored input, at most ``min_partitions``, so that
    rows that each cost much CPU (multi-megabyte JSON bodies) share all
    cores without a small batch fanning out into thousands of empty tasks.
    A scan that is already wide (the usual case at scale) is returned
    unchanged, its files are not even listed, and nothing is shuffled.
    Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= target:
        return df
    wanted = min(target, max(1, -(-input_bytes(df) // bytes_per_task)))
    return df.repartition(wanted) if wanted > current else df
