"""End-to-end jobs that write tables: ingest, the report job and storage.

Tables live under a target folder and are plain Parquet. The observation
table is partitioned by UTC ``obs_date`` so date filters prune whole folders
(rows without a timestamp land in the null partition). Every job builds one
lazy plan per output and lets errors propagate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skytally.operators import reports, snapshots
from skytally.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    OBSERVATION_TABLE_COLUMNS,
    REJECT_SCHEMA,
    SUMMARY_SCHEMA,
    TREND_SCHEMA,
    require_columns,
)
from skytally.sources.csv_reports import read_report_csv, write_report_csv
from skytally.sources.tables import RUN_PARTITION, append_table, ensure_table, replace_table, spread_rows
from skytally.sources.versions import read_newest, write_version

# Partition column of the observation table.
DATE_PARTITION = "obs_date"

OBSERVATION_TABLE_SCHEMA = StructType(OBSERVATION_SCHEMA.fields + [StructField(DATE_PARTITION, DateType())])


def read_observation_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a date-partitioned observation table; ``obs_date`` is dropped."""
    return spark.read.schema(OBSERVATION_TABLE_SCHEMA).parquet(path).select(*OBSERVATION_TABLE_COLUMNS)


def with_new_ids(obs: DataFrame) -> DataFrame:
    """Give each new observation a fresh random document id (a UUID)."""
    return obs.select(F.expr("uuid()").alias("id"), *OBSERVATION_COLUMNS)


@dataclass
class IngestResult:
    """What a batch ingest appended and refused."""

    observations_path: str
    rejects_path: str
    appended: int
    rejected: int


def ingest_snapshots(
    landed: DataFrame,
    observations_path: str,
    rejects_path: str,
    cap: int = snapshots.DEFAULT_CAP,
    run: str | None = None,
) -> IngestResult:
    """Validate and flatten landed responses, append observations, quarantine rejects.

    Each body is decoded once: the decoded rows (bodies dropped, states
    kept) are persisted to memory and disk, then feed both writes. The
    observation table is created when missing, an empty batch writes
    nothing, duplicates are kept, and rejected responses are appended to the
    quarantine table with reason and the first 300 characters of the body.
    Ingesting the same rows again under the same ``run`` replaces what it wrote.
    """
    spark = landed.sparkSession
    decoded = snapshots.decode_snapshots(spread_rows(landed), cap=cap).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ensure_table(spark, observations_path, OBSERVATION_TABLE_SCHEMA, [DATE_PARTITION])
        ensure_table(spark, rejects_path, REJECT_SCHEMA)
        new_rows = reports.with_obs_date(with_new_ids(snapshots.flatten(decoded)))
        appended = 0
        if not new_rows.isEmpty():
            counter = Observation("ingest")
            append_table(new_rows.observe(counter, F.count(F.lit(1)).alias("rows")), observations_path, [DATE_PARTITION], run)
            appended = int(counter.get["rows"])
        refused = snapshots.rejects(decoded)
        rejected = 0
        if not refused.isEmpty():
            counter = Observation("rejects")
            append_table(refused.observe(counter, F.count(F.lit(1)).alias("rows")), rejects_path, run=run)
            rejected = int(counter.get["rows"])
        return IngestResult(observations_path, rejects_path, appended, rejected)
    finally:
        decoded.unpersist()


def copy_observations(source: DataFrame, target_path: str) -> None:
    """Write observations as a new date-partitioned table at ``target_path``.

    Fails if something is already stored there; nothing is overwritten.
    """
    copied = reports.with_obs_date(source).withColumn(RUN_PARTITION, F.lit("copy"))
    copied.write.mode("errorifexists").partitionBy(DATE_PARTITION, RUN_PARTITION).parquet(target_path)


def append_observations(new_obs: DataFrame, target_path: str) -> None:
    """Append observations (with ids) to the table; existing files stay untouched."""
    spark = new_obs.sparkSession
    ensure_table(spark, target_path, OBSERVATION_TABLE_SCHEMA, [DATE_PARTITION])
    append_table(reports.with_obs_date(new_obs.select(*OBSERVATION_TABLE_COLUMNS)), target_path, [DATE_PARTITION])


def deduplicate_observations(spark: SparkSession, path: str) -> DataFrame:
    """Replace the observations stored in versions at ``path`` by those without repeats; returns them.

    The rows of the version before stay readable until the new one is complete, and after a stop half-way.
    """
    write_version(reports.without_repeats(read_newest(spark, path, OBSERVATION_SCHEMA)), path)
    return read_newest(spark, path, OBSERVATION_SCHEMA)


def replace_summary(obs: DataFrame, path: str) -> DataFrame:
    """Replace the summary table with the current top ten countries."""
    summary = reports.null_non_finite(reports.top_countries(obs).select(*SUMMARY_SCHEMA.names))
    spark = obs.sparkSession
    ensure_table(spark, path, SUMMARY_SCHEMA)
    replace_table(summary, path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def replace_trend(obs: DataFrame, path: str) -> DataFrame:
    """Replace the trend table with the current hourly counts."""
    trend = reports.hourly_trend(obs)
    spark = obs.sparkSession
    ensure_table(spark, path, TREND_SCHEMA)
    replace_table(trend, path)
    return spark.read.schema(TREND_SCHEMA).parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary CSV report with its schema."""
    return read_report_csv(spark, path, SUMMARY_SCHEMA)


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read a trend CSV report with its schema."""
    return read_report_csv(spark, path, TREND_SCHEMA)


@dataclass
class AnalysisOutputs:
    """Where the report job wrote its tables and files."""

    summary_table: str
    trend_table: str
    summary_csv: str
    trend_csv: str


def flight_analysis(obs: DataFrame, out_dir: str) -> AnalysisOutputs:
    """The batch report job: top ten countries and hourly counts, stored and exported.

    The input must have a ``timestamp`` column. The summary uses finite
    velocities only and the trend non-null timestamps only; the two filters
    are independent. Both result tables are replaced, both CSV files
    overwritten, non-finite values written as empty.
    """
    require_columns(obs, ["timestamp"], "observation table")
    out = AnalysisOutputs(
        summary_table=f"{out_dir}/summary.parquet",
        trend_table=f"{out_dir}/trend.parquet",
        summary_csv=f"{out_dir}/output_flight_stats.csv",
        trend_csv=f"{out_dir}/output_flight_trend.csv",
    )
    replace_summary(obs, out.summary_table)
    replace_trend(obs, out.trend_table)
    spark = obs.sparkSession
    # The CSV files are exported from the stored tables: each report is
    # computed once, and the small result feeds both sinks.
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(out.summary_table)
    write_report_csv(summary, out.summary_csv, order_by=[F.col("total_flights").desc(), F.col("origin_country").asc_nulls_last()])
    trend = spark.read.schema(TREND_SCHEMA).parquet(out.trend_table)
    write_report_csv(trend, out.trend_csv, order_by=[F.col("hour_slot")])
    return out


def analysis_rows(spark: SparkSession, out: AnalysisOutputs) -> DataFrame:
    """The two stored reports as one table: ``report, origin_country, hour_slot, total, avg_speed``."""
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(out.summary_table).select(
        F.lit("summary").alias("report"),
        "origin_country",
        F.lit(None).cast("string").alias("hour_slot"),
        F.col("total_flights").alias("total"),
        "avg_speed",
    )
    trend = spark.read.schema(TREND_SCHEMA).parquet(out.trend_table).select(
        F.lit("trend").alias("report"),
        F.lit(None).cast("string").alias("origin_country"),
        "hour_slot",
        F.col("flights_per_hour").alias("total"),
        F.lit(None).cast("double").alias("avg_speed"),
    )
    return summary.unionByName(trend)


def rewrite_by_date(obs: DataFrame, path: str) -> DataFrame:
    """Write observations as a new table partitioned by UTC ``obs_date``; read it back.

    Fails if something is already stored at ``path``; nothing is overwritten.

    Null timestamps go to the null-date partition. A rebalance on the date
    before the write gives each date's folder few, large files instead of one
    small file per input task and date; adaptive execution splits a date that
    holds a large share of the rows over several tasks instead of one.
    """
    dated = reports.with_obs_date(obs).hint("rebalance", DATE_PARTITION)
    dated.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)
    return obs.sparkSession.read.schema(OBSERVATION_TABLE_SCHEMA).parquet(path)
