"""Named queries that run a writing job and return what it wrote.

Each run writes under a fresh folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns a lazy scan of the written
table, so the result is read back from storage rather than held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import reports, traffic
from skytally.plans import jobs
from skytally.plans.ingest_queries import landed
from skytally.plans.report_queries import checked_observations, observations
from skytally.schemas import OBSERVATION_COLUMNS, SUMMARY_SCHEMA
from skytally.session import work_dir
from skytally.sources.csv_reports import write_report_csv
from skytally.sources.tables import replace_table
from skytally.sources.versions import write_version


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest into a new observation table; returns the rows appended."""
    out = work_dir(spark, "ingest")
    result = jobs.ingest_snapshots(landed(spark, root), f"{out}/flight_observations", f"{out}/rejected_responses")
    return jobs.read_observation_table(spark, result.observations_path).select(*OBSERVATION_COLUMNS)


def append_observations(spark: SparkSession, root: str) -> DataFrame:
    """Copy the observation table, append the batch ingest of the landed responses."""
    out = work_dir(spark, "append")
    target = f"{out}/flight_observations"
    jobs.copy_observations(observations(spark, root), target)
    jobs.ingest_snapshots(landed(spark, root), target, f"{out}/rejected_responses")
    return jobs.read_observation_table(spark, target)


def deduplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Store the observations as a table with versions, then replace them by those without repeats."""
    path = f"{work_dir(spark, 'deduplicate')}/flight_observations"
    write_version(observations(spark, root), path)
    return jobs.deduplicate_observations(spark, path)


def replace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace a summary table with the current top ten countries."""
    return jobs.replace_summary(observations(spark, root), f"{work_dir(spark, 'summary')}/summary")


def replace_trend(spark: SparkSession, root: str) -> DataFrame:
    """Replace a trend table with the current hourly counts."""
    return jobs.replace_trend(observations(spark, root), f"{work_dir(spark, 'trend')}/trend")


def summary_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the summary CSV report and read it back with the report schema."""
    path = f"{work_dir(spark, 'summary-csv')}/output_flight_stats.csv"
    ranked = reports.null_non_finite(reports.top_countries(observations(spark, root)))
    write_report_csv(ranked, path, order_by=[F.col("rank")], columns=SUMMARY_SCHEMA.names)
    return jobs.read_summary(spark, path)


def trend_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the trend CSV report and read it back with the report schema."""
    path = f"{work_dir(spark, 'trend-csv')}/output_flight_trend.csv"
    write_report_csv(reports.hourly_trend(observations(spark, root)), path, order_by=[F.col("hour_slot")])
    return jobs.read_trend(spark, path)


def flight_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Run the report job and return both stored reports as one table."""
    obs = checked_observations(spark, root, ["timestamp"])
    out = jobs.flight_analysis(obs, work_dir(spark, "analysis"))
    return jobs.analysis_rows(spark, out)


def observations_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the observation table partitioned by UTC date and read it back."""
    return jobs.rewrite_by_date(observations(spark, root), f"{work_dir(spark, 'by-date')}/flight_observations")


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the live map's tiles in a folder for each zoom, so that a map reads only its own, and read them back."""
    tiles = traffic.map_tiles(observations(spark, root))
    path = f"{work_dir(spark, 'tiles')}/map_tiles"
    # Each zoom has few files: its tiles are brought together by place before they are written.
    replace_table(tiles.repartition("zoom", F.expr("x DIV 256")), path, ["zoom"])
    return spark.read.schema(tiles.schema).parquet(path).select(*tiles.columns)
