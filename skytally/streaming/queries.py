"""Named streaming queries over a table folder.

Each runs its stream once over everything already stored (an
``availableNow`` trigger, which processes the backlog in micro-batches and
stops), waits for it, and returns a scan of what the sink holds. Running the
same query again on the same checkpoint processes only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators import changes
from skytally.plans.jobs import OBSERVATION_TABLE_SCHEMA, ingest_snapshots
from skytally.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, REJECT_SCHEMA
from skytally.session import work_dir
from skytally.sources.tables import read_table, stream_table, table_exists
from skytally.sources.versions import read_newest
from skytally.streaming import live
from skytally.streaming.ingest import start_ingest_stream


def _obs_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "flight_observations")


def _change_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "change_events")


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    # With no input file no micro-batch runs and nothing is written.
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if isinstance(schema, str) else rows.select(*schema.names)


def _run_complete(aggregate: DataFrame, label: str, schema: StructType | str, finish=None) -> DataFrame:
    spark = aggregate.sparkSession
    out = work_dir(spark, label)
    query = live.publish_complete(aggregate, f"{out}/view", f"{out}/checkpoint", finish=finish or (lambda df: df), interval=None)
    query.awaitTermination()
    return read_newest(spark, f"{out}/view", schema)


def _run_append(rows: DataFrame, label: str) -> DataFrame:
    spark = rows.sparkSession
    out = work_dir(spark, label)
    live.append_to_files(rows, f"{out}/sink", f"{out}/checkpoint", interval=None).awaitTermination()
    return _read_sink(spark, f"{out}/sink", rows.schema)


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuous ingest run over everything landed; returns every row written."""
    out = work_dir(spark, "ingest-stream")
    stream = start_ingest_stream(
        spark, root, f"{out}/flight_observations", f"{out}/rejected_responses", f"{out}/checkpoint", interval=None
    )
    stream.await_termination()
    return _read_sink(spark, stream.observations_path, OBSERVATION_TABLE_SCHEMA).select(*OBSERVATION_COLUMNS)


def ingest_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Refused responses quarantined by a continuous ingest run."""
    out = work_dir(spark, "ingest-stream")
    stream = start_ingest_stream(
        spark, root, f"{out}/flight_observations", f"{out}/rejected_responses", f"{out}/checkpoint", interval=None
    )
    stream.await_termination()
    return _read_sink(spark, stream.rejects_path, REJECT_SCHEMA)


def ingest_one_table(spark: SparkSession, root: str) -> DataFrame:
    """Fill one observation table from relayed responses in batch and landed ones continuously; returns its rows.

    The relayed responses come in two batches, one before the stream and one after it has run and been resumed.
    """
    out = work_dir(spark, "ingest-one-table")
    observations, rejects = f"{out}/flight_observations", f"{out}/rejected_responses"
    relayed = read_table(spark, root, "relay_bodies")
    early = F.pmod(F.xxhash64("response_id"), F.lit(2)) == 0
    ingest_snapshots(relayed.where(early), observations, rejects)
    for _ in range(2):
        start_ingest_stream(spark, root, observations, rejects, f"{out}/checkpoint", interval=None).await_termination()
    ingest_snapshots(relayed.where(~early), observations, rejects)
    return _read_sink(spark, observations, OBSERVATION_TABLE_SCHEMA).select(*OBSERVATION_COLUMNS)


def live_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running country counts over the change feed's new values."""
    return _run_complete(
        live.live_country_counts(_change_stream(spark, root)),
        "live-country-counts",
        "origin_country STRING, count BIGINT",
    ).orderBy(F.col("count").desc(), "origin_country")


def live_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position trail from the change feed's new values."""
    return _run_append(live.live_positions(_change_stream(spark, root)), "live-positions")


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Append-only history of every new value on the change feed."""
    return _run_append(changes.change_new_values(_change_stream(spark, root)), "change-history")


def stream_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running country counts over the observation table read as a stream."""
    return _run_complete(
        live.country_count_state(_obs_stream(spark, root)),
        "stream-country-counts",
        "origin_country STRING, count BIGINT",
    ).orderBy(F.col("count").desc(), "origin_country")


def stream_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position trail of the observation table read as a stream."""
    return _run_append(live.positions_of(_obs_stream(spark, root), ["id"]), "stream-positions")


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trend kept current from the observation stream."""
    return _run_complete(
        live.hourly_count_state(_obs_stream(spark, root)),
        "stream-hourly-counts",
        "hour_slot STRING, flights_per_hour BIGINT",
        live.label_hours,
    ).orderBy("hour_slot")


def stream_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Top ten countries kept current from the observation stream."""
    return _run_complete(
        live.country_stats_state(_obs_stream(spark, root)),
        "stream-top-countries",
        "rank INT, origin_country STRING, total_flights BIGINT, avg_speed DOUBLE",
        live.rank_top_countries,
    ).orderBy("rank")


def latest_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """The last known state of every aircraft, kept current from the observation stream."""
    return _run_complete(live.latest_state(_obs_stream(spark, root)), "latest-aircraft", OBSERVATION_SCHEMA, live.latest_rows)


def live_view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the combined live refresh over the feed; returns its refresh log."""
    out = work_dir(spark, "live-refresh")
    live.start_live_view_refresh(
        spark, _change_stream(spark, root), f"{out}/views", f"{out}/checkpoint", interval=None
    ).awaitTermination()
    _counts, _points, log = live.read_live_views(spark, f"{out}/views")
    return log
