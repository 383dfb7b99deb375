"""Live views kept current by Structured Streaming.

Sources are the observation table or its change feed, read as streams that
start with the rows already stored. Two kinds of view:

* running aggregates (country counts, hourly counts, top countries) keep one
  state row per group in the state store, so memory grows with the number of
  countries or hours, never with the rows seen. Each trigger publishes the
  complete result as a new version of a small table
  (:mod:`skytally.sources.versions`), so readers always find one; a replayed
  batch publishes the same content again. No watermark is set: a late row is counted when it arrives,
  in its own hour.
* point trails (positions, change history) are stateless appends to a
  Parquet file sink, exactly once across restarts.

Every query keeps a checkpoint; the state store's partition count is fixed
by ``spark.sql.shuffle.partitions`` when a query first starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.columns import epoch_hour_start, has_position, hour_label
from skytally.operators import changes, reports
from skytally.schemas import OBSERVATION_TABLE_COLUMNS
from skytally.sources.versions import remove_version, write_version

# Refresh cadence of the live views.
LIVE_INTERVAL = "5 seconds"

# Published versions that a running query leaves for readers still using them.
KEPT_VERSIONS = 12


def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def _name(prefix: str, checkpoint: str) -> str:
    return f"{prefix}_{abs(hash(checkpoint)) % 10**8}"


def publish_complete(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    interval: str | None = LIVE_INTERVAL,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode; each trigger publishes a new version at ``path``.

    ``finish`` shapes the complete result (ranking, labels) before it is
    written; it runs on the aggregated rows only. Read the view with
    :func:`~skytally.sources.versions.read_newest`; it is several part files, so
    readers sort it as they need.
    """
    written: list[str] = []

    def write(batch: DataFrame, _batch_id: int) -> None:
        written.append(write_version(finish(batch), path))
        if len(written) > KEPT_VERSIONS:
            remove_version(batch.sparkSession, written.pop(0))

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(_name("complete", checkpoint))
        .foreachBatch(write)
    )
    return _trigger(writer, interval).start()


def append_to_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = LIVE_INTERVAL,
) -> StreamingQuery:
    """Append stream rows to a Parquet file sink, exactly once."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(_name("append", checkpoint))
    )
    return _trigger(writer, interval).start()


def country_count_state(obs: DataFrame) -> DataFrame:
    """Running count per exact non-null country."""
    return (
        obs.where(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def order_country_counts(counts: DataFrame) -> DataFrame:
    """Most frequent first, ties by country."""
    return counts.orderBy(F.col("count").desc(), F.col("origin_country").asc())


def hourly_count_state(obs: DataFrame) -> DataFrame:
    """Running count per UTC hour start of every timestamped observation."""
    return (
        obs.where(F.col("timestamp").isNotNull())
        .groupBy(epoch_hour_start("timestamp").alias("hour_start_epoch"))
        .agg(F.count(F.lit(1)).alias("flights_per_hour"))
    )


def label_hours(counts: DataFrame) -> DataFrame:
    """Hour labels of the running counts.

    A published view is several part files, so readers order it themselves
    (by ``hour_slot``); sorting on every trigger would buy nothing.
    """
    return counts.select(hour_label("hour_start_epoch").alias("hour_slot"), "flights_per_hour")


def country_stats_state(obs: DataFrame) -> DataFrame:
    """Running count and mean finite velocity per country."""
    return reports.country_stats(obs)


def rank_top_countries(stats: DataFrame) -> DataFrame:
    """Top ten of the complete per-country result."""
    top = stats.orderBy(*reports.ranking_order()).limit(reports.TOP_K)
    rank = F.row_number().over(Window.orderBy(*reports.ranking_order())).cast("int")
    return top.select(rank.alias("rank"), "origin_country", "total_flights", "avg_speed")


def latest_state(obs: DataFrame) -> DataFrame:
    """The youngest stored row of each aircraft, one row of state per address.

    Rows without address or timestamp are ignored. Of rows with equal timestamp the
    one with the largest id counts, so the order of arrival does not matter.
    """
    rest = [c for c in OBSERVATION_TABLE_COLUMNS if c not in ("icao24", "timestamp", "id")]
    known = obs.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    return known.groupBy("icao24").agg(F.max(F.struct("timestamp", "id", *rest)).alias("last"))


def latest_rows(state: DataFrame) -> DataFrame:
    """The rows held by :func:`latest_state`, with the columns of the observation table."""
    return state.select(*[F.col(c if c == "icao24" else f"last.{c}").alias(c) for c in OBSERVATION_TABLE_COLUMNS])


def positions_of(obs: DataFrame, columns: list[str]) -> DataFrame:
    """Every point with both coordinates known."""
    return obs.where(has_position()).select(*columns, "latitude", "longitude")


def live_country_counts(changes_stream: DataFrame) -> DataFrame:
    """Running country counts over the new values of the change feed."""
    return country_count_state(changes.change_new_values(changes_stream))


def live_positions(changes_stream: DataFrame) -> DataFrame:
    """Trail of known positions among the new values of the change feed."""
    return positions_of(changes.change_new_values(changes_stream), ["change_seq", "id"])


def start_live_view_refresh(
    spark: SparkSession,
    changes_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = LIVE_INTERVAL,
) -> StreamingQuery:
    """Refresh both live views on each trigger from the records that arrived since the last.

    One query reads the feed; each micro-batch holds exactly the new
    records. From them it writes the batch's positions and per-country
    counts into folders keyed by the batch id, replacing that batch's folder
    if the batch is replayed after a failure, and appends one row to a
    refresh log. The country view is the sum of the per-batch counts (one
    small row per country and batch); the map is the union of the position
    folders. Both are read with :func:`read_live_views`.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new_values = changes.change_new_values(batch).persist()
        counts = country_count_state(new_values)
        counts.write.mode("overwrite").parquet(f"{out_dir}/country_counts/refresh={batch_id}")
        points = positions_of(new_values, ["change_seq", "id"])
        points.write.mode("overwrite").parquet(f"{out_dir}/positions/refresh={batch_id}")
        summary = new_values.agg(
            F.count(F.lit(1)).alias("new_values"),
            F.count(F.when(has_position(), 1)).alias("new_positions"),
        )
        summary.write.mode("overwrite").parquet(f"{out_dir}/refresh_log/refresh={batch_id}")
        new_values.unpersist()

    writer = (
        changes_stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(_name("live_refresh", checkpoint))
        .foreachBatch(refresh)
    )
    return _trigger(writer, interval).start()


def read_live_views(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The live country counts, the position trail and the refresh log."""
    from skytally.sources.tables import table_exists

    def read(name: str, schema: str) -> DataFrame:
        path = f"{out_dir}/{name}"
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    counts = order_country_counts(
        read("country_counts", "origin_country STRING, count BIGINT, refresh BIGINT")
        .groupBy("origin_country")
        .agg(F.sum("count").cast("long").alias("count"))
    )
    points = read("positions", "change_seq BIGINT, id STRING, latitude DOUBLE, longitude DOUBLE, refresh BIGINT")
    log = read("refresh_log", "new_values BIGINT, new_positions BIGINT, refresh BIGINT")
    return counts, points, log
