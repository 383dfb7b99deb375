"""Continuous ingest of landed responses into the observation table.

The landing table is read as a stream with its declared schema, and each
micro-batch is ingested like a batch of its own
(:func:`skytally.plans.jobs.ingest_snapshots`): decoded once, observations and
refused responses appended to their tables. The rows of a micro-batch lie in
folders named by the stream and the batch. When a micro-batch is repeated after a
failure, it replaces just those, so every landed row is stored once, and
batch jobs can write to the same tables before, after and meanwhile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.operators import snapshots
from skytally.plans.jobs import ingest_snapshots
from skytally.sources.landing import stream_landed
from skytally.sources.tables import stream_table

# Poll cadence of the landing table.
INGEST_INTERVAL = "600 seconds"


@dataclass
class IngestStream:
    """The running query of a continuous ingest and where it writes."""

    query: StreamingQuery
    observations_path: str
    rejects_path: str

    def await_termination(self) -> None:
        self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()


def start_ingest_stream(
    spark: SparkSession,
    landing_root: str,
    observations_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    cap: int = snapshots.DEFAULT_CAP,
    interval: str | None = INGEST_INTERVAL,
    max_files_per_trigger: int | None = None,
    landing_format: str | None = None,
) -> IngestStream:
    """Start continuous ingest; ``interval=None`` processes what has landed, then stops.

    By default ``landing_root`` is a table folder holding ``snapshot_bodies``;
    with ``landing_format`` ("parquet" or "json") it is a folder that landed
    files arrive in directly.
    """
    if landing_format is None:
        landed = stream_table(spark, landing_root, "snapshot_bodies", max_files_per_trigger=max_files_per_trigger)
    else:
        landed = stream_landed(spark, landing_root, landing_format, max_files_per_trigger)
    checkpoint = f"{checkpoint_dir}/ingest"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its stream for good; a new checkpoint is a new stream.
        described = batch.sparkSession.read.schema("id string").json(f"{checkpoint}/metadata")
        run = f"stream-{described.first().id}-{batch_id}"
        ingest_snapshots(batch, observations_path, rejects_path, cap, run)

    writer = landed.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return IngestStream(writer.start(), observations_path, rejects_path)
