"""Keep a current copy of the observation documents from the change feed.

The copy is split into parts by a hash of the document id, and lies in one folder:

    <target>/latest/version=<n>/part=<k>/   the last change of each document of part k after run n
    <target>/runs/                          one row per run: version, last change_seq, parts rewritten

Deleted documents stay in it with the ``change_seq`` of their deletion. So a
run can be given any messages in any order: one that is older than what its
document already has changes nothing, and one that arrives late but is its
document's youngest is applied. A run reads and rewrites only the parts of the documents it
has messages for: (documents without a younger message) plus (documents with one). Its row in
``runs`` is written after the parts, so a run that stops half-way is simply redone. Old versions are kept
for readers still using them; removing them is left to the operator.

``start_merging`` reads the feed as a stream, whose checkpoint remembers what was read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from skytally.operators import changes
from skytally.schemas import OBSERVATION_SCHEMA, OBSERVATION_TABLE_COLUMNS
from skytally.sources.tables import table_exists

# Parts of a copy. Documents keep their part for good, so a stored copy fixes this number.
PARTS = 64

_LATEST_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("change_seq", LongType()), StructField("doc", OBSERVATION_SCHEMA)]
)
_APPLIED_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("last_change_seq", LongType()),
        StructField("parts", ArrayType(IntegerType())),
    ]
)


@dataclass
class AppliedState:
    """The latest version of the document copy, the last change it includes, and the newest version of each part."""

    version: int
    last_change_seq: int | None
    parts: dict[int, int] = field(default_factory=dict)


def applied_state(spark: SparkSession, target: str) -> AppliedState:
    """Where the copy at ``target`` stands (version 0 and no change when new)."""
    path = f"{target}/runs"
    if not table_exists(spark, path):
        return AppliedState(0, None)
    runs = spark.read.schema(_APPLIED_SCHEMA).parquet(path)
    newest = F.max("version").alias("version")
    per_part = runs.select(F.explode("parts").alias("part"), "version").groupBy("part").agg(newest)
    parts = {r.part: r.version for r in per_part.collect()}
    row = runs.agg(newest, F.max("last_change_seq").alias("seq")).first()
    return AppliedState(row.version or 0, row.seq, parts)


def _part(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(PARTS)).cast("int")


def _latest(spark: SparkSession, target: str, parts: dict[int, int]) -> DataFrame:
    """The last change of each document in the given versions of parts."""
    if not parts:
        return spark.createDataFrame([], _LATEST_SCHEMA)
    folders = [f"{target}/latest/version={version}/part={part}" for part, version in sorted(parts.items())]
    return spark.read.schema(_LATEST_SCHEMA).parquet(*folders)


def current_documents(spark: SparkSession, target: str) -> DataFrame:
    """The documents of the latest version (empty before the first run)."""
    latest = _latest(spark, target, applied_state(spark, target).parts)
    return latest.where(F.col("doc").isNotNull()).select(*[F.col(f"doc.{c}").alias(c) for c in OBSERVATION_TABLE_COLUMNS])


def apply_changes(feed: DataFrame, target: str) -> AppliedState:
    """Apply the messages of ``feed`` that are younger than their documents; return the new state.

    ``feed`` may hold only what arrived since the last run, or also messages
    applied before. A run with nothing new writes nothing.
    """
    spark = feed.sparkSession
    state = applied_state(spark, target)
    latest = changes.latest_changes(feed).withColumn("part", _part("id")).persist()
    try:
        named = {r.part for r in latest.select("part").distinct().collect()}
        stored = _latest(spark, target, {p: v for p, v in state.parts.items() if p in named})
        known = stored.select("id", F.col("change_seq").alias("known_seq"))
        younger = F.col("known_seq").isNull() | (F.col("change_seq") > F.col("known_seq"))
        new = latest.join(known, "id", "left").where(younger).drop("known_seq")
        last_seq, touched = new.agg(F.max("change_seq"), F.collect_set("part")).first()
        if last_seq is None:
            return state
        version = state.version + 1
        applied = AppliedState(version, max(last_seq, state.last_change_seq or last_seq), state.parts | dict.fromkeys(touched, version))
        old = _latest(spark, target, {p: v for p, v in state.parts.items() if p in touched}).withColumn("part", _part("id"))
        merged = old.join(new.select("id"), "id", "left_anti").unionByName(new).hint("rebalance", "part")
        merged.write.mode("overwrite").partitionBy("part").parquet(f"{target}/latest/version={version}")
        row = spark.createDataFrame([(version, applied.last_change_seq, sorted(touched))], _APPLIED_SCHEMA)
        row.write.mode("append").parquet(f"{target}/runs")
        return applied
    finally:
        latest.unpersist()


def start_merging(feed: DataFrame, target: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Apply a streamed feed to the copy at ``target``; each message is read once, also over restarts.

    ``interval=None`` applies what has arrived, then stops.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        apply_changes(batch, target)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)).start()
