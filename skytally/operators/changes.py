"""The change feed of the observation table.

Each message carries ``old_val`` and ``new_val`` documents: initial values
and inserts have no ``old_val``, deletes have no ``new_val``. Messages can be
delivered twice (identical rows with the same ``change_seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.schemas import OBSERVATION_TABLE_COLUMNS


def change_new_values(changes: DataFrame) -> DataFrame:
    """Every message's new document as an observation row; deletes give nothing.

    Repeats are kept: an update counts as one more row and a message
    delivered twice gives two rows.
    """
    return changes.where(F.col("new_val").isNotNull()).select(
        "change_seq",
        "received_at",
        *[F.col(f"new_val.{c}").alias(c) for c in OBSERVATION_TABLE_COLUMNS],
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last message per document id: ``id, change_seq, doc`` (doc null for a delete).

    The id is ``new_val.id``, or ``old_val.id`` for a delete; messages with
    no id are ignored. Copies of one message share ``change_seq`` and are
    identical, so taking the value at the largest ``change_seq`` needs no
    deduplication first. ``max_by`` runs as a partial aggregate per task
    before the shuffle by id.
    """
    doc_id = F.when(F.col("new_val").isNull(), F.col("old_val.id")).otherwise(F.col("new_val.id"))
    return (
        changes.select(doc_id.alias("id"), "change_seq", "new_val")
        .where(F.col("id").isNotNull() & F.col("change_seq").isNotNull())
        .groupBy("id")
        .agg(
            F.max("change_seq").alias("change_seq"),
            F.max_by(F.struct(F.col("new_val").isNull().alias("deleted"), F.col("new_val").alias("doc")), "change_seq").alias("last"),
        )
        .select("id", "change_seq", F.when(~F.col("last.deleted"), F.col("last.doc")).alias("doc"))
    )


def apply_change_feed(changes: DataFrame) -> DataFrame:
    """Current documents after replaying the feed: upserts by id, deletes removed."""
    latest = latest_changes(changes)
    return latest.where(F.col("doc").isNotNull()).select(
        *[F.col(f"doc.{c}").alias(c) for c in OBSERVATION_TABLE_COLUMNS]
    )
