"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas; nothing is inferred, so a scan of
an empty folder or of a file with extra columns still has a fixed shape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed API responses: one row per HTTP poll.
SNAPSHOT_BODY_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("body", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", LongType()),
    ]
)

# Typed observation fields, in stored order, without the document id.
OBSERVATION_FIELDS = StructType(
    [
        StructField("icao24", StringType()),
        StructField("callsign", StringType()),
        StructField("origin_country", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("velocity", DoubleType()),
        StructField("on_ground", BooleanType()),
        StructField("timestamp", LongType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS.fields]

# The observation table: a document id plus the typed fields.
OBSERVATION_SCHEMA = StructType([StructField("id", StringType())] + OBSERVATION_FIELDS.fields)
OBSERVATION_TABLE_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# Change feed of the observation table.
CHANGE_EVENT_SCHEMA = StructType(
    [
        StructField("change_seq", LongType()),
        StructField("old_val", OBSERVATION_SCHEMA),
        StructField("new_val", OBSERVATION_SCHEMA),
        StructField("received_at", TimestampType()),
    ]
)

# Report schemas.
SUMMARY_SCHEMA = StructType(
    [
        StructField("origin_country", StringType()),
        StructField("total_flights", LongType()),
        StructField("avg_speed", DoubleType()),
    ]
)
TREND_SCHEMA = StructType(
    [
        StructField("hour_slot", StringType()),
        StructField("flights_per_hour", LongType()),
    ]
)

# Responses refused by ingest, kept aside with the reason.
REJECT_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", LongType()),
        StructField("reason", StringType()),
        StructField("body_head", StringType()),
    ]
)


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming the missing columns.

    The check reads only the schema, so no Spark job runs.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
