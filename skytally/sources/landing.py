"""Landed API responses, stored as Parquet or as JSON lines.

Each landed response is one record ``{response_id, body, status,
fetched_at}``; ``body`` is the response text, kept as a string so that a
truncated or non-JSON body is still a record (and later a reject), never a
reader error. Both formats are read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import SNAPSHOT_BODY_SCHEMA

FORMATS = ("parquet", "json")


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"landing format must be one of {FORMATS}, not {fmt!r}")


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All landed responses under ``path`` (a file or a folder of files)."""
    _check(fmt)
    reader = spark.read.schema(SNAPSHOT_BODY_SCHEMA)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def stream_landed(spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream over the files arriving in ``folder``."""
    _check(fmt)
    reader = spark.readStream.schema(SNAPSHOT_BODY_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
