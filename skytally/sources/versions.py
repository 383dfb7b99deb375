"""Tables that are replaced as a whole, without a moment in which readers find nothing.

Each result is a folder ``version=<n>`` of its own below the table's path. Readers take the newest one that
was written completely, so a writer may stop half-way, and may compute the new rows from the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.sources.tables import file_system

_PREFIX = "version="


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, folder = file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removeprefix(_PREFIX)) for n in names if n.startswith(_PREFIX))


def _is_complete(spark: SparkSession, path: str) -> bool:
    fs, marker = file_system(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns its folder."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    folder = f"{path}/{_PREFIX}{number}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def remove_version(spark: SparkSession, folder: str) -> None:
    """Remove a version that the caller wrote and that no reader needs any more."""
    fs, path = file_system(spark, folder)
    fs.delete(path, True)


def read_newest(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest complete version of the table at ``path``; no rows if there is none and ``schema`` is given."""
    for number in reversed(_versions(spark, path)):
        folder = f"{path}/{_PREFIX}{number}"
        if _is_complete(spark, folder):
            return (spark.read.schema(schema) if schema else spark.read).parquet(folder)
    if schema is None:
        raise FileNotFoundError(f"no complete version at {path}")
    return spark.createDataFrame([], schema)
