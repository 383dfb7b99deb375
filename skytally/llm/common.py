"""Helpers that several text operators share."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import work_dir


def read_table(spark, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint folder and read again.

    Cuts the lineage: what follows survives a lost executor without repeating
    the work before it, and sees the same generated row numbers every time.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_value(module: str) -> None:
    """Send this module's functions with the tasks, so executors need no copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder`` (default: the folder in TOKENIZER_DIR), read on the driver.

    The files are a few megabytes; their bytes travel to the tasks, so
    executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # For pure ASCII text the built-in lower() does the same, several times faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def map_columns(
    df: DataFrame, inputs: list[str], schema: str, make: Callable[[], Callable[..., list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns of ``schema`` computed by Python from Arrow columns.

    ``make()`` runs once per task and returns a function from the input
    columns of a batch to the new columns. Input columns that have the name
    of a new one are replaced by it.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in new.names}]
    carried = [*kept, *(c for c in inputs if c not in kept)]
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = compute(*(batch.column(c) for c in inputs))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, names=names)

    by_value(__name__)
    return df.select(*carried).mapInArrow(run, StructType([df.schema[c] for c in kept] + new.fields))
