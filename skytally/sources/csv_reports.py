"""CSV report files: one file with a header, rows in report order.

Quotes are doubled and padding is kept, so names such as ``"Free" State`` or
`` Veloria`` read back exactly; a null reads back as null and an empty string
as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_report_csv(
    df: DataFrame,
    path: str,
    order_by: list[Column] | None = None,
    columns: list[str] | None = None,
) -> None:
    """Overwrite the CSV report at ``path`` as a single part file.

    A report is already aggregated (tens to thousands of rows), so gathering
    it into one task is cheap, and sorting there keeps the rows in report
    order. ``columns`` picks the written columns after sorting, so a sort key
    such as a rank need not be written.
    """
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    if columns:
        out = out.select(*columns)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


# Marker the reader reports for an unquoted empty field. It differs from the
# empty string, so a quoted "" reads back as an empty string and an empty
# field as null; it is a private-use character that report text never holds.
_READ_NULL_MARKER = "\ue000"


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report with its declared schema; values may contain line breaks."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
