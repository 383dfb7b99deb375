"""State vectors as written: the text of every item exactly as the body has it.

Spark's JSON reader re-renders numbers it reads into a text column (0.0005
becomes 5.0E-4), and no built-in function returns a number token as
written. Showing raw vectors item by item is the one place that needs the
original text, so it decodes the accepted bodies with an Arrow function; the
typed ingest path stays in the JVM. Decoded items take many times the memory
of their text, so a Python worker decodes and hands back about
``DECODED_CHARS`` of each Arrow batch at a time, or one longer body.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_RAW = ArrayType(ArrayType(StringType()))

# Body text that is decoded before its items are handed back.
DECODED_CHARS = 1 << 20


def _json_text(value) -> str:
    # Numbers arrive as their source text (parse_float/parse_int=str), so
    # only strings need quoting when a nested value is written back.
    if isinstance(value, list):
        return "[" + ",".join(_json_text(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _json_text(v) for k, v in value.items()) + "}"
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


class _Number(str):
    """A number token's source text."""


def _item_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, (list, dict)):
        return _json_text(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    return str(value)


def _vectors_as_written(body: str | None, cap: int) -> list | None:
    if body is None:
        return None
    doc = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_Number)
    states = doc.get("states") if isinstance(doc, dict) else None
    if not isinstance(states, list):
        return []
    return [[_item_text(x) for x in v] if isinstance(v, list) else None for v in states[:cap]]


def _decoded_parts(bodies: pa.Array, cap: int) -> Iterator[pa.Array]:
    """The vectors of ``bodies`` in order, in parts of about ``DECODED_CHARS`` of text."""
    kind = pa.list_(pa.list_(pa.string()))
    part, chars = [], 0
    for item in bodies:
        body = item.as_py()
        part.append(_vectors_as_written(body, cap))
        chars += len(body or "")
        if chars >= DECODED_CHARS:
            yield pa.array(part, kind)
            part, chars = [], 0
    if part:
        yield pa.array(part, kind)


def vectors_as_written(body: Column, cap: int) -> Column:
    """The first ``cap`` entries of ``states``, items as their source text.

    Null entries stay null; only bodies that are accepted JSON objects should
    be passed in.
    """

    # The function and this module's helpers travel with the task by value,
    # so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf(_RAW)
    def decode(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in bodies:
            yield from _decoded_parts(batch, cap)

    return decode(body)
