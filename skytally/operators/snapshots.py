"""Ingest: validate landed API responses and flatten their state vectors.

A landed response carries one snapshot ``{"time": ..., "states": [[...], ...]}``
whose state vectors are positional lists of mixed JSON types. Each response
is decoded once, per row, in the JVM:

* The body is read inside an object that adds a last field. If that field is lost, or the body
  is not one value, the text is not exactly one JSON object in strict syntax.
* ``json_object_keys`` tells which top-level keys exist, so a missing ``time`` (use the fetch
  clock) differs from an explicit null (keep null).
* ``from_json`` reads ``states`` as ``ARRAY<VARIANT>``, which keeps the JSON type of every item. An entry within
  the cap that is no list becomes null and gives no row, and the others stay. An item of another type than its
  column, such as a velocity of ``"n/a"`` or ``"212.5"``, becomes null.

Acceptance is decided per response before exploding, so the interpreted
higher-order ``exists`` runs once per snapshot, and ``posexplode`` then
emits one row per vector. Nothing is collected; a snapshot with tens of
thousands of vectors is one input row and one task's worth of output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import default_callsign, utc_date

# Entries of ``states`` inspected and kept per snapshot.
DEFAULT_CAP = 80000

# A non-empty state vector shorter than this refuses its whole snapshot.
MIN_VECTOR_ITEMS = 10

# Refusal reasons, in order of precedence.
REJECT_REASONS = ("bad_status", "bad_json", "null_states", "no_list", "short_vector")

# Longest prefix of a refused body kept for inspection, in characters.
BODY_HEAD_CHARS = 300

# Positions of the stored fields within a state vector.
VECTOR_POSITIONS = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "longitude": 5,
    "latitude": 6,
    "on_ground": 8,
    "velocity": 9,
}

# Position of the barometric altitude, which is not stored.
_ALTITUDE_POSITION = 7

_BODY_SCHEMA = "body STRUCT<time: VARIANT, states: ARRAY<VARIANT>>, last INT"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text_item(item: Column) -> Column:
    return F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(item, "$", "string"))


def _number_item(item: Column, kind: str = "double") -> Column:
    is_number = F.schema_of_variant(item).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(item, "$", kind))


def _boolean_item(item: Column) -> Column:
    return F.when(F.schema_of_variant(item) == "BOOLEAN", F.try_variant_get(item, "$", "boolean"))


_ITEM_READERS = {
    "icao24": _text_item,
    "callsign": _text_item,
    "origin_country": _text_item,
    "longitude": _number_item,
    "latitude": _number_item,
    "on_ground": _boolean_item,
    "velocity": _number_item,
}


def _vector(items: Column, details: bool) -> Column:
    """A state vector's length and typed fields; null if the entry is no list."""
    taken = {name: F.get(items, F.lit(place)) for name, place in VECTOR_POSITIONS.items()}
    fields = [_ITEM_READERS[name](item).alias(name) for name, item in taken.items()]
    if details:
        lost = [
            F.when(item.isNotNull() & ~F.is_variant_null(item) & _ITEM_READERS[name](item).isNull(), 1).otherwise(0)
            for name, item in taken.items()
        ]
        fields.append(_number_item(F.get(items, F.lit(_ALTITUDE_POSITION))).alias("altitude"))
        fields.append(sum(lost[1:], lost[0]).alias("lost_values"))
    return F.when(items.isNotNull(), F.struct(F.size(items).alias("n_items"), *fields))


def keep_ok(landed: DataFrame) -> DataFrame:
    """Responses whose HTTP status is exactly 200; bodies are not inspected."""
    return landed.where(F.col("status") == 200)


def decode_snapshots(
    landed: DataFrame, cap: int = DEFAULT_CAP, keep_body: bool = False, details: bool = False
) -> DataFrame:
    """Decode and classify every landed response.

    Output columns: the landed ``response_id, status, fetched_at``, then
    ``parsed`` (body is a JSON object), ``has_time``, ``snapshot_time``,
    ``states_null``, ``states_count`` (all entries, before the cap),
    ``states`` (the first ``cap`` entries as typed vectors, null for those that are no list; empty
    when the key is missing),
    ``reason`` (null when accepted, else the first reason that applies) and
    ``body_head`` (first 300 characters, kept only for refused rows).

    Only status-200 bodies are parsed. ``body`` is dropped here so that later
    stages never carry the raw text, unless ``keep_body`` asks for it. ``details`` adds to each
    vector its ``altitude`` and ``lost_values``, the number of items of a wrong type.

    A body in which an object below ``states`` repeats a key cannot be read as variants and counts as
    ``bad_json``.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    ok = F.col("status") == 200
    wrapped = F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"last":0}'))
    single = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]"))) == 2
    decoded = landed.select(
        "response_id",
        "status",
        "fetched_at",
        "body",
        F.when(ok & single, F.json_object_keys("body")).alias("_keys"),
    ).select(
        "*",
        F.when(F.col("_keys").isNotNull(), F.from_json(wrapped, _BODY_SCHEMA, _STRICT_JSON)).alias("_json"),
    )
    time, listed = F.col("_json.body.time"), F.col("_json.body.states")
    has_time = F.array_contains("_keys", "time")
    has_states = F.array_contains("_keys", "states")
    # Looked at only where there is no readable list.
    other = F.when(has_states & listed.isNull(), F.get_json_object("body", "$.states"))
    unreadable = F.when(other.isNotNull(), F.get_json_object("body", "$.states[*]")).isNotNull()
    parsed = F.coalesce((F.col("_json.last") == 0) & F.col("_json.body").isNotNull() & ~unreadable, F.lit(False))
    states_null = has_states & listed.isNull() & other.isNull()
    all_states = F.when(has_states, listed).otherwise(F.array().cast("array<variant>"))
    lists = F.transform(F.slice(all_states, 1, cap), lambda v: F.try_variant_get(v, "$", "array<variant>"))
    vectors = F.transform(lists, lambda items: _vector(items, details))
    staged = decoded.select(
        "response_id",
        "status",
        "fetched_at",
        "body",
        parsed.alias("parsed"),
        F.when(parsed, has_time).alias("has_time"),
        F.when(parsed, F.when(has_time, _number_item(time, "bigint")).otherwise(F.col("fetched_at"))).alias("snapshot_time"),
        F.when(parsed, states_null).alias("states_null"),
        F.when(parsed, F.size(all_states).cast("long")).alias("states_count"),
        F.when(parsed, vectors).alias("states"),
    )
    short_vector = F.coalesce(
        F.exists("states", lambda v: v["n_items"].between(1, MIN_VECTOR_ITEMS - 1)),
        F.lit(False),
    )
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("bad_status"))
        .when(~F.col("parsed"), F.lit("bad_json"))
        .when(F.col("states_null"), F.lit("null_states"))
        .when(F.col("states").isNull(), F.lit("no_list"))
        .when(short_vector, F.lit("short_vector"))
    )
    classified = staged.select(
        "response_id",
        "status",
        "fetched_at",
        "parsed",
        "has_time",
        "snapshot_time",
        "states_null",
        "states_count",
        "states",
        reason.alias("reason"),
        "body",
    ).select(
        "*",
        F.when(F.col("reason").isNotNull(), F.substring("body", 1, BODY_HEAD_CHARS)).alias("body_head"),
    )
    return _fence(classified if keep_body else classified.drop("body"))


def _fence(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-row generator, after an expensive projection.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a later filter on, say, ``snapshot_time`` or ``reason``
    would be evaluated at the scan by parsing the body again, outside
    whole-stage code generation. Columns produced by a generator cannot be
    substituted, so every filter stays above the single evaluation. The
    price is one copy of each row, far cheaper than a second parse.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.array(row)))


def parse_snapshots(landed: DataFrame) -> DataFrame:
    """Status-200 responses decoded into time and state count.

    ``parsed`` is false for a body that is not a JSON object; such rows keep
    only ``body_head``.
    """
    ok = keep_ok(landed)
    return decode_snapshots(ok).select(
        "response_id",
        "parsed",
        "has_time",
        "snapshot_time",
        "states_null",
        "states_count",
        F.when(~F.col("parsed"), F.col("body_head")).alias("body_head"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded responses that ingest accepts (reason is null)."""
    return decoded.where(F.col("reason").isNull())


def rejects(decoded: DataFrame) -> DataFrame:
    """Decoded responses that ingest refuses, with reason and body head."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "response_id", "status", "fetched_at", "reason", "body_head"
    )


def explode_vectors(decoded: DataFrame) -> DataFrame:
    """One row per non-empty state vector of an accepted snapshot.

    ``vector_index`` is the 0-based position in ``states``; null and empty
    entries, and those that are no list, give no row. Columns: ``response_id, fetched_at, snapshot_time,
    vector_index, vector``.
    """
    return (
        accepted(decoded)
        .select(
            "response_id",
            "fetched_at",
            "snapshot_time",
            F.posexplode("states").alias("vector_index", "vector"),
        )
        .where(F.col("vector.n_items") > 0)
    )


def flatten(decoded: DataFrame) -> DataFrame:
    """Typed observations of the accepted snapshots, with their source position.

    Columns: ``response_id, vector_index`` and the eight observation fields.
    All rows of one response share ``timestamp``.
    """
    return explode_vectors(decoded).select(
        "response_id",
        "vector_index",
        "vector.icao24",
        default_callsign("vector.callsign").alias("callsign"),
        "vector.origin_country",
        "vector.longitude",
        "vector.latitude",
        "vector.velocity",
        "vector.on_ground",
        F.col("snapshot_time").alias("timestamp"),
    )


def snapshot_vectors(decoded_with_body: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Raw state vectors of accepted snapshots, every item as written in the body.

    Needs the decode with ``keep_body=True``. Acceptance and positions come
    from the JVM decode; only the item text is taken from the source by
    :func:`skytally.operators.vector_text.vectors_as_written`, because
    Spark's JSON reader re-renders numbers.
    """
    from skytally.operators.vector_text import vectors_as_written

    raw = _fence(
        accepted(decoded_with_body).select("response_id", vectors_as_written(F.col("body"), cap).alias("raw_states"))
    )
    return (
        raw.select("response_id", F.posexplode("raw_states").alias("vector_index", "items"))
        .where(F.col("items").isNotNull() & (F.size("items") > 0))
        .select("response_id", "vector_index", F.size("items").alias("n_items"), "items")
    )


def callsign_defaults(decoded: DataFrame) -> DataFrame:
    """For every flattened vector, the raw callsign beside the stored one."""
    raw = F.col("vector.callsign")
    return explode_vectors(decoded).select(
        "response_id",
        "vector_index",
        raw.alias("raw_callsign"),
        default_callsign(raw).alias("callsign"),
    )


def batch_counts(decoded: DataFrame) -> DataFrame:
    """Observations each accepted response contributes, per response id.

    ``landed`` counts the accepted copies of a response and ``inserted`` the
    observations they give, so a response landed twice counts twice.
    Counting happens per snapshot (the non-empty entries of ``states``),
    without exploding.
    """
    per_row = accepted(decoded).select(
        "response_id",
        "snapshot_time",
        F.size(F.filter("states", lambda v: v["n_items"] > 0)).cast("long").alias("n"),
    )
    return per_row.groupBy("response_id").agg(
        F.first("snapshot_time", ignorenulls=True).alias("snapshot_time"),
        F.count(F.lit(1)).alias("landed"),
        F.sum("n").cast("long").alias("inserted"),
    )


def audit(decoded: DataFrame) -> DataFrame:
    """One row per landed response: whether it was stored or why not, and what was lost on the way.

    Needs the decode with ``details=True``. ``outcome`` is ``ok`` or the reason for refusal.
    ``observations`` counts the vectors stored, ``skipped`` the other entries of ``states``, also those beyond the
    cap, and ``lost_values`` the stored fields whose item had a wrong type. For refused
    responses all three are 0 and ``snapshot_time`` is null.
    """
    ok = F.col("reason").isNull()
    stored = F.filter("states", lambda v: v["n_items"] > 0)
    observations = F.size(stored).cast("long")
    lost = F.aggregate(stored, F.lit(0).cast("long"), lambda total, v: total + v["lost_values"])
    return decoded.select(
        "response_id",
        F.coalesce("reason", F.lit("ok")).alias("outcome"),
        F.when(ok, F.col("snapshot_time")).alias("snapshot_time"),
        *[
            F.when(ok, value).otherwise(F.lit(0).cast("long")).alias(name)
            for name, value in {
                "observations": observations,
                "skipped": F.col("states_count") - observations,
                "lost_values": lost,
            }.items()
        ],
    )


def reject_counts(decoded: DataFrame) -> DataFrame:
    """Refused responses per UTC day of fetch and reason."""
    return (
        rejects(decoded)
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "reason")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
