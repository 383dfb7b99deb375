"""Named ingest queries over the landed-response table.

Every query decodes each landed body once (see
:mod:`skytally.operators.snapshots`) and derives its result from the decoded
rows; end-to-end queries feed the flattened observations straight into the
report and forecast operators without writing them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import forecast, reports, snapshots
from skytally.plans.report_queries import FINITE_VELOCITY_PREDICATE, HOUR_LABEL_SQL, TIMED_PREDICATE
from skytally.sources.tables import read_table, spread_rows


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed-response table with its declared schema."""
    return read_table(spark, root, "snapshot_bodies")


def decoded(spark: SparkSession, root: str, cap: int = snapshots.DEFAULT_CAP) -> DataFrame:
    """Every landed response decoded and classified, the decoding spread over all cores."""
    return snapshots.decode_snapshots(spread_rows(landed(spark, root)), cap=cap)


def flattened(spark: SparkSession, root: str, cap: int = snapshots.DEFAULT_CAP) -> DataFrame:
    """Observations of every accepted response, with response id and position."""
    return snapshots.flatten(decoded(spark, root, cap=cap))


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses as stored."""
    return landed(spark, root)


def keep_ok_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses with status exactly 200."""
    return snapshots.keep_ok(landed(spark, root))


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 responses decoded into time and state count."""
    return snapshots.parse_snapshots(spread_rows(landed(spark, root)))


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every refused landed response with the first reason that applies."""
    return snapshots.rejects(decoded(spark, root))


def snapshot_cap(spark: SparkSession, root: str, cap: int = snapshots.DEFAULT_CAP) -> DataFrame:
    """Flattened observations keeping the first ``cap`` entries per snapshot."""
    return flattened(spark, root, cap=cap)


def snapshot_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw state vectors of accepted snapshots, items as written in the body."""
    with_body = snapshots.decode_snapshots(spread_rows(landed(spark, root)), keep_body=True)
    return snapshots.snapshot_vectors(with_body)


def snapshot_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations of accepted snapshots, with source position."""
    return flattened(spark, root)


def default_callsign(spark: SparkSession, root: str) -> DataFrame:
    """Raw and stored callsign of every flattened vector."""
    return snapshots.callsign_defaults(decoded(spark, root))


def ingest_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations contributed per accepted response."""
    return snapshots.batch_counts(decoded(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed and relayed response."""
    both = landed(spark, root).unionByName(read_table(spark, root, "relay_bodies"))
    return snapshots.audit(snapshots.decode_snapshots(spread_rows(both), details=True))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Refused responses per UTC fetch day and reason."""
    return snapshots.reject_counts(decoded(spark, root))


def snapshot_observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation rows that batch ingest would append, without writing."""
    return flattened(spark, root).drop("response_id", "vector_index")


def snapshot_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Top ten countries straight from the landed responses."""
    return reports.top_countries(snapshot_observations(spark, root))


def snapshot_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts straight from the landed responses."""
    return reports.hourly_counts(snapshot_observations(spark, root))


def snapshot_forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Linear next-hour forecast straight from the landed responses."""
    indexed = forecast.with_hour_index(reports.hourly_trend(snapshot_observations(spark, root)))
    return forecast.forecast_linear(indexed).select("next_index", "prediction", "display")


def _decoded_sql(cap: int = snapshots.DEFAULT_CAP) -> str:
    """Landed responses classified, plus their first ``cap`` entries, in SQL."""
    return f"""
WITH landed AS (
  SELECT response_id, status, fetched_at, body,
         CASE WHEN status = 200 AND json_valid(body) THEN body END AS j
  FROM snapshot_bodies
), typed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM landed
), keyed AS (
  SELECT *,
         CASE WHEN parsed THEN list_contains(json_keys(j), 'time') END AS has_time,
         CASE WHEN parsed THEN list_contains(json_keys(j), 'states') END AS has_states,
         CASE WHEN parsed THEN json_type(j, '$.states') END AS states_type
  FROM typed
), decoded AS (
  SELECT *,
         CASE WHEN parsed THEN
           CASE WHEN has_time THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) ELSE fetched_at END
         END AS snapshot_time,
         CASE WHEN parsed THEN coalesce(has_states AND states_type = 'NULL', false) END AS states_null,
         CASE WHEN parsed AND states_type = 'ARRAY' THEN CAST(json_extract(j, '$.states') AS JSON[])[1:{cap}]
              WHEN parsed AND NOT has_states THEN CAST([] AS JSON[]) END AS states
  FROM keyed
), classified AS (
  SELECT *,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
              WHEN NOT parsed THEN 'bad_json'
              WHEN states_null THEN 'null_states'
              WHEN len(list_filter(states, lambda v: json_type(v) = 'ARRAY'
                                      AND json_array_length(v) BETWEEN 1 AND 9)) > 0 THEN 'short_vector'
         END AS reason
  FROM decoded
), entries AS (
  SELECT response_id, fetched_at, snapshot_time,
         unnest(states) AS v, generate_subscripts(states, 1) - 1 AS vector_index
  FROM classified
  WHERE reason IS NULL
), vectors AS (
  SELECT * FROM entries WHERE json_type(v) = 'ARRAY' AND json_array_length(v) > 0
)"""


_FLATTEN_COLUMNS = """
  CAST(vector_index AS INTEGER) AS vector_index,
  json_extract_string(v, '$[0]') AS icao24,
  CASE WHEN coalesce(json_extract_string(v, '$[1]'), '') = '' THEN 'UNKNOWN'
       ELSE json_extract_string(v, '$[1]') END AS callsign,
  json_extract_string(v, '$[2]') AS origin_country,
  TRY_CAST(json_extract_string(v, '$[5]') AS DOUBLE) AS longitude,
  TRY_CAST(json_extract_string(v, '$[6]') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(v, '$[9]') AS DOUBLE) AS velocity,
  CASE json_extract_string(v, '$[8]') WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
  snapshot_time AS "timestamp"
"""

SNAPSHOT_SCAN_SQL = "SELECT response_id, body, status, fetched_at FROM snapshot_bodies"

KEEP_OK_RESPONSES_SQL = "SELECT response_id, body, status, fetched_at FROM snapshot_bodies WHERE status = 200"

SNAPSHOT_FLATTEN_SQL = f"{_decoded_sql()} SELECT response_id, {_FLATTEN_COLUMNS} FROM vectors"

SNAPSHOT_CAP_1_SQL = f"{_decoded_sql(1)} SELECT response_id, {_FLATTEN_COLUMNS} FROM vectors"

SNAPSHOT_CAP_100_SQL = f"{_decoded_sql(100)} SELECT response_id, {_FLATTEN_COLUMNS} FROM vectors"

INGEST_SNAPSHOTS_SQL = f"""{_decoded_sql()}
SELECT icao24, callsign, origin_country, longitude, latitude, velocity, on_ground, "timestamp"
FROM (SELECT {_FLATTEN_COLUMNS} FROM vectors) f
"""

SNAPSHOT_REJECTS_SQL = f"""{_decoded_sql()}
SELECT response_id, status, fetched_at, reason, left(body, 300) AS body_head FROM classified WHERE reason IS NOT NULL
"""

PARSE_SNAPSHOTS_SQL = f"""{_decoded_sql()}
SELECT response_id, parsed,
       CASE WHEN parsed THEN has_time END AS has_time,
       snapshot_time,
       states_null,
       CASE WHEN parsed AND NOT states_null THEN
         CASE WHEN states_type = 'ARRAY' THEN CAST(json_array_length(j, '$.states') AS BIGINT) ELSE 0 END
       END AS states_count,
       CASE WHEN NOT parsed THEN left(body, 300) END AS body_head
FROM classified
WHERE status = 200
"""

SNAPSHOT_VECTORS_SQL = f"""{_decoded_sql()}
SELECT response_id, CAST(vector_index AS INTEGER) AS vector_index,
       CAST(json_array_length(v) AS INTEGER) AS n_items,
       list_transform(CAST(v AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                                                   WHEN json_type(x) = 'NULL' THEN NULL
                                                   ELSE CAST(x AS VARCHAR) END) AS items
FROM vectors
"""

DEFAULT_CALLSIGN_SQL = f"""{_decoded_sql()}
SELECT response_id, CAST(vector_index AS INTEGER) AS vector_index,
       json_extract_string(v, '$[1]') AS raw_callsign,
       CASE WHEN coalesce(json_extract_string(v, '$[1]'), '') = '' THEN 'UNKNOWN'
            ELSE json_extract_string(v, '$[1]') END AS callsign
FROM vectors
"""

INGEST_BATCH_COUNTS_SQL = f"""{_decoded_sql()}
SELECT response_id, any_value(snapshot_time) AS snapshot_time, count(*) AS landed,
       CAST(sum(len(list_filter(states, lambda v: json_type(v) = 'ARRAY' AND json_array_length(v) > 0))) AS BIGINT)
         AS inserted
FROM classified
WHERE reason IS NULL
GROUP BY response_id
"""

REJECT_COUNTS_SQL = f"""{_decoded_sql()}
SELECT CAST(make_timestamp(fetched_at * 1000000) AS DATE) AS fetch_date, reason, count(*) AS responses
FROM classified
WHERE reason IS NOT NULL
GROUP BY 1, 2
"""

_OBSERVATIONS_CTE = f"""{_decoded_sql()}, obs AS (SELECT {_FLATTEN_COLUMNS} FROM vectors)"""

SNAPSHOT_TOP_COUNTRIES_SQL = f"""{_OBSERVATIONS_CTE},
stats AS (SELECT origin_country, count(*) AS total_flights, avg(velocity) AS avg_speed
          FROM obs WHERE {FINITE_VELOCITY_PREDICATE} GROUP BY origin_country)
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank,
       origin_country, total_flights, avg_speed
FROM stats ORDER BY total_flights DESC, origin_country ASC NULLS LAST LIMIT 10
"""

SNAPSHOT_HOURLY_COUNTS_SQL = f"""{_OBSERVATIONS_CTE}
SELECT {HOUR_LABEL_SQL} AS hour_slot, count(*) AS flights_per_hour FROM obs WHERE {TIMED_PREDICATE}
GROUP BY 1 ORDER BY 1
"""

SNAPSHOT_FORECAST_LINEAR_SQL = f"""{_OBSERVATIONS_CTE},
t AS (SELECT {HOUR_LABEL_SQL} AS hour_slot, count(*) AS y FROM obs WHERE {TIMED_PREDICATE} GROUP BY 1),
i AS (SELECT row_number() OVER (ORDER BY hour_slot) - 1 AS x, y FROM t),
f AS (SELECT count(*) AS n,
             CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
             CASE WHEN count(*) = 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
      FROM i HAVING count(*) > 0)
SELECT n AS next_index, intercept + slope * n AS prediction, round_even(intercept + slope * n, 0) AS display FROM f
"""

# DuckDB's JSON functions let a comma before the last brace pass, so the SQL rules it out.
_AUDITED = r"""WITH landed AS (
  SELECT * FROM snapshot_bodies UNION ALL SELECT * FROM relay_bodies
), decoded AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                      AND NOT regexp_matches(body, ',\s*[}]\s*$') THEN body END AS j
  FROM landed
), listed AS (
  SELECT *, CASE WHEN json_type(j, '$.states') = 'ARRAY' THEN CAST(json_extract(j, '$.states') AS JSON[])
                 WHEN j IS NOT NULL AND json_type(j, '$.states') IS NULL THEN CAST([] AS JSON[]) END AS entries
  FROM decoded
), judged AS (
  SELECT *,
         list_filter(entries[1:80000], lambda v: json_type(v) = 'ARRAY' AND json_array_length(v) > 0) AS stored,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
              WHEN j IS NULL THEN 'bad_json'
              WHEN json_type(j, '$.states') = 'NULL' THEN 'null_states'
              WHEN entries IS NULL THEN 'no_list'
              WHEN len(list_filter(entries[1:80000], lambda v: json_type(v) = 'ARRAY'
                                   AND json_array_length(v) BETWEEN 1 AND 9)) > 0 THEN 'short_vector'
              ELSE 'ok' END AS outcome
  FROM listed
)"""

_AUDIT_TIME = """CASE WHEN outcome <> 'ok' THEN NULL
            WHEN json_type(j, '$.time') IS NULL THEN fetched_at
            WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(trunc(CAST(json_extract_string(j, '$.time') AS DOUBLE)) AS BIGINT) END"""

INGEST_AUDIT_SQL = f"""
{_AUDITED}
SELECT response_id, outcome,
       {_AUDIT_TIME} AS snapshot_time,
       CASE WHEN outcome = 'ok' THEN len(stored) ELSE 0 END AS observations,
       CASE WHEN outcome = 'ok' THEN len(entries) - len(stored) ELSE 0 END AS skipped,
       CASE WHEN outcome = 'ok' THEN CAST(coalesce(list_sum(list_transform(stored, lambda v:
              CAST(json_type(v, '$[0]') NOT IN ('NULL', 'VARCHAR') AS INT)
              + CAST(json_type(v, '$[1]') NOT IN ('NULL', 'VARCHAR') AS INT)
              + CAST(json_type(v, '$[2]') NOT IN ('NULL', 'VARCHAR') AS INT)
              + CAST(json_type(v, '$[5]') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS INT)
              + CAST(json_type(v, '$[6]') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS INT)
              + CAST(json_type(v, '$[8]') NOT IN ('NULL', 'BOOLEAN') AS INT)
              + CAST(json_type(v, '$[9]') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS INT))), 0) AS BIGINT)
            ELSE 0 END AS lost_values
FROM judged
"""

INGEST_ONE_TABLE_SQL = f"""
{_AUDITED}, vectors AS (SELECT unnest(stored) AS v, {_AUDIT_TIME} AS t FROM judged WHERE outcome = 'ok')
SELECT CASE json_type(v, '$[0]') WHEN 'VARCHAR' THEN json_extract_string(v, '$[0]') END AS icao24,
       CASE WHEN json_type(v, '$[1]') = 'VARCHAR' AND json_extract_string(v, '$[1]') <> ''
            THEN json_extract_string(v, '$[1]') ELSE 'UNKNOWN' END AS callsign,
       CASE json_type(v, '$[2]') WHEN 'VARCHAR' THEN json_extract_string(v, '$[2]') END AS origin_country,
       CASE WHEN json_type(v, '$[5]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$[5]') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(v, '$[6]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$[6]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(v, '$[9]') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$[9]') AS DOUBLE) END AS velocity,
       CASE json_type(v, '$[8]') WHEN 'BOOLEAN' THEN json_extract_string(v, '$[8]') = 'true' END AS on_ground,
       t AS "timestamp"
FROM vectors
"""
