"""Named queries about flights and aircraft, with SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import encounters, flights, snapshots
from skytally.plans.ingest_queries import landed
from skytally.plans.report_queries import observations
from skytally.sources.tables import spread_rows


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    """Every flight in the observation table: when, how fast and how far."""
    return flights.flight_legs(observations(spark, root))


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airborne aircraft within 10 km of each other in a landed snapshot."""
    decoded = snapshots.decode_snapshots(spread_rows(landed(spark, root)), details=True)
    return encounters.close_encounters(encounters.airborne_vectors(decoded))


FLIGHT_LEGS_SQL = """
WITH instants AS (
    SELECT icao24, timestamp AS t, bool_or(on_ground) AS ground,
           max(velocity) FILTER (WHERE isfinite(velocity)) AS speed,
           arg_min(struct_pack(lat := latitude, lon := longitude), id)
               FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS place
    FROM flight_observations
    WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL AND on_ground IS NOT NULL
    GROUP BY icao24, timestamp
), airborne AS (
    SELECT *, sum(CASE WHEN ground THEN 1 ELSE 0 END) OVER (PARTITION BY icao24 ORDER BY t) AS landings FROM instants
), marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY icao24, landings ORDER BY t) <= 1800 AS goes_on FROM airborne WHERE NOT ground
), flown AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY icao24 ORDER BY t) AS flight FROM marked
), ways AS (
    SELECT icao24, flight, t, place, lag(place) OVER (PARTITION BY icao24, flight ORDER BY t) AS before FROM flown WHERE place IS NOT NULL
), distances AS (
    SELECT icao24, flight, sum(2 * 6371 * asin(sqrt(least(1.0,
               pow(sin(radians(place.lat - before.lat) / 2), 2)
               + cos(radians(place.lat)) * cos(radians(before.lat)) * pow(sin(radians(place.lon - before.lon) / 2), 2)))))
               FILTER (WHERE before IS NOT NULL) AS km
    FROM ways GROUP BY icao24, flight
)
SELECT icao24, min(t) AS start_time, max(t) AS end_time, count(*) AS snapshots, max(speed) AS max_speed,
       coalesce(max(km), 0) AS distance_km
FROM flown LEFT JOIN distances USING (icao24, flight)
GROUP BY icao24, flight
"""

CLOSE_ENCOUNTERS_SQL = """
WITH landed AS (
    SELECT DISTINCT ON (response_id) response_id, fetched_at, body FROM snapshot_bodies
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.states') = 'ARRAY'
), listed AS (
    SELECT response_id, CAST(json_extract(body, '$.states') AS JSON[])[1:80000] AS entries,
           CASE WHEN json_type(body, '$.time') IS NULL THEN fetched_at
                ELSE TRY_CAST(json_extract_string(body, '$.time') AS BIGINT) END AS t
    FROM landed
), sound AS (
    SELECT * FROM listed
    WHERE len(list_filter(entries, lambda v: json_type(v) = 'ARRAY' AND json_array_length(v) BETWEEN 1 AND 9)) = 0
), vectors AS (
    SELECT response_id, t, unnest(entries) AS v, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS i FROM sound
), placed AS (
    SELECT response_id, t, i, json_extract_string(v, '$[0]') AS icao24,
           TRY_CAST(json_extract_string(v, '$[5]') AS DOUBLE) AS lon, TRY_CAST(json_extract_string(v, '$[6]') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(v, '$[7]') AS DOUBLE) AS altitude
    FROM vectors WHERE json_type(v) = 'ARRAY' AND json_extract_string(v, '$[8]') = 'false'
), known AS (
    SELECT * FROM placed WHERE icao24 IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
    SELECT a.response_id, a.i AS first_index, b.i AS second_index, a.t AS "timestamp",
           a.icao24 AS first_icao24, b.icao24 AS second_icao24,
           2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km,
           abs(a.altitude - b.altitude) AS altitude_gap
    FROM known a JOIN known b ON a.response_id = b.response_id AND a.i < b.i AND a.icao24 <> b.icao24
        AND abs(a.lat - b.lat) < 0.1
)
SELECT * FROM pairs WHERE distance_km <= 10
"""
