"""Named report queries over a table folder.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. The SQL constants state the same results in portable SQL
over views named after the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import reports, sql_views, traffic
from skytally.schemas import require_columns
from skytally.sources.tables import read_table, table_path


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation table with its declared schema."""
    return read_table(spark, root, "flight_observations")


def checked_observations(spark: SparkSession, root: str, required: list[str]) -> DataFrame:
    """The observation table, after checking that the stored files have ``required``.

    Reading with the declared schema would fill a missing column with nulls;
    the stored schema (a footer read, no data scan) is checked first so a
    table without, say, ``timestamp`` is an error instead.
    """
    stored = spark.read.parquet(table_path(root, "flight_observations"))
    require_columns(stored, required, "observation table")
    return observations(spark, root)


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored observation row, as stored."""
    return observations(spark, root)


def finite_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Observations with a finite velocity, the input of the country summary."""
    return reports.finite_velocity(observations(spark, root))


def observations_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Observations with a timestamp, the input of the hourly trend."""
    return reports.with_timestamp(observations(spark, root))


def country_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean finite velocity per exact country value."""
    return reports.country_stats(observations(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the most finite-velocity observations."""
    return reports.top_countries(observations(spark, root))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations per UTC hour label, ascending."""
    return reports.hourly_counts(observations(spark, root))


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every non-null country, most frequent first."""
    return reports.country_counts(observations(spark, root))


def rows_kept_by_view(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the observations in each of the two cleaned SQL views."""
    return sql_views.rows_kept_by_view(observations(spark, root))


def positions(spark: SparkSession, root: str) -> DataFrame:
    """Every known position with the observation id."""
    return reports.positions(observations(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide counts: rows and rows passing each report filter."""
    return reports.row_counts(observations(spark, root))


def report_previews(spark: SparkSession, root: str) -> DataFrame:
    """First rows of the summary and trend reports."""
    return reports.report_previews(observations(spark, root))


def parsed_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trend with the label parsed back to a datetime."""
    return reports.parsed_trend(reports.hourly_counts(observations(spark, root)))


def null_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Observations with NaN and infinities turned to null."""
    return reports.null_non_finite(observations(spark, root))


def country_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observations per country and UTC hour."""
    return reports.country_hourly_counts(observations(spark, root))


def daily_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Top ten countries of each UTC day."""
    return reports.daily_top_countries(observations(spark, root))


def traffic_cube(spark: SparkSession, root: str) -> DataFrame:
    """Different aircraft by country, day and hour, with all totals."""
    return traffic.traffic_cube(observations(spark, root))


def hourly_mean_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Finite-velocity count and mean per UTC hour."""
    return reports.hourly_mean_velocity(observations(spark, root))


# Shared SQL fragments: finite velocity and the UTC hour label of an epoch.
FINITE_VELOCITY_PREDICATE = "velocity IS NOT NULL AND NOT isnan(velocity) AND NOT isinf(velocity)"
HOUR_LABEL_SQL = "strftime(make_timestamp(\"timestamp\" * 1000000), '%Y-%m-%d %H:00:00')"
UTC_DATE_SQL = "CAST(make_timestamp(\"timestamp\" * 1000000) AS DATE)"
TIMED_PREDICATE = '"timestamp" IS NOT NULL'
POSITION_PREDICATE = (
    "latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"
)

READ_OBSERVATIONS_SQL = "SELECT * FROM flight_observations"

FINITE_VELOCITY_SQL = f"SELECT * FROM flight_observations WHERE {FINITE_VELOCITY_PREDICATE}"

OBSERVATIONS_WITH_TIME_SQL = 'SELECT * FROM flight_observations WHERE "timestamp" IS NOT NULL'

COUNTRY_STATS_SQL = f"""
SELECT origin_country, count(*) AS total_flights, avg(velocity) AS avg_speed
FROM flight_observations
WHERE {FINITE_VELOCITY_PREDICATE}
GROUP BY origin_country
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank,
       origin_country, total_flights, avg_speed
FROM ({COUNTRY_STATS_SQL}) s
ORDER BY total_flights DESC, origin_country ASC NULLS LAST
LIMIT 10
"""

HOURLY_COUNTS_SQL = f"""
SELECT {HOUR_LABEL_SQL} AS hour_slot, count(*) AS flights_per_hour
FROM flight_observations
WHERE {TIMED_PREDICATE}
GROUP BY 1
ORDER BY 1
"""

COUNTRY_COUNTS_SQL = """
SELECT origin_country, count(*) AS count
FROM flight_observations
WHERE origin_country IS NOT NULL
GROUP BY origin_country
ORDER BY count DESC, origin_country ASC
"""

POSITIONS_SQL = f"SELECT id, latitude, longitude FROM flight_observations WHERE {POSITION_PREDICATE}"

ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {FINITE_VELOCITY_PREDICATE}) AS finite_velocity,
       count("timestamp") AS with_timestamp,
       count(*) FILTER (WHERE {POSITION_PREDICATE}) AS with_position,
       count(origin_country) AS with_country,
       count(DISTINCT origin_country) AS countries,
       count(DISTINCT "timestamp") AS timestamps,
       count(DISTINCT CASE WHEN {TIMED_PREDICATE} THEN {HOUR_LABEL_SQL} END) AS hours
FROM flight_observations
"""

REPORT_PREVIEWS_SQL = f"""
SELECT 'summary' AS report, rank AS position, origin_country AS label, total_flights AS value
FROM ({TOP_COUNTRIES_SQL}) t
UNION ALL
SELECT 'trend' AS report,
       CAST(row_number() OVER (ORDER BY hour_slot) AS INTEGER) AS position,
       hour_slot AS label, flights_per_hour AS value
FROM ({HOURLY_COUNTS_SQL} LIMIT 20) h
"""

PARSED_TREND_SQL = f"""
SELECT hour_slot, CAST(strptime(hour_slot, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS hour_start, flights_per_hour
FROM ({HOURLY_COUNTS_SQL}) h
ORDER BY hour_start
"""

NULL_NON_FINITE_SQL = """
SELECT id, icao24, callsign, origin_country,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(velocity) THEN velocity END AS velocity,
       on_ground, "timestamp"
FROM flight_observations
"""

COUNTRY_HOURLY_COUNTS_SQL = f"""
SELECT origin_country, {HOUR_LABEL_SQL} AS hour_slot, count(*) AS flights_per_hour
FROM flight_observations
WHERE {TIMED_PREDICATE}
GROUP BY 1, 2
"""

DAILY_TOP_COUNTRIES_SQL = f"""
SELECT obs_date, rank, origin_country, total_flights, avg_speed
FROM (
  SELECT obs_date, origin_country, total_flights, avg_speed,
         CAST(row_number() OVER (PARTITION BY obs_date
                                 ORDER BY total_flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT {UTC_DATE_SQL} AS obs_date, origin_country, count(*) AS total_flights, avg(velocity) AS avg_speed
    FROM flight_observations
    WHERE {FINITE_VELOCITY_PREDICATE} AND {TIMED_PREDICATE}
    GROUP BY 1, 2
  ) d
) r
WHERE rank <= 10
"""

HOURLY_MEAN_VELOCITY_SQL = f"""
SELECT {HOUR_LABEL_SQL} AS hour_slot, count(*) AS observations, avg(velocity) AS avg_speed
FROM flight_observations
WHERE {TIMED_PREDICATE} AND {FINITE_VELOCITY_PREDICATE}
GROUP BY 1
ORDER BY 1
"""

REPLACE_SUMMARY_SQL = f"SELECT origin_country, total_flights, avg_speed FROM ({TOP_COUNTRIES_SQL}) t"

REPLACE_TREND_SQL = HOURLY_COUNTS_SQL

OBSERVATIONS_BY_DATE_SQL = f"SELECT *, {UTC_DATE_SQL} AS obs_date FROM flight_observations"

FLIGHT_ANALYSIS_SQL = f"""
SELECT 'summary' AS report, origin_country, CAST(NULL AS VARCHAR) AS hour_slot, total_flights AS total, avg_speed
FROM ({TOP_COUNTRIES_SQL}) s
UNION ALL
SELECT 'trend', CAST(NULL AS VARCHAR), hour_slot, flights_per_hour, CAST(NULL AS DOUBLE)
FROM ({HOURLY_COUNTS_SQL}) t
"""

ROWS_KEPT_BY_VIEW_SQL = f"""
SELECT origin_country,
       count(*) FILTER (WHERE {FINITE_VELOCITY_PREDICATE}) AS velocity_rows,
       count("timestamp") AS time_rows
FROM flight_observations
GROUP BY origin_country
HAVING velocity_rows + time_rows > 0
"""

_OBSERVATION_FIELDS = 'icao24, callsign, origin_country, longitude, latitude, velocity, on_ground, "timestamp"'

DEDUPLICATE_OBSERVATIONS_SQL = f"""
SELECT min(id) AS id, {_OBSERVATION_FIELDS} FROM flight_observations GROUP BY {_OBSERVATION_FIELDS}
"""

LATEST_AIRCRAFT_SQL = f"""
SELECT id, {_OBSERVATION_FIELDS} FROM flight_observations WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY "timestamp" DESC, id DESC) = 1
"""

MAP_TILES_SQL = """
WITH placed AS (
    SELECT icao24, timestamp, (longitude + 180) / 360 AS east, tan(radians(latitude)) + 1 / cos(radians(latitude)) AS stretched
    FROM flight_observations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND isfinite(latitude) AND isfinite(longitude)
), tiled AS (
    SELECT icao24, timestamp, CAST(zoom AS INTEGER) AS zoom,
           CAST(greatest(0, least(pow(2, zoom) - 1, floor(pow(2, zoom) * east))) AS INTEGER) AS x,
           CAST(CASE WHEN stretched > 0
                THEN greatest(0, least(pow(2, zoom) - 1, floor(pow(2, zoom) * (1 - ln(stretched) / pi()) / 2)))
                ELSE pow(2, zoom) - 1 END AS INTEGER) AS y
    FROM placed, range(11) AS zooms(zoom)
)
SELECT zoom, x, y, count(*) AS positions, count(DISTINCT icao24) AS aircraft, max(timestamp) AS last_seen
FROM tiled GROUP BY zoom, x, y
"""

TRAFFIC_CUBE_SQL = f"""
WITH seen AS (
    SELECT icao24, timestamp, coalesce(NOT on_ground, false) AS airborne, origin_country, {HOUR_LABEL_SQL} AS hour
    FROM flight_observations WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL
), scoped AS (
    SELECT false AS all_countries, * FROM seen
    UNION ALL SELECT true, * REPLACE (NULL AS origin_country) FROM seen
), timed AS (
    SELECT *, unnest([hour, split_part(hour, ' ', 1), 'all']) AS period FROM scoped
), instants AS (
    SELECT all_countries, origin_country, period, timestamp, count(DISTINCT icao24) AS together FROM timed GROUP BY ALL
), peaks AS (
    SELECT all_countries, origin_country, period, max(together) AS peak FROM instants GROUP BY ALL
), counts AS (
    SELECT all_countries, origin_country, period, count(DISTINCT icao24) AS aircraft,
           count(DISTINCT icao24) FILTER (WHERE airborne) AS airborne
    FROM timed GROUP BY ALL
)
SELECT c.*, p.peak FROM counts c JOIN peaks p
  ON c.all_countries = p.all_countries AND c.period = p.period AND c.origin_country IS NOT DISTINCT FROM p.origin_country
"""
