"""Named forecast queries over a table folder.

Forecasts read the hourly series either from the observation table
(aggregated by Spark first) or from a committed trend report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import parse_hour_slot
from skytally.operators import forecast, reports
from skytally.plans.report_queries import HOUR_LABEL_SQL, TIMED_PREDICATE, observations
from skytally.schemas import TREND_SCHEMA, require_columns
from skytally.sources.csv_reports import read_report_csv
from skytally.session import checkpoint_root, work_dir
from skytally.sources.tables import table_path


def indexed_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of the observation table numbered 0..n-1 in hour order."""
    return forecast.with_hour_index(reports.hourly_trend(observations(spark, root)))


def read_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """The committed trend report table, in stored order.

    The file's own schema is checked first (a footer read, no data scan): a
    report without ``flights_per_hour`` is an error, not an empty result.
    """
    stored = spark.read.parquet(table_path(root, "trend_csv"))
    require_columns(stored, ["hour_slot", "flights_per_hour"], "trend report")
    return stored.select(
        F.col("hour_slot").cast("string").alias("hour_slot"),
        F.col("flights_per_hour").cast("long").alias("flights_per_hour"),
    )


def indexed_trend_report_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """A trend CSV report (``hour_slot,flights_per_hour`` with header), numbered in hour order.

    The header is checked against the report schema, so a file without the
    count column is an error.
    """
    return forecast.with_hour_index(read_report_csv(spark, csv_path, TREND_SCHEMA))


def hour_index(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of the observation table with their ordinal index."""
    return indexed_trend(spark, root)


def next_index(spark: SparkSession, root: str) -> DataFrame:
    """The index to forecast: one past the last hourly row."""
    return forecast.next_index(indexed_trend(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The linear forecast of every past hour from the hours before it, beside what came."""
    return forecast.backtest(indexed_trend(spark, root))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through the hourly counts."""
    return forecast.linear_fit(indexed_trend(spark, root))


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour linear forecast from the observation table."""
    return forecast.forecast_linear(indexed_trend(spark, root)).select("next_index", "prediction", "display")


def actual_and_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly history plus the linear forecast point."""
    return forecast.actual_and_forecast(indexed_trend(spark, root))


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """The forest's one-feature training rows."""
    return forecast.training_frame(indexed_trend(spark, root))


def forecast_forest(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour forest forecast from the observation table."""
    return forecast.forecast_forest(indexed_trend(spark, root))


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest, save the model, and describe it: one row per tree.

    The model is written under a fresh folder below the shared checkpoint
    folder; ``model_path`` tells where, so it can be loaded again with
    ``RandomForestRegressionModel.load``. The description comes from the
    fitted model (one small row per tree), not from the data.
    """
    checkpoint_root(spark)
    series = indexed_trend(spark, root).checkpoint(eager=True)
    schema = "tree INT, weight DOUBLE, num_nodes INT, depth INT, model_path STRING"
    if series.isEmpty():
        return spark.createDataFrame([], schema)
    model = forecast.fit_forest(series)
    path = f"{work_dir(spark, 'forest-model')}/model"
    model.write().overwrite().save(path)
    rows = [
        (i, float(w), t.numNodes, t.depth, path)
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, schema)


def trend_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The committed trend report with its label parsed, in stored order."""
    trend = read_trend_report(spark, root)
    return trend.select("hour_slot", parse_hour_slot("hour_slot").alias("hour_start"), "flights_per_hour")


def forecast_linear_csv(spark: SparkSession, root: str) -> DataFrame:
    """Linear forecast of the committed trend report."""
    return forecast.forecast_linear(forecast.with_hour_index(read_trend_report(spark, root)))


def forecast_forest_csv(spark: SparkSession, root: str) -> DataFrame:
    """Forest forecast of the committed trend report."""
    return forecast.forecast_forest(forecast.with_hour_index(read_trend_report(spark, root)))


def actual_and_forecast_csv(spark: SparkSession, root: str) -> DataFrame:
    """Chart data of the committed trend report: history plus forecast point."""
    return forecast.actual_and_forecast(forecast.with_hour_index(read_trend_report(spark, root)))


def country_indexed_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null country's hourly series, numbered within the country."""
    obs = observations(spark, root).where(F.col("origin_country").isNotNull())
    return forecast.country_hour_index(reports.country_hourly_counts(obs))


def forecast_linear_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Linear next-hour forecast per country."""
    return forecast.forecast_linear_by_country(country_indexed_trend(spark, root))


def traffic_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Past hours in which a country's traffic strayed far from what its own forest expects."""
    return forecast.traffic_alarms(country_indexed_trend(spark, root))


def forecast_forest_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Forest next-hour forecast per country."""
    return forecast.forecast_forest_by_country(country_indexed_trend(spark, root))


def _indexed_sql(trend_sql: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY hour_slot) - 1 AS BIGINT) AS hour_index, hour_slot, flights_per_hour
FROM ({trend_sql}) t
"""


def _line_sql(indexed_sql: str) -> str:
    return f"""
SELECT count(*) AS n_hours,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(flights_per_hour, hour_index) END AS slope,
       CASE WHEN count(*) = 1 THEN avg(flights_per_hour) ELSE regr_intercept(flights_per_hour, hour_index) END
         AS intercept
FROM ({indexed_sql}) i
HAVING count(*) > 0
"""


def _forecast_sql(indexed_sql: str) -> str:
    return f"""
SELECT n_hours, n_hours AS next_index, slope, intercept,
       intercept + slope * n_hours AS prediction,
       round_even(intercept + slope * n_hours, 0) AS display
FROM ({_line_sql(indexed_sql)}) f
"""


TREND_SQL = f"""
SELECT {HOUR_LABEL_SQL} AS hour_slot, count(*) AS flights_per_hour
FROM flight_observations WHERE {TIMED_PREDICATE} GROUP BY 1
"""

HOUR_INDEX_SQL = _indexed_sql(TREND_SQL)

NEXT_INDEX_SQL = f"SELECT max(hour_index) + 1 AS next_index FROM ({HOUR_INDEX_SQL}) i HAVING count(*) > 0"

LINEAR_FIT_SQL = _line_sql(HOUR_INDEX_SQL)

FORECAST_LINEAR_SQL = f"SELECT next_index, prediction, display FROM ({_forecast_sql(HOUR_INDEX_SQL)}) f"

FORECAST_BACKTEST_SQL = f"""
WITH earlier AS (
  SELECT *, lag(flights_per_hour) OVER (ORDER BY hour_index) AS last_value,
         regr_slope(flights_per_hour, hour_index) OVER w AS slope,
         regr_intercept(flights_per_hour, hour_index) OVER w AS intercept
  FROM ({HOUR_INDEX_SQL}) i
  WINDOW w AS (ORDER BY hour_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT hour_index, hour_slot, flights_per_hour AS actual,
       round(CASE WHEN hour_index = 1 THEN last_value ELSE intercept + slope * hour_index END, 6) AS linear, last_value
FROM earlier WHERE hour_index >= 1
"""

ACTUAL_AND_FORECAST_SQL = f"""
SELECT hour_index, 'actual' AS kind, hour_slot, CAST(flights_per_hour AS DOUBLE) AS value FROM ({HOUR_INDEX_SQL}) i
UNION ALL
SELECT next_index, 'forecast', CAST(NULL AS VARCHAR), prediction FROM ({_forecast_sql(HOUR_INDEX_SQL)}) f
"""

TRAINING_FRAME_SQL = f"""
SELECT hour_index, [CAST(hour_index AS DOUBLE)] AS features, CAST(flights_per_hour AS DOUBLE) AS label
FROM ({HOUR_INDEX_SQL}) i
"""

TREND_REPORT_INDEX_SQL = _indexed_sql("SELECT hour_slot, flights_per_hour FROM trend_csv")

TREND_CSV_SCAN_SQL = """
SELECT hour_slot, CAST(strptime(hour_slot, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS hour_start, flights_per_hour
FROM trend_csv
"""

FORECAST_LINEAR_CSV_SQL = _forecast_sql(TREND_REPORT_INDEX_SQL)

ACTUAL_AND_FORECAST_CSV_SQL = f"""
SELECT hour_index, 'actual' AS kind, hour_slot, CAST(flights_per_hour AS DOUBLE) AS value
FROM ({TREND_REPORT_INDEX_SQL}) i
UNION ALL
SELECT next_index, 'forecast', CAST(NULL AS VARCHAR), prediction FROM ({FORECAST_LINEAR_CSV_SQL}) f
"""

FORECAST_LINEAR_BY_COUNTRY_SQL = f"""
WITH t AS (
  SELECT origin_country, {HOUR_LABEL_SQL} AS hour_slot, count(*) AS y
  FROM flight_observations
  WHERE {TIMED_PREDICATE} AND origin_country IS NOT NULL
  GROUP BY 1, 2
), i AS (
  SELECT origin_country, y, row_number() OVER (PARTITION BY origin_country ORDER BY hour_slot) - 1 AS x FROM t
), f AS (
  SELECT origin_country, count(*) AS n_hours,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
         CASE WHEN count(*) = 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
  FROM i GROUP BY origin_country
)
SELECT origin_country, n_hours, slope, intercept, intercept + slope * n_hours AS prediction FROM f
"""
