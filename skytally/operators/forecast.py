"""Next-hour traffic forecasts over the hourly series.

The time axis is ordinal: hourly rows are numbered 0..n-1 in hour order and
gaps are ignored, so "next hour" means the next row. Two models:

* least squares with an intercept, computed as one aggregate
  (``regr_slope``/``regr_intercept``), per series or per country;
* a 100-tree, depth-6 regression forest on the single feature
  ``hour_index``: MLlib for the table-wide series, and a grouped pandas
  function for one forest per country (:mod:`skytally.operators.forest`).

The hourly series is already aggregated (one row per hour, under 9,000 per
year), so numbering it with a global window is cheap; it is never applied to
observations.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import non_negative, round_half_even
from skytally.operators import forest as forest_module
from skytally.operators.forest import Forest
from skytally.session import checkpoint_root

# Forest settings.
NUM_TREES = 100
MAX_DEPTH = 6
DEFAULT_SEED = 42


def with_hour_index(trend: DataFrame) -> DataFrame:
    """Number hourly rows from 0 in ascending ``hour_slot`` order."""
    index = (F.row_number().over(Window.orderBy("hour_slot")) - 1).cast("long")
    return trend.select(index.alias("hour_index"), "hour_slot", "flights_per_hour")


def next_index(indexed: DataFrame) -> DataFrame:
    """One row with the index to forecast; no row for an empty series."""
    return indexed.agg((F.max("hour_index") + 1).cast("long").alias("next_index")).where(
        F.col("next_index").isNotNull()
    )


def _line_columns(y: str, x: str) -> list:
    n = F.count(F.lit(1))
    one = n == 1
    return [
        n.cast("long").alias("n_hours"),
        F.when(one, F.lit(0.0)).otherwise(F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double"))).alias("slope"),
        F.when(one, F.avg(F.col(y).cast("double")))
        .otherwise(F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")))
        .alias("intercept"),
    ]


def backtest(indexed: DataFrame) -> DataFrame:
    """What the least-squares forecast would have said for every hour but the first, from the hours before it.

    Columns: ``hour_index, hour_slot, actual, linear, last_value``. The sums behind each line are running
    ones, so all lines together cost one pass over the hourly series. With hours numbered from 0 and n hours before,
    the line's value at n is (6 * sum(x * y) - 2 * (n - 1) * sum(y)) / (n * (n - 1)).
    """
    in_order = Window.orderBy("hour_index")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    n, y = F.col("hour_index"), F.col("flights_per_hour")
    summed = indexed.select(
        "hour_index",
        "hour_slot",
        y.alias("actual"),
        F.lag(y).over(in_order).alias("last_value"),
        F.sum(y).over(before).alias("_y"),
        F.sum((n * y).cast("decimal(38,0)")).over(before).cast("double").alias("_xy"),
    ).where(n >= 1)
    line = (6 * F.col("_xy") - 2.0 * (n - 1) * F.col("_y")) / (n.cast("double") * (n - 1))
    linear = F.round(F.when(n == 1, F.col("_y").cast("double")).otherwise(line), 6)
    return summed.select("hour_index", "hour_slot", "actual", linear.alias("linear"), "last_value")


def linear_fit(indexed: DataFrame) -> DataFrame:
    """Least-squares line ``y = intercept + slope * hour_index`` as one row.

    One row gives slope 0 and intercept y; an empty series gives no row.
    """
    return indexed.agg(*_line_columns("flights_per_hour", "hour_index")).where(F.col("n_hours") > 0)


def forecast_linear(indexed: DataFrame) -> DataFrame:
    """Linear forecast at index n, not floored; ``display`` is rounded half to even.

    Columns: ``n_hours, next_index, slope, intercept, prediction, display``.
    """
    fit = linear_fit(indexed)
    prediction = F.col("intercept") + F.col("slope") * F.col("n_hours")
    return fit.select(
        "n_hours",
        F.col("n_hours").alias("next_index"),
        "slope",
        "intercept",
        prediction.alias("prediction"),
    ).select("*", round_half_even("prediction", 0).alias("display"))


def actual_and_forecast(indexed: DataFrame) -> DataFrame:
    """The history by index plus the unrounded linear forecast point."""
    actual = indexed.select(
        "hour_index",
        F.lit("actual").alias("kind"),
        "hour_slot",
        F.col("flights_per_hour").cast("double").alias("value"),
    )
    forecast = forecast_linear(indexed).select(
        F.col("next_index").alias("hour_index"),
        F.lit("forecast").alias("kind"),
        F.lit(None).cast("string").alias("hour_slot"),
        F.col("prediction").alias("value"),
    )
    return actual.unionByName(forecast)


def training_frame(indexed: DataFrame) -> DataFrame:
    """Forest input: ``features`` holds the hour index alone, ``label`` the count."""
    return indexed.select(
        "hour_index",
        F.array(F.col("hour_index").cast("double")).alias("features"),
        F.col("flights_per_hour").cast("double").alias("label"),
    )


def with_features(indexed: DataFrame) -> DataFrame:
    """Model rows: ``features`` is a one-element vector of ``hour_index``, ``label`` the count."""
    from pyspark.ml.feature import VectorAssembler

    rows = indexed.select(
        F.col("hour_index").cast("double").alias("hour_index"),
        F.col("flights_per_hour").cast("double").alias("label"),
    )
    return VectorAssembler(inputCols=["hour_index"], outputCol="features").transform(rows).select("features", "label")


def fit_forest(indexed: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH):
    """Fit an MLlib regression forest on every hourly row, with no holdout.

    The series is sorted into one partition first: MLlib draws its bootstrap
    per partition, so a fixed seed repeats only with a fixed partitioning.
    """
    from pyspark.ml.regression import RandomForestRegressor

    train = with_features(indexed.orderBy("hour_index").coalesce(1))
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return forest.fit(train)


def forest_prediction(model, indexed: DataFrame, at: DataFrame | None = None) -> DataFrame:
    """Score a fitted forest at the next index (or at ``at.next_index``).

    The raw value is floored at 0 and rounded to 2 decimals, ties to even.
    Columns: ``next_index, prediction``.
    """
    from pyspark.ml.feature import VectorAssembler

    target = at if at is not None else next_index(indexed)
    points = target.select("next_index", F.col("next_index").cast("double").alias("hour_index"))
    features = VectorAssembler(inputCols=["hour_index"], outputCol="features").transform(points)
    scored = model.transform(features)
    return scored.select("next_index", round_half_even(non_negative("prediction"), 2).alias("prediction"))


def forecast_forest(indexed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Forest forecast at index n; no row for an empty series.

    The fit reads the series several times, so the series (one row per hour)
    is first written to the shared checkpoint folder; the observations
    behind it are then scanned once, and a lost executor re-reads the
    checkpoint instead of the whole table.
    """
    checkpoint_root(indexed.sparkSession)
    series = indexed.checkpoint(eager=True)
    if series.isEmpty():
        return next_index(series).select("next_index", F.lit(None).cast("double").alias("prediction"))
    model = fit_forest(series, seed=seed)
    return forest_prediction(model, series)


def country_hour_index(country_trend: DataFrame) -> DataFrame:
    """Number each country's hourly rows from 0 in hour order.

    The window is partitioned by country, so each country's series is
    numbered in its own task after the shuffle by country. That has a given
    number of partitions: by their size the short series would be put together
    in one task, but what follows, such as fitting a forest, can be costly.
    """
    tasks = int(country_trend.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("origin_country").orderBy("hour_slot")
    return country_trend.repartition(tasks, "origin_country").select(
        "origin_country",
        (F.row_number().over(w) - 1).cast("long").alias("hour_index"),
        "hour_slot",
        "flights_per_hour",
    )


def forecast_linear_by_country(country_indexed: DataFrame) -> DataFrame:
    """Linear next-hour forecast for every country's own series."""
    fits = country_indexed.groupBy("origin_country").agg(*_line_columns("flights_per_hour", "hour_index"))
    return fits.select(
        "origin_country",
        "n_hours",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.col("n_hours")).alias("prediction"),
    )


def _forest_per_country(
    country_indexed: DataFrame,
    shape: Callable[[pd.DataFrame, Forest], pd.DataFrame],
    schema: str,
    seed: int,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """What ``shape`` makes of each country's hourly series and the forest fitted on it.

    Each group holds one country's hourly series (one row per hour with
    rows, bounded by the calendar, not by the data volume), so a country
    with a third of all observations is no larger here than any other. The
    seed of each forest derives from ``seed`` and the country name, so the
    values do not depend on how groups land in tasks.
    """

    def fit_one(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour_index")
        country = series["origin_country"].iloc[0]
        country_seed = (seed * 1_000_003 + zlib.crc32(country.encode("utf-8"))) % (2**32)
        return shape(series, Forest(series["hour_index"], series["flights_per_hour"], country_seed, num_trees, max_depth))

    # The grouped function and its helper module travel with the task by
    # value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(forest_module)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return country_indexed.groupBy("origin_country").applyInPandas(fit_one, schema=schema)


def forecast_forest_by_country(
    country_indexed: DataFrame,
    seed: int = DEFAULT_SEED,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """One forest per country, scored at that country's next index."""

    def next_hour(series: pd.DataFrame, forest: Forest) -> pd.DataFrame:
        n = len(series)
        return pd.DataFrame(
            {"origin_country": series["origin_country"].iloc[:1], "n_hours": n, "prediction": forest.predict(float(n))}
        )

    raw = _forest_per_country(
        country_indexed.select("origin_country", "hour_index", "flights_per_hour"),
        next_hour,
        "origin_country STRING, n_hours BIGINT, prediction DOUBLE",
        seed,
        num_trees,
        max_depth,
    )
    # Floored and rounded in Spark, exactly as the table-wide forecast is.
    return raw.select("origin_country", "n_hours", round_half_even(non_negative("prediction"), 2).alias("prediction"))


def traffic_alarms(country_indexed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every country's past hours beside what its own forest expects, strays marked.

    Columns: ``origin_country, hour_slot, actual, expected, alarm``. An hour is an alarm if it
    differs from ``expected`` by more than three times the root mean square of the country's differences.
    """

    def compare(series: pd.DataFrame, forest: Forest) -> pd.DataFrame:
        actual = series["flights_per_hour"].to_numpy()
        # Rounding must not carry a mean of counts beyond them.
        expected = np.clip(forest.predict(series["hour_index"]), actual.min(), actual.max())
        apart = np.abs(actual - expected)
        alarm = apart > 3 * np.sqrt(np.mean(apart**2))
        return series[["origin_country", "hour_slot"]].assign(actual=actual, expected=expected, alarm=alarm)

    schema = "origin_country STRING, hour_slot STRING, actual BIGINT, expected DOUBLE, alarm BOOLEAN"
    return _forest_per_country(country_indexed, compare, schema, seed)
