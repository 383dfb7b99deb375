"""Batch reports over the observation table.

Every report is one lazy plan over the scan: filters are written as ranges
and null tests so they reach the Parquet reader as pushed filters, only the
columns a report reads are scanned, and aggregations run as partial
(map-side) then final hash aggregates, so a country holding a third of all
rows costs one partial row per task, never one hot task.

Hourly reports group on the epoch second of the hour start (a long) and
format the text label after aggregation, on one row per hour.

"Flights" are observation rows: an aircraft seen in six snapshots counts six
times, and repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import (
    epoch_hour_start,
    has_position,
    hour_label,
    is_finite,
    null_if_non_finite,
    parse_hour_slot,
    utc_date,
)
from skytally.schemas import OBSERVATION_COLUMNS, OBSERVATION_TABLE_COLUMNS

# Size of the country ranking.
TOP_K = 10

# Rows of each report the report job prints.
PREVIEW_ROWS = 20


def finite_velocity(obs: DataFrame) -> DataFrame:
    """Observations whose velocity is finite; zero and negatives are kept."""
    return obs.where(is_finite("velocity"))


def with_timestamp(obs: DataFrame) -> DataFrame:
    """Observations that carry a snapshot timestamp; velocity is not checked."""
    return obs.where(F.col("timestamp").isNotNull())


def country_stats(obs: DataFrame) -> DataFrame:
    """Row count and mean finite velocity per exact country value.

    A null country is a group of its own; a country with no finite velocity
    does not appear.
    """
    return (
        finite_velocity(obs)
        .groupBy("origin_country")
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.avg("velocity").alias("avg_speed"),
        )
    )


def ranking_order() -> list[Column]:
    """Most observations first; ties by country ascending, null last."""
    return [F.col("total_flights").desc(), F.col("origin_country").asc_nulls_last()]


def top_countries(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the most finite-velocity observations, ranked.

    The sort sits next to the limit, so Spark plans a top-k
    (``TakeOrderedAndProject``) over the per-country rows; the rank is then
    numbered over at most ``k`` rows.
    """
    top = country_stats(obs).orderBy(*ranking_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*ranking_order())).cast("int")
    return top.select(rank.alias("rank"), "origin_country", "total_flights", "avg_speed").orderBy("rank")


def hour_counts(obs: DataFrame) -> DataFrame:
    """Rows per hour start (epoch seconds), before labelling."""
    return (
        with_timestamp(obs)
        .groupBy(epoch_hour_start("timestamp").alias("hour_start_epoch"))
        .agg(F.count(F.lit(1)).alias("flights_per_hour"))
    )


def hourly_trend(obs: DataFrame) -> DataFrame:
    """Observations per UTC clock hour, labelled; no empty hours; unordered."""
    return hour_counts(obs).select(hour_label("hour_start_epoch").alias("hour_slot"), "flights_per_hour")


def hourly_counts(obs: DataFrame) -> DataFrame:
    """Observations per UTC clock hour, labelled, in hour order; no empty hours."""
    in_order = hour_counts(obs).orderBy("hour_start_epoch")
    return in_order.select(hour_label("hour_start_epoch").alias("hour_slot"), "flights_per_hour")


def parsed_trend(trend: DataFrame) -> DataFrame:
    """The hourly trend with its label read back as a zone-less datetime."""
    return trend.select(
        "hour_slot",
        parse_hour_slot("hour_slot").alias("hour_start"),
        "flights_per_hour",
    ).orderBy("hour_start")


def country_counts(obs: DataFrame) -> DataFrame:
    """Frequency of every non-null country, most frequent first."""
    return (
        obs.where(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("origin_country").asc())
    )


def positions(obs: DataFrame, key: str = "id") -> DataFrame:
    """Every known position, one point per observation: a trail, not a latest fix."""
    return obs.where(has_position()).select(key, "latitude", "longitude")


def row_counts(obs: DataFrame) -> DataFrame:
    """One row of table-wide counts, computed in a single scan.

    Filtered counts are conditional counts in the same aggregate; the three
    distinct counts are expanded by Spark into one partial aggregate per
    distinct column, so each shuffles only its distinct values.
    """
    hour = epoch_hour_start("timestamp")
    return obs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_finite("velocity"), 1)).alias("finite_velocity"),
        F.count("timestamp").alias("with_timestamp"),
        F.count(F.when(has_position(), 1)).alias("with_position"),
        F.count("origin_country").alias("with_country"),
        F.count_distinct("origin_country").alias("countries"),
        F.count_distinct("timestamp").alias("timestamps"),
        F.count_distinct(hour).alias("hours"),
    )


def report_previews(obs: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """First rows of the summary and trend reports, as the report job prints them."""
    summary = top_countries(obs).select(
        F.lit("summary").alias("report"),
        F.col("rank").alias("position"),
        F.col("origin_country").alias("label"),
        F.col("total_flights").alias("value"),
    )
    first_hours = hour_counts(obs).orderBy("hour_start_epoch").limit(rows)
    position = F.row_number().over(Window.orderBy("hour_start_epoch")).cast("int")
    trend = first_hours.select(
        F.lit("trend").alias("report"),
        position.alias("position"),
        hour_label("hour_start_epoch").alias("label"),
        F.col("flights_per_hour").alias("value"),
    )
    return summary.unionByName(trend)


def null_non_finite(df: DataFrame) -> DataFrame:
    """NaN and +/- infinity become null in every float and double column."""
    floating = {"float", "double"}
    return df.select(
        *[
            null_if_non_finite(F.col(name)).alias(name) if dtype in floating else F.col(name)
            for name, dtype in df.dtypes
        ]
    )


def country_hourly_counts(obs: DataFrame) -> DataFrame:
    """Observations per exact country (null a group) and UTC clock hour."""
    return (
        with_timestamp(obs)
        .groupBy("origin_country", epoch_hour_start("timestamp").alias("hour_start_epoch"))
        .agg(F.count(F.lit(1)).alias("flights_per_hour"))
        .select("origin_country", hour_label("hour_start_epoch").alias("hour_slot"), "flights_per_hour")
    )


def daily_top_countries(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` countries of each UTC day by finite-velocity observations.

    Aggregation first shrinks the input to one row per (day, country); the
    per-day ranking then runs with a window partitioned by day, which Spark
    limits to ``k`` rows per day before sorting in full.
    """
    daily = (
        finite_velocity(obs)
        .where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("obs_date"), "origin_country")
        .agg(F.count(F.lit(1)).alias("total_flights"), F.avg("velocity").alias("avg_speed"))
    )
    rank = F.row_number().over(Window.partitionBy("obs_date").orderBy(*ranking_order()))
    return (
        daily.select("*", rank.cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("obs_date", "rank", "origin_country", "total_flights", "avg_speed")
    )


def hourly_mean_velocity(obs: DataFrame) -> DataFrame:
    """Per UTC hour: count of finite-velocity observations and their mean."""
    return (
        finite_velocity(obs)
        .where(F.col("timestamp").isNotNull())
        .groupBy(epoch_hour_start("timestamp").alias("hour_start_epoch"))
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("velocity").alias("avg_speed"))
        .select(hour_label("hour_start_epoch").alias("hour_slot"), "observations", "avg_speed")
        .orderBy("hour_slot")
    )


def with_obs_date(obs: DataFrame) -> DataFrame:
    """All observation columns plus ``obs_date``, the UTC date of ``timestamp``."""
    return obs.select(*OBSERVATION_TABLE_COLUMNS, utc_date("timestamp").alias("obs_date"))


def without_repeats(obs: DataFrame) -> DataFrame:
    """One row for rows that are equal in all columns but the id: the one with the smallest id.

    Null equals null, NaN equals NaN and 0.0 equals -0.0; text is compared exactly. Doing it again changes nothing.
    """
    same = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.min("id").alias("id"))
    return same.select("id", *OBSERVATION_COLUMNS)
