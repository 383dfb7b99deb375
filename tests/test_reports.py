"""Report rules on a small hand-made observation table with odd rows.

Countries and identifiers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from skytally.operators import reports as R
from skytally.schemas import OBSERVATION_SCHEMA

NAN, INF = float("nan"), float("inf")

# (id, country, velocity, timestamp, latitude, longitude)
ROWS = [
    ("1", "Aland", 100.0, 1700000000, 50.0, 10.0),
    ("2", "Aland", 200.0, 1700002799, 51.0, 11.0),
    ("3", "Aland", NAN, 1700002800, None, 12.0),
    ("4", "Borduria", 0.0, 1700002800, 0.0, 0.0),
    ("5", "Borduria", -10.0, 1700013600, 40.0, None),
    ("6", "Borduria", INF, 1700013600, NAN, 1.0),
    ("7", "Carpania", None, 1700013600, 1.0, 2.0),
    ("8", "Carpania", -INF, 1700013600, 3.0, 4.0),
    ("9", None, 30.0, None, 5.0, 6.0),
]


@pytest.fixture(scope="module")
def obs(spark):
    data = [(i, "abc123", "CS", c, lon, lat, v, False, t) for i, c, v, t, lat, lon in ROWS]
    return spark.createDataFrame(data, OBSERVATION_SCHEMA)


def test_top_countries_break_ties_and_keep_null_group(obs):
    rows = [tuple(r) for r in R.top_countries(obs).collect()]
    assert rows == [(1, "Aland", 2, 150.0), (2, "Borduria", 2, -5.0), (3, None, 1, 30.0)]


def test_top_countries_tie_order_decides_membership(spark):
    data = [(str(i), None, "CS", f"C{i:02d}", 0.0, 0.0, 1.0, False, 1) for i in range(12)]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    names = [r.origin_country for r in R.top_countries(obs).collect()]
    assert names == [f"C{i:02d}" for i in range(10)]


def test_hourly_counts_skip_empty_hours(obs):
    rows = [tuple(r) for r in R.hourly_counts(obs).collect()]
    assert rows == [("2023-11-14 22:00:00", 2), ("2023-11-14 23:00:00", 2), ("2023-11-15 02:00:00", 4)]


def test_hour_labels_ignore_session_zone(spark, obs):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = [r.hour_slot for r in R.hourly_counts(obs).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0] == "2023-11-14 22:00:00"


def test_country_counts_drop_null_country(obs):
    assert [tuple(r) for r in R.country_counts(obs).collect()] == [("Aland", 3), ("Borduria", 3), ("Carpania", 2)]


def test_positions_drop_null_and_nan(obs):
    assert sorted(r.id for r in R.positions(obs).collect()) == ["1", "2", "4", "7", "8", "9"]


def test_summary_and_trend_filters_are_independent(obs):
    counts = R.row_counts(obs).collect()[0]
    assert counts.rows == 9
    assert counts.finite_velocity == 5
    assert counts.with_timestamp == 8
    assert counts.with_position == 6
    assert counts.with_country == 8
    assert counts.countries == 3
    assert counts.timestamps == 4
    assert counts.hours == 3


def test_row_counts_of_empty_table_are_zero(spark):
    counts = R.row_counts(spark.createDataFrame([], OBSERVATION_SCHEMA)).collect()[0]
    assert tuple(counts) == (0,) * 8


def test_null_non_finite_only_touches_floats(obs):
    rows = {r.id: r for r in R.null_non_finite(obs).collect()}
    assert rows["3"].velocity is None and rows["6"].velocity is None and rows["8"].velocity is None
    assert rows["6"].latitude is None
    assert rows["4"].velocity == 0.0 and rows["5"].velocity == -10.0
    assert rows["9"].timestamp is None and rows["1"].origin_country == "Aland"


def test_report_previews(obs):
    rows = [tuple(r) for r in R.report_previews(obs).collect()]
    assert ("summary", 1, "Aland", 2) in rows
    assert ("trend", 3, "2023-11-15 02:00:00", 4) in rows
    assert len(rows) == 6


def test_parsed_trend_reads_label_back(obs):
    rows = R.parsed_trend(R.hourly_counts(obs)).collect()
    assert rows[0].hour_start == dt.datetime(2023, 11, 14, 22, 0, 0)


def test_daily_top_countries(obs):
    rows = [tuple(r) for r in R.daily_top_countries(obs).collect()]
    assert sorted((str(d), k, c, n) for d, k, c, n, _ in rows) == [
        ("2023-11-14", 1, "Aland", 2),
        ("2023-11-14", 2, "Borduria", 1),
        ("2023-11-15", 1, "Borduria", 1),
    ]


def test_hourly_mean_velocity(obs):
    rows = [tuple(r) for r in R.hourly_mean_velocity(obs).collect()]
    assert rows == [("2023-11-14 22:00:00", 2, 150.0), ("2023-11-14 23:00:00", 1, 0.0), ("2023-11-15 02:00:00", 1, -10.0)]


def test_country_hourly_counts_sum_to_hourly_counts(obs):
    per_country = R.country_hourly_counts(obs).groupBy("hour_slot").sum("flights_per_hour").collect()
    totals = {r[0]: r[1] for r in per_country}
    assert totals == {r.hour_slot: r.flights_per_hour for r in R.hourly_counts(obs).collect()}


def test_country_values_compare_exactly(spark):
    data = [(str(i), None, "CS", c, 0.0, 0.0, 1.0, False, 1) for i, c in enumerate(["Veloria", "Veloria ", "VELORIA", "Veloria"])]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    assert {r.origin_country: r["count"] for r in R.country_counts(obs).collect()} == {
        "Veloria": 2,
        "Veloria ": 1,
        "VELORIA": 1,
    }


def test_finite_filter_reaches_parquet_scan(spark, tmp_path, obs):
    path = str(tmp_path / "obs")
    obs.write.parquet(path)
    scan = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    plan = R.country_stats(scan)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(velocity), GreaterThan(velocity,-Infinity), LessThan(velocity,Infinity)]" in plan
    assert "ReadSchema: struct<origin_country:string,velocity:double>" in plan


def test_top_countries_plans_a_top_k(obs):
    plan = R.top_countries(obs)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mean_is_not_nan(obs):
    assert all(not math.isnan(r.avg_speed) for r in R.country_stats(obs).collect())


def test_timestamps_in_milliseconds_are_counted_in_their_own_hour(spark):
    # A made-up timestamp in milliseconds, read as seconds, next to a normal one.
    data = [(str(i), None, "CS", "Aland", 0.0, 0.0, 1.0, False, t) for i, t in enumerate([1760000000000, 1700000000])]
    obs = spark.createDataFrame(data, OBSERVATION_SCHEMA)
    expected = {("+57742-03-07 08:00:00", 1), ("2023-11-14 22:00:00", 1)}
    assert {tuple(r) for r in R.hourly_counts(obs).collect()} == expected
    assert {tuple(r)[1:] for r in R.country_hourly_counts(obs).collect()} == expected
    assert R.row_counts(obs).collect()[0].hours == 2
    assert R.with_obs_date(obs).where("obs_date IS NULL").isEmpty()
