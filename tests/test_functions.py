"""Column functions on odd values: NaN, infinities, nulls, negative epochs, ties."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from skytally import functions as fn

NAN, INF = float("nan"), float("inf")


def _one(spark, column, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(column).collect()]


def test_is_finite(spark):
    assert _one(spark, fn.is_finite("x"), [0.0, -1.5, NAN, INF, -INF, None], "DOUBLE") == [True, True, False, False, False, None]


def test_null_if_non_finite(spark):
    assert _one(spark, fn.null_if_non_finite("x"), [0.0, -2.0, NAN, INF, -INF, None], "DOUBLE") == [0.0, -2.0, None, None, None, None]


def test_default_callsign(spark):
    assert _one(spark, fn.default_callsign("x"), ["AB1 ", "", None, "   "], "STRING") == ["AB1 ", "UNKNOWN", "UNKNOWN", "   "]


def test_hour_slot_including_negative_epochs(spark):
    values = [0, 3599, 3600, -1, 1700002799, None]
    assert _one(spark, fn.hour_slot("x"), values, "BIGINT") == [
        "1970-01-01 00:00:00",
        "1970-01-01 00:00:00",
        "1970-01-01 01:00:00",
        "1969-12-31 23:00:00",
        "2023-11-14 22:00:00",
        None,
    ]


# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the instants that Python's datetime can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def test_hour_slot_of_far_years(spark):
    values = [LAST_SECOND, LAST_SECOND + 1, FIRST_SECOND]
    assert _one(spark, fn.hour_slot("x"), values, "BIGINT") == ["9999-12-31 23:00:00", "+10000-01-01 00:00:00", "0001-01-01 00:00:00"]


def test_an_hour_that_no_datetime_holds_is_an_error_but_its_date_is_null(spark):
    with pytest.raises(Exception, match="OVERFLOW|overflow"):
        _one(spark, fn.hour_slot("x"), [9 * 10**18], "BIGINT")
    assert _one(spark, fn.utc_date("x"), [9 * 10**18], "BIGINT") == [None]


def test_utc_date(spark):
    assert _one(spark, fn.utc_date("x"), [0, 86399, 86400, -1, None], "BIGINT") == [
        dt.date(1970, 1, 1),
        dt.date(1970, 1, 1),
        dt.date(1970, 1, 2),
        dt.date(1969, 12, 31),
        None,
    ]


def test_parse_hour_slot(spark):
    assert _one(spark, fn.parse_hour_slot("x"), ["2026-03-02 13:00:00", None], "STRING") == [dt.datetime(2026, 3, 2, 13), None]


def test_non_negative_keeps_null(spark):
    assert _one(spark, fn.non_negative("x"), [-3.5, 0.0, 2.0, None], "DOUBLE") == [0.0, 0.0, 2.0, None]


def test_round_half_even(spark):
    assert _one(spark, fn.round_half_even("x", 0), [0.5, 1.5, 2.5, -2.5, 2.4], "DOUBLE") == [0.0, 2.0, 2.0, -2.0, 2.0]
    assert _one(spark, fn.round_half_even(F.col("x"), 2), [1.005, 2.675, 0.125], "DOUBLE") == [1.0, 2.68, 0.12]


def test_has_position(spark):
    df = spark.createDataFrame([(0.0, 0.0), (NAN, 1.0), (1.0, None), (91.0, 200.0)], "latitude DOUBLE, longitude DOUBLE")
    assert [r[0] for r in df.select(fn.has_position()).collect()] == [True, False, False, True]


def test_labels_and_dates_match_python_datetime(spark):
    import random

    rng = random.Random(7)
    lo, hi = FIRST_SECOND, LAST_SECOND
    values = [rng.randint(lo, hi) for _ in range(2000)] + [rng.randint(-10**9, 4 * 10**9) for _ in range(1000)] + [lo, hi, 0, -1]
    df = spark.createDataFrame([(v,) for v in values], "x BIGINT")
    got = df.select("x", fn.hour_slot("x").alias("h"), fn.utc_date("x").alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for row in got:
        instant = epoch + dt.timedelta(seconds=row.x)
        assert row.h == f"{instant.year:04d}-{instant:%m-%d %H}:00:00", row.x
        assert row.d == instant.date(), row.x
