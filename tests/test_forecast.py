"""Forecast rules: least squares on small series and the forest's laws."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.operators import forecast as FC
from skytally.operators.forest import forest_forecast_at
from skytally.schemas import TREND_SCHEMA


def _trend(spark, counts, start_hour=0, gap_after=None):
    rows = []
    hour = start_hour
    for i, c in enumerate(counts):
        rows.append((f"2026-03-{2 + hour // 24:02d} {hour % 24:02d}:00:00", c))
        hour += 1 if gap_after is None or i != gap_after else 30
    return FC.with_hour_index(spark.createDataFrame(rows, TREND_SCHEMA))


@pytest.mark.parametrize(
    "counts, slope, intercept, prediction, display",
    [
        ([2, 2, 4], 1.0, 5 / 3, 14 / 3, 5.0),
        ([25, 15, 5], -10.0, 25.0, -5.0, -5.0),
        ([7], 0.0, 7.0, 7.0, 7.0),
    ],
)
def test_linear_forecast(spark, counts, slope, intercept, prediction, display):
    row = FC.forecast_linear(_trend(spark, counts)).collect()[0]
    assert row.n_hours == len(counts) and row.next_index == len(counts)
    assert row.slope == pytest.approx(slope)
    assert row.intercept == pytest.approx(intercept)
    assert row.prediction == pytest.approx(prediction)
    assert row.display == display


def test_gaps_are_one_step(spark):
    with_gap = FC.forecast_linear(_trend(spark, [2, 2, 4], gap_after=1)).collect()[0]
    assert with_gap.slope == pytest.approx(1.0)


def test_display_rounds_half_to_even(spark):
    row = FC.forecast_linear(_trend(spark, [1, 2])).collect()[0]
    assert row.prediction == pytest.approx(3.0)
    half = FC.forecast_linear(_trend(spark, [2, 2, 3, 3])).collect()[0]
    assert half.prediction == pytest.approx(3.5)
    assert half.display == 4.0
    low = FC.forecast_linear(_trend(spark, [1, 1, 2, 2])).collect()[0]
    assert low.prediction == pytest.approx(2.5)
    assert low.display == 2.0


def test_empty_series_gives_no_rows(spark):
    empty = FC.with_hour_index(spark.createDataFrame([], TREND_SCHEMA))
    assert FC.forecast_linear(empty).count() == 0
    assert FC.linear_fit(empty).count() == 0
    assert FC.next_index(empty).count() == 0
    assert FC.actual_and_forecast(empty).count() == 0
    assert FC.forecast_forest(empty).count() == 0


def test_actual_and_forecast(spark):
    rows = FC.actual_and_forecast(_trend(spark, [2, 2, 4])).orderBy("hour_index").collect()
    assert [(r.hour_index, r.kind) for r in rows] == [(0, "actual"), (1, "actual"), (2, "actual"), (3, "forecast")]
    assert rows[-1].hour_slot is None and rows[-1].value == pytest.approx(14 / 3)


def test_forest_constant_series(spark):
    row = FC.forecast_forest(_trend(spark, [7] * 60)).collect()[0]
    assert (row.next_index, row.prediction) == (60, 7.0)


def test_forest_laws(spark):
    counts = [int(50 + 30 * np.sin(i / 3.0)) for i in range(48)]
    indexed = _trend(spark, counts).persist()
    model = FC.fit_forest(indexed, seed=7)
    at_next = FC.forest_prediction(model, indexed).collect()[0]
    last = spark.createDataFrame([(47,)], "next_index BIGINT")
    at_last = FC.forest_prediction(model, indexed, at=last).collect()[0]
    assert at_next.prediction == at_last.prediction
    assert at_next.prediction >= 0
    assert round(at_next.prediction, 2) == at_next.prediction
    again = FC.forecast_forest(indexed, seed=7).collect()[0]
    assert again.prediction == at_next.prediction


def test_forest_floors_at_zero(spark):
    model_rows = _trend(spark, [0, 0, 0, 0])
    assert FC.forecast_forest(model_rows).collect()[0].prediction == 0.0


def test_training_frame(spark):
    rows = FC.training_frame(_trend(spark, [3, 4])).orderBy("hour_index").collect()
    assert [(r.hour_index, list(r.features), r.label) for r in rows] == [(0, [0.0], 3.0), (1, [1.0], 4.0)]


def test_forest_helper_laws():
    x = np.arange(30, dtype=float)
    y = np.where(x < 15, 10.0, 40.0)
    a = forest_forecast_at(x, y, 30.0, seed=1)
    b = forest_forecast_at(x, y, 29.0, seed=1)
    assert a == b
    assert forest_forecast_at(x, y, 30.0, seed=1) == a
    assert forest_forecast_at(x, np.full(30, 5.0), 30.0, seed=3) == pytest.approx(5.0)
    assert 10.0 <= a <= 40.0


def test_forest_helper_single_point():
    assert forest_forecast_at(np.array([0.0]), np.array([9.0]), 1.0, seed=0) == 9.0


def _country_indexed(spark, series):
    rows = []
    for country, counts in series.items():
        for i, c in enumerate(counts):
            rows.append((country, f"2026-03-02 {i:02d}:00:00", c))
    df = spark.createDataFrame(rows, "origin_country STRING, hour_slot STRING, flights_per_hour BIGINT")
    return FC.country_hour_index(df)


def test_by_country_forecasts(spark):
    series = {"Aland": [5] * 10, "Borduria": [1, 2, 3, 4], "Carpania": [9]}
    indexed = _country_indexed(spark, series)
    linear = {r.origin_country: r for r in FC.forecast_linear_by_country(indexed).collect()}
    assert linear["Borduria"].prediction == pytest.approx(5.0)
    assert linear["Carpania"].slope == 0.0 and linear["Carpania"].prediction == 9.0
    forest = {r.origin_country: r for r in FC.forecast_forest_by_country(indexed).collect()}
    assert forest["Aland"].prediction == 5.0 and forest["Aland"].n_hours == 10
    assert forest["Carpania"].prediction == 9.0
    assert forest["Borduria"].prediction >= 0
    again = {r.origin_country: r.prediction for r in FC.forecast_forest_by_country(indexed.repartition(3)).collect()}
    assert again == {k: v.prediction for k, v in forest.items()}


def _brute_force_forest(x, y, at, seed, num_trees=100, max_depth=6):
    """Tree by tree, trying every threshold and summing squared errors directly."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    rng = np.random.default_rng(seed)
    weights = rng.poisson(1.0, size=(num_trees, len(x))).astype(float)
    weights[weights.sum(axis=1) == 0] = 1.0
    total = 0.0
    for w in weights:
        lo, hi = 0, len(x)
        for _ in range(max_depth):
            def sse(a, b):
                ww, yy = w[a:b], y[a:b]
                if ww.sum() == 0:
                    return 0.0
                mean = (ww * yy).sum() / ww.sum()
                return (ww * (yy - mean) ** 2).sum()

            parent = sse(lo, hi)
            best, best_gain = None, 0.0
            for b in range(lo, hi - 1):
                if x[b + 1] <= x[b] or w[lo:b + 1].sum() == 0 or w[b + 1:hi].sum() == 0:
                    continue
                gain = parent - sse(lo, b + 1) - sse(b + 1, hi)
                if gain > best_gain + 1e-9 * max(parent, 1.0):
                    best, best_gain = b, gain
            if best is None:
                break
            # Points that were not drawn go to the nearer side.
            drawn = best + 1 + int(np.flatnonzero(w[best + 1:hi])[0])
            best = int(np.flatnonzero(x <= (x[best] + x[drawn]) / 2)[-1])
            if at > (x[best] + x[best + 1]) / 2:
                lo = best + 1
            else:
                hi = best + 1
        total += (w[lo:hi] * y[lo:hi]).sum() / w[lo:hi].sum()
    return total / num_trees


@pytest.mark.parametrize("seed", [0, 1, 2])
@pytest.mark.parametrize("at", [40.0, 12.3, -1.0])
def test_forest_helper_matches_brute_force(seed, at):
    rng = np.random.default_rng(100 + seed)
    x = np.arange(40, dtype=float)
    y = np.round(rng.normal(100, 30, size=40) + 2 * x)
    assert forest_forecast_at(x, y, at, seed) == pytest.approx(_brute_force_forest(x, y, at, seed), rel=1e-9)


def test_forest_fit_saves_a_loadable_model(spark, tmp_path):
    from pyspark.ml.regression import RandomForestRegressionModel

    from skytally.plans import forecast_queries
    from skytally.schemas import OBSERVATION_SCHEMA

    rows = [(str(i), "a", "CS", "Aland", 0.0, 0.0, 1.0, False, 1700000000 + 3600 * (i % 12)) for i in range(60)]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(str(tmp_path / "flight_observations.parquet"))
    trees = forecast_queries.forest_fit(spark, str(tmp_path)).collect()
    assert len(trees) == 100 and all(t.depth <= 6 for t in trees)
    model = RandomForestRegressionModel.load(trees[0].model_path)
    assert model.getNumTrees == 100

@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=100_000), min_size=1, max_size=60),
    st.integers(min_value=0, max_value=2**31),
)
def test_forest_helper_laws_on_any_series(counts, seed):
    x = np.arange(len(counts), dtype=float)
    y = np.array(counts, dtype=float)
    at_next = forest_forecast_at(x, y, float(len(counts)), seed, num_trees=20)
    assert min(counts) - 1e-6 <= at_next <= max(counts) + 1e-6
    assert at_next == forest_forecast_at(x, y, float(len(counts) + 50), seed, num_trees=20)
    assert at_next == forest_forecast_at(x, y, float(len(counts)), seed, num_trees=20)
    constant = forest_forecast_at(x, np.full(len(counts), 7.0), float(len(counts)), seed, num_trees=20)
    assert constant == pytest.approx(7.0)


def test_traffic_alarms(spark):
    steps = [10] * 40 + [90] * 40
    strays = [20] * 30 + [500] + [20] * 30
    indexed = _country_indexed_hours(spark, {"Aland": [7] * 30, "Borduria": steps, "Carpania": strays, "Dacia": [3]})
    found: dict[str, list] = {}
    for r in sorted(FC.traffic_alarms(indexed).collect()):
        found.setdefault(r.origin_country, []).append(r)
    assert all(r.expected == r.actual and not r.alarm for r in found["Aland"] + found["Dacia"])
    assert [r.actual for r in found["Borduria"]] == steps
    middle = range(36, 44)
    assert all((r.expected < 50) == (i < 40) for i, r in enumerate(found["Borduria"]) if i not in middle)
    # Trees that did not draw an hour next to the stray one may count it with that.
    assert {30} <= {i for i, r in enumerate(found["Carpania"]) if r.alarm} <= {29, 30, 31}


def _country_indexed_hours(spark, series):
    rows = [(c, f"2026-03-{2 + i // 24:02d} {i % 24:02d}:00:00", n) for c, counts in series.items() for i, n in enumerate(counts)]
    return FC.country_hour_index(spark.createDataFrame(rows, "origin_country STRING, hour_slot STRING, flights_per_hour BIGINT"))
