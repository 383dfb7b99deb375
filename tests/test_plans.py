"""Physical plans: work stays in the JVM, filters reach the scan, bodies parse once."""

from __future__ import annotations

import pytest

from skytally.plans import change_queries, forecast_queries, ingest_queries, report_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapGroupsInArrow")

JVM_ONLY = {
    **{n: getattr(report_queries, n) for n in [
        "finite_velocity", "country_stats", "top_countries", "hourly_counts", "country_counts", "positions",
        "row_counts", "report_previews", "parsed_trend", "null_non_finite", "country_hourly_counts",
        "daily_top_countries", "hourly_mean_velocity",
    ]},
    **{n: getattr(forecast_queries, n) for n in [
        "hour_index", "next_index", "linear_fit", "forecast_linear", "actual_and_forecast", "training_frame",
        "trend_csv_scan", "forecast_linear_csv", "actual_and_forecast_csv", "forecast_linear_by_country",
    ]},
    **{n: getattr(ingest_queries, n) for n in [
        "parse_snapshots", "snapshot_rejects", "snapshot_flatten", "default_callsign",
        "ingest_batch_counts", "reject_counts", "snapshot_top_countries", "snapshot_hourly_counts",
        "snapshot_forecast_linear",
    ]},
    "change_new_values": change_queries.change_new_values,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(JVM_ONLY[name](spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "name",
    ["parse_snapshots", "snapshot_rejects", "snapshot_flatten", "snapshot_top_countries", "snapshot_forecast_linear"],
)
def test_each_body_is_parsed_once(spark, data_root, name):
    plan = _plan(getattr(ingest_queries, name)(spark, str(data_root / "sf0.001")))
    assert plan.count("from_json(") <= 1
    assert plan.count("jsonObjectKeys(") == 1


def test_report_scans_read_only_their_columns(spark, data_root):
    root = str(data_root / "sf0.001")
    assert "ReadSchema: struct<timestamp:bigint>" in _plan(report_queries.hourly_counts(spark, root))
    assert "ReadSchema: struct<origin_country:string>" in _plan(report_queries.country_counts(spark, root))
    assert "PushedFilters: [IsNotNull(origin_country)]" in _plan(report_queries.country_counts(spark, root))


def test_per_day_ranking_is_limited_before_sorting_in_full(spark, data_root):
    plan = _plan(report_queries.daily_top_countries(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_per_country_forest_is_the_only_python_step(spark, data_root):
    plan = _plan(forecast_queries.forecast_forest_by_country(spark, str(data_root / "sf0.001")))
    assert "FlatMapGroupsInPandas" in plan
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_item_text_is_the_only_python_step_of_ingest(spark, data_root):
    plan = _plan(ingest_queries.snapshot_vectors(spark, str(data_root / "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("from_json(") == 1


def test_chart_data_scans_the_table_once(spark, data_root):
    df = forecast_queries.actual_and_forecast(spark, str(data_root / "sf0.001"))
    execution = df._jdf.queryExecution()
    df.collect()
    final = execution.executedPlan().toString()
    # The history rows and the fitted line share one hourly aggregation stage.
    assert "isFinalPlan=true" in final
    assert "Reused" in final
