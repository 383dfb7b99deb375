"""Each query equals its SQL statement run on DuckDB, on three table sets.

``odd`` holds nulls, repeated rows and repeated keys; sf0.001 and sf0.01 are
plain samples of two sizes.
"""

from __future__ import annotations

import pytest

from skytally.plans import change_queries as cq
from skytally.plans import flight_queries as flq
from skytally.plans import forecast_queries as fq
from skytally.plans import report_queries as rq
from skytally.plans import storage_queries as sq
from skytally.streaming import queries as stq
from tests.compare import assert_same_rows

# (query, SQL, ordered)
CASES = {
    "read_observations": (rq.read_observations, rq.READ_OBSERVATIONS_SQL, False),
    "finite_velocity": (rq.finite_velocity, rq.FINITE_VELOCITY_SQL, False),
    "observations_with_time": (rq.observations_with_time, rq.OBSERVATIONS_WITH_TIME_SQL, False),
    "country_stats": (rq.country_stats, rq.COUNTRY_STATS_SQL, False),
    "top_countries": (rq.top_countries, rq.TOP_COUNTRIES_SQL, True),
    "hourly_counts": (rq.hourly_counts, rq.HOURLY_COUNTS_SQL, True),
    "country_counts": (rq.country_counts, rq.COUNTRY_COUNTS_SQL, True),
    "positions": (rq.positions, rq.POSITIONS_SQL, False),
    "row_counts": (rq.row_counts, rq.ROW_COUNTS_SQL, False),
    "report_previews": (rq.report_previews, rq.REPORT_PREVIEWS_SQL, False),
    "parsed_trend": (rq.parsed_trend, rq.PARSED_TREND_SQL, True),
    "null_non_finite": (rq.null_non_finite, rq.NULL_NON_FINITE_SQL, False),
    "country_hourly_counts": (rq.country_hourly_counts, rq.COUNTRY_HOURLY_COUNTS_SQL, False),
    "daily_top_countries": (rq.daily_top_countries, rq.DAILY_TOP_COUNTRIES_SQL, False),
    "hourly_mean_velocity": (rq.hourly_mean_velocity, rq.HOURLY_MEAN_VELOCITY_SQL, True),
    "map_tiles": (sq.map_tiles, rq.MAP_TILES_SQL, False),
    "traffic_cube": (rq.traffic_cube, rq.TRAFFIC_CUBE_SQL, False),
    "hour_index": (fq.hour_index, fq.HOUR_INDEX_SQL, False),
    "forecast_backtest": (fq.forecast_backtest, fq.FORECAST_BACKTEST_SQL, False),
    "flight_legs": (flq.flight_legs, flq.FLIGHT_LEGS_SQL, False),
    "close_encounters": (flq.close_encounters, flq.CLOSE_ENCOUNTERS_SQL, False),
    "deduplicate_observations": (sq.deduplicate_observations, rq.DEDUPLICATE_OBSERVATIONS_SQL, False),
    "latest_aircraft": (stq.latest_aircraft, rq.LATEST_AIRCRAFT_SQL, False),
    "next_index": (fq.next_index, fq.NEXT_INDEX_SQL, False),
    "linear_fit": (fq.linear_fit, fq.LINEAR_FIT_SQL, False),
    "forecast_linear": (fq.forecast_linear, fq.FORECAST_LINEAR_SQL, False),
    "actual_and_forecast": (fq.actual_and_forecast, fq.ACTUAL_AND_FORECAST_SQL, False),
    "training_frame": (fq.training_frame, fq.TRAINING_FRAME_SQL, False),
    "trend_csv_scan": (fq.trend_csv_scan, fq.TREND_CSV_SCAN_SQL, True),
    "forecast_linear_csv": (fq.forecast_linear_csv, fq.FORECAST_LINEAR_CSV_SQL, False),
    "actual_and_forecast_csv": (fq.actual_and_forecast_csv, fq.ACTUAL_AND_FORECAST_CSV_SQL, False),
    "forecast_linear_by_country": (fq.forecast_linear_by_country, fq.FORECAST_LINEAR_BY_COUNTRY_SQL, False),
    "change_new_values": (cq.change_new_values, cq.CHANGE_NEW_VALUES_SQL, False),
    "apply_change_feed": (cq.apply_change_feed, cq.APPLY_CHANGE_FEED_SQL, False),
    "apply_change_feed_incremental": (cq.apply_change_feed_incremental, cq.APPLY_CHANGE_FEED_SQL, False),
    "replace_summary": (sq.replace_summary, rq.REPLACE_SUMMARY_SQL, False),
    "replace_trend": (sq.replace_trend, rq.REPLACE_TREND_SQL, False),
    "summary_csv_roundtrip": (sq.summary_csv_roundtrip, rq.REPLACE_SUMMARY_SQL, True),
    "trend_csv_roundtrip": (sq.trend_csv_roundtrip, rq.REPLACE_TREND_SQL, True),
    "flight_analysis": (sq.flight_analysis, rq.FLIGHT_ANALYSIS_SQL, False),
    "observations_by_date": (sq.observations_by_date, rq.OBSERVATIONS_BY_DATE_SQL, False),
    "stream_country_counts": (stq.stream_country_counts, rq.COUNTRY_COUNTS_SQL, True),
    "stream_positions": (stq.stream_positions, rq.POSITIONS_SQL, False),
    "stream_hourly_counts": (stq.stream_hourly_counts, rq.HOURLY_COUNTS_SQL, True),
    "stream_top_countries": (stq.stream_top_countries, rq.TOP_COUNTRIES_SQL, True),
    "live_country_counts": (stq.live_country_counts, cq.LIVE_COUNTRY_COUNTS_SQL, True),
    "live_positions": (stq.live_positions, cq.LIVE_POSITIONS_SQL, False),
    "change_history": (stq.change_history, cq.CHANGE_NEW_VALUES_SQL, False),
}

TABLE_SETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, table_set):
    query, sql, ordered = CASES[name]
    tables = data_root / table_set
    assert_same_rows(query(spark, str(tables)), sql, tables, ordered=ordered)
