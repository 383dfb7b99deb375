"""Ingest queries equal an independent statement of the rules in DuckDB's JSON SQL."""

from __future__ import annotations

import pytest

from skytally.plans import ingest_queries as iq
from skytally.plans import storage_queries as sq
from skytally.streaming import queries as stq
from tests.compare import assert_same_rows

CASES = {
    "snapshot_scan": (iq.snapshot_scan, iq.SNAPSHOT_SCAN_SQL, False),
    "keep_ok_responses": (iq.keep_ok_responses, iq.KEEP_OK_RESPONSES_SQL, False),
    "parse_snapshots": (iq.parse_snapshots, iq.PARSE_SNAPSHOTS_SQL, False),
    "snapshot_rejects": (iq.snapshot_rejects, iq.SNAPSHOT_REJECTS_SQL, False),
    "snapshot_flatten": (iq.snapshot_flatten, iq.SNAPSHOT_FLATTEN_SQL, False),
    "snapshot_cap_1": (lambda s, r: iq.snapshot_cap(s, r, cap=1), iq.SNAPSHOT_CAP_1_SQL, False),
    "snapshot_cap_100": (lambda s, r: iq.snapshot_cap(s, r, cap=100), iq.SNAPSHOT_CAP_100_SQL, False),
    "snapshot_vectors": (iq.snapshot_vectors, iq.SNAPSHOT_VECTORS_SQL, False),
    "default_callsign": (iq.default_callsign, iq.DEFAULT_CALLSIGN_SQL, False),
    "ingest_batch_counts": (iq.ingest_batch_counts, iq.INGEST_BATCH_COUNTS_SQL, False),
    "reject_counts": (iq.reject_counts, iq.REJECT_COUNTS_SQL, False),
    "snapshot_top_countries": (iq.snapshot_top_countries, iq.SNAPSHOT_TOP_COUNTRIES_SQL, True),
    "snapshot_hourly_counts": (iq.snapshot_hourly_counts, iq.SNAPSHOT_HOURLY_COUNTS_SQL, True),
    "snapshot_forecast_linear": (iq.snapshot_forecast_linear, iq.SNAPSHOT_FORECAST_LINEAR_SQL, False),
    "ingest_audit": (iq.ingest_audit, iq.INGEST_AUDIT_SQL, False),
    "ingest_one_table": (stq.ingest_one_table, iq.INGEST_ONE_TABLE_SQL, False),
    "ingest_snapshots": (sq.ingest_snapshots, iq.INGEST_SNAPSHOTS_SQL, False),
    "ingest_stream": (stq.ingest_stream, iq.INGEST_SNAPSHOTS_SQL, False),
    "ingest_stream_rejects": (stq.ingest_stream_rejects, iq.SNAPSHOT_REJECTS_SQL, False),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_ingest_query_matches_sql(spark, data_root, name, table_set):
    query, sql, ordered = CASES[name]
    tables = data_root / table_set
    assert_same_rows(query(spark, str(tables)), sql, tables, ordered=ordered)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_append_keeps_old_rows_and_adds_ingested_rows(spark, data_root, table_set):
    tables = data_root / table_set
    result = sq.append_observations(spark, str(tables)).persist()
    columns = "icao24, callsign, origin_country, longitude, latitude, velocity, on_ground, \"timestamp\""
    sql = f"SELECT {columns} FROM flight_observations UNION ALL SELECT {columns} FROM ({iq.INGEST_SNAPSHOTS_SQL}) i"
    assert_same_rows(result.drop("id"), sql, tables)
    old_ids = {r.id for r in spark.read.parquet(str(tables / "flight_observations.parquet")).select("id").collect()}
    ids = [r.id for r in result.select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert old_ids <= set(ids)
    result.unpersist()


def test_items_match_source_text_on_larger_bodies(spark, data_root):
    # sf0.1 has small coordinates written in plain decimals, such as 0.0005.
    tables = data_root / "sf0.1"
    assert_same_rows(iq.snapshot_vectors(spark, str(tables)), iq.SNAPSHOT_VECTORS_SQL, tables)
