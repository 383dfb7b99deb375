"""Ingest feeds the reports and the live views: the whole chain, batch and streaming."""

from __future__ import annotations

import uuid

import pytest

from skytally.operators import reports, snapshots
from skytally.plans import jobs
from skytally.plans.ingest_queries import landed
from skytally.schemas import SUMMARY_SCHEMA
from skytally.sources.csv_reports import read_report_csv
from skytally.sources.tables import stream_table
from skytally.sources.versions import read_newest
from skytally.streaming import live
from skytally.schemas import SNAPSHOT_BODY_SCHEMA
from skytally.streaming.ingest import start_ingest_stream


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_batch_ingest_then_report_job(spark, data_root, tmp_path):
    responses = landed(spark, str(data_root / "odd"))
    table = str(tmp_path / "flight_observations.parquet")
    jobs.ingest_snapshots(responses, table, str(tmp_path / "rejects"))
    out = jobs.flight_analysis(jobs.read_observation_table(spark, table), str(tmp_path / "reports"))
    expected = reports.top_countries(snapshots.flatten(snapshots.decode_snapshots(responses)))
    got = _rows(read_report_csv(spark, out.summary_csv, SUMMARY_SCHEMA), "origin_country", "total_flights", "avg_speed")
    want = _rows(expected, "origin_country", "total_flights", "avg_speed")
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in want], rel=1e-12)


def test_stream_ingest_feeds_live_views(spark, data_root, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    table = f"{root}/flight_observations.parquet"
    start_ingest_stream(
        spark, str(data_root / "odd"), table, f"{root}/rejects", f"{root}/ckpt/ingest", interval=None
    ).await_termination()
    counts_view = f"{root}/views/counts"
    live.publish_complete(
        live.country_count_state(stream_table(spark, root, "flight_observations")),
        counts_view,
        f"{root}/ckpt/counts",
        live.order_country_counts,
        interval=None,
    ).awaitTermination()
    batch = snapshots.flatten(snapshots.decode_snapshots(landed(spark, str(data_root / "odd"))))
    assert _rows(read_newest(spark, counts_view), "origin_country", "count") == _rows(
        reports.country_counts(batch), "origin_country", "count"
    )


def test_batch_and_stream_fill_one_table(spark, tmp_path):
    # Made-up responses, one observation each, so that lost or repeated rows show.
    def landed(n):
        body = '{"time":%d,"states":[["a","b","C",0,0,1,2,0,false,3]]}' % n
        return spark.createDataFrame([(n, body, 200, 9)], SNAPSHOT_BODY_SCHEMA)

    table, rejects, folder = (str(tmp_path / name) for name in ("obs", "rejects", "landing"))
    jobs.ingest_snapshots(landed(1), table, rejects)
    for n in (2, 3, None):
        if n:
            landed(n).write.mode("append").parquet(folder)
        start_ingest_stream(
            spark, folder, table, rejects, str(tmp_path / "checkpoint"), interval=None, landing_format="parquet"
        ).await_termination()
    jobs.ingest_snapshots(landed(4), table, rejects)
    assert sorted(r.timestamp for r in jobs.read_observation_table(spark, table).collect()) == [1, 2, 3, 4]
