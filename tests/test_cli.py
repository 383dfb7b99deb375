"""The command line runs jobs and named queries."""

from __future__ import annotations

from skytally.__main__ import main
from skytally.plans.catalog import named_queries


def test_catalog_lists_queries():
    names = named_queries()
    assert {"top_countries", "snapshot_flatten", "forecast_linear", "live_country_counts", "apply_change_feed"} <= set(names)
    assert "observations" not in names


def test_query_command_saves_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["query", "top_countries", "--tables", str(data_root / "sf0.001"), "--save", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_ingest_and_report_commands(spark, data_root, tmp_path, capsys):
    tables = str(data_root / "sf0.001")
    assert main(["ingest", "--landing", tables, "--table", str(tmp_path / "obs"), "--rejects", str(tmp_path / "rej")]) == 0
    assert "appended" in capsys.readouterr().out
    assert main(["report", "--tables", tables, "--out", str(tmp_path / "reports")]) == 0
    assert spark.read.parquet(str(tmp_path / "reports" / "summary.parquet")).count() == 10


def test_forecast_from_a_trend_csv_report(spark, tmp_path, capsys):
    from skytally.plans import forecast_queries
    from skytally.schemas import TREND_SCHEMA
    from skytally.sources.csv_reports import write_report_csv

    trend = spark.createDataFrame([("2026-03-02 00:00:00", 2), ("2026-03-02 01:00:00", 2), ("2026-03-02 05:00:00", 4)], TREND_SCHEMA)
    path = str(tmp_path / "trend.csv")
    write_report_csv(trend, path)
    row = forecast_queries.forecast.forecast_linear(forecast_queries.indexed_trend_report_csv(spark, path)).collect()[0]
    assert (row.next_index, row.display) == (3, 5.0)
    assert main(["forecast", "--trend-csv", path, "--model", "forest"]) == 0
    assert "next_index" in capsys.readouterr().out


def test_streaming_and_change_commands(spark, data_root, tmp_path, capsys):
    tables = str(data_root / "sf0.001")
    assert main([
        "ingest-stream", "--landing", tables, "--table", str(tmp_path / "obs"), "--rejects", str(tmp_path / "rej"),
        "--checkpoint", str(tmp_path / "ckpt_ingest"), "--once",
    ]) == 0
    assert spark.read.parquet(str(tmp_path / "obs")).count() > 0
    assert main(["live", "--tables", tables, "--out", str(tmp_path / "live"), "--checkpoint", str(tmp_path / "ckpt_live"), "--once"]) == 0
    assert spark.read.parquet(str(tmp_path / "live" / "positions")).count() > 0
    assert main(["apply-changes", "--tables", tables, "--target", str(tmp_path / "docs")]) == 0
    assert "version 1" in capsys.readouterr().out
