"""Table writes: append keeps duplicates, replace keeps one copy, CSV round trips.

Rows and response bodies below are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators import snapshots
from skytally.plans import jobs
from skytally.schemas import OBSERVATION_SCHEMA, SNAPSHOT_BODY_SCHEMA, SUMMARY_SCHEMA, TREND_SCHEMA
from skytally.sources.csv_reports import read_report_csv, write_report_csv

NAN = float("nan")


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="module")
def obs(spark):
    rows = [
        ("1", "a", "CS", "Aland", 1.0, 2.0, 100.0, False, 1700000000),
        ("2", "b", "CS", "Aland", 1.0, 2.0, 300.0, False, 1700003600),
        ("3", "c", "CS", None, 1.0, 2.0, 5.0, False, None),
        ("4", "d", "CS", "Borduria", None, None, NAN, True, 1700003600),
    ]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _landed(spark):
    body = '{"time":1700000000,"states":[["a","b","C",0,0,1,2,0,false,3],["d","e","F",0,0,1,2,0,true,4]]}'
    return spark.createDataFrame([(1, body, 200, 5), (2, "oops", 200, 5)], SNAPSHOT_BODY_SCHEMA)


def test_batch_ingest_appends_and_quarantines(spark, out):
    result = jobs.ingest_snapshots(_landed(spark), f"{out}/obs", f"{out}/rejects")
    assert (result.appended, result.rejected) == (2, 1)
    again = jobs.ingest_snapshots(_landed(spark), f"{out}/obs", f"{out}/rejects")
    assert again.appended == 2
    table = jobs.read_observation_table(spark, f"{out}/obs")
    assert table.count() == 4
    assert table.select("id").distinct().count() == 4
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.reason, r.body_head) for r in rejects] == [("bad_json", "oops")] * 2
    assert any(name.startswith("obs_date=2023-11-14") for name in os.listdir(f"{out}/obs"))


def test_empty_batch_writes_nothing(spark, out):
    empty = spark.createDataFrame([(1, '{"time":1,"states":[]}', 200, 5)], SNAPSHOT_BODY_SCHEMA)
    result = jobs.ingest_snapshots(empty, f"{out}/obs", f"{out}/rejects")
    assert (result.appended, result.rejected) == (0, 0)
    assert jobs.read_observation_table(spark, f"{out}/obs").count() == 0


def test_append_keeps_old_rows_and_adds_new_ids(spark, out, obs):
    target = f"{out}/obs"
    jobs.copy_observations(obs, target)
    jobs.ingest_snapshots(_landed(spark), target, f"{out}/rejects")
    table = jobs.read_observation_table(spark, target)
    assert table.count() == 6
    assert {r.id for r in table.collect()} >= {"1", "2", "3", "4"}
    assert table.select("id").distinct().count() == 6


def test_replace_twice_leaves_one_copy(spark, out, obs):
    jobs.replace_summary(obs, f"{out}/summary")
    summary = jobs.replace_summary(obs, f"{out}/summary")
    assert sorted((r.origin_country or "", r.total_flights) for r in summary.collect()) == [
        ("", 1),
        ("Aland", 2),
    ]
    jobs.replace_trend(obs, f"{out}/trend")
    trend = jobs.replace_trend(obs, f"{out}/trend")
    assert sorted(tuple(r) for r in trend.collect()) == [("2023-11-14 22:00:00", 1), ("2023-11-14 23:00:00", 2)]


def test_replace_with_empty_input_keeps_schema(spark, out):
    empty = spark.createDataFrame([], OBSERVATION_SCHEMA)
    summary = jobs.replace_summary(empty, f"{out}/summary")
    assert summary.count() == 0 and summary.schema == SUMMARY_SCHEMA


def test_csv_round_trip_keeps_awkward_names(spark, out):
    # Made-up country names that stress CSV quoting.
    rows = [
        ('"Free" State', 3, 1.0 / 3.0),
        ("  Padded, Land ", 2, NAN),
        (None, 1, 2.5),
        ("", 1, -0.0),
        ("Côte d'Amarine", 1, 1e-300),
    ]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    from skytally.operators.reports import null_non_finite

    path = f"{out}/stats.csv"
    write_report_csv(null_non_finite(df), path, order_by=[F.col("total_flights").desc()])
    back = read_report_csv(spark, path, SUMMARY_SCHEMA).collect()
    assert [r.origin_country for r in back] == [r[0] for r in rows]
    assert back[0].avg_speed == 1.0 / 3.0
    assert back[1].avg_speed is None
    assert back[4].avg_speed == 1e-300
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "origin_country,total_flights,avg_speed"


def test_csv_header_must_match(spark, out):
    df = spark.createDataFrame([("2026-03-02 00:00:00", 1)], "hour_slot STRING, other BIGINT")
    path = f"{out}/trend.csv"
    write_report_csv(df, path)
    with pytest.raises(Exception):
        read_report_csv(spark, path, TREND_SCHEMA).collect()


def test_flight_analysis_requires_timestamp(spark, out, obs):
    with pytest.raises(ValueError, match="timestamp"):
        jobs.flight_analysis(obs.drop("timestamp"), out)


def test_flight_analysis_writes_tables_and_files(spark, out, obs):
    result = jobs.flight_analysis(obs, out)
    rows = jobs.analysis_rows(spark, result).collect()
    assert sorted((r.report, r.origin_country or "", r.hour_slot or "", r.total) for r in rows) == [
        ("summary", "", "", 1),
        ("summary", "Aland", "", 2),
        ("trend", "", "2023-11-14 22:00:00", 1),
        ("trend", "", "2023-11-14 23:00:00", 2),
    ]
    trend = read_report_csv(spark, result.trend_csv, TREND_SCHEMA).collect()
    assert [r.hour_slot for r in trend] == ["2023-11-14 22:00:00", "2023-11-14 23:00:00"]


def test_rewrite_by_date_keeps_every_row(spark, out, obs):
    back = jobs.rewrite_by_date(obs, f"{out}/by_date")
    assert back.count() == 4
    dates = {r.id: r.obs_date for r in back.collect()}
    assert dates["3"] is None and str(dates["1"]) == "2023-11-14"
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(f"{out}/by_date"))
    pruned = back.where("obs_date = DATE'2023-11-14'")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and pruned.count() == 3


def test_require_columns_names_missing(spark):
    from skytally.schemas import require_columns

    df = spark.createDataFrame([("x",)], "hour_slot STRING")
    with pytest.raises(ValueError, match="flights_per_hour"):
        require_columns(df, ["hour_slot", "flights_per_hour"])


def test_snapshot_cap_default():
    assert snapshots.DEFAULT_CAP == 80000


def test_report_job_fails_on_a_table_without_timestamp(spark, tmp_path, obs):
    from skytally.plans import storage_queries

    obs.drop("timestamp").write.parquet(str(tmp_path / "flight_observations.parquet"))
    with pytest.raises(ValueError, match="timestamp"):
        storage_queries.flight_analysis(spark, str(tmp_path))


def test_trend_report_without_count_column_fails(spark, tmp_path):
    from skytally.plans import forecast_queries

    spark.createDataFrame([("2026-03-02 00:00:00", 5)], "hour_slot STRING, flights BIGINT").write.parquet(
        str(tmp_path / "trend_csv.parquet")
    )
    for query in (forecast_queries.forecast_linear_csv, forecast_queries.trend_csv_scan, forecast_queries.forecast_forest_csv):
        with pytest.raises(ValueError, match="flights_per_hour"):
            query(spark, str(tmp_path))


def test_empty_trend_report_gives_no_forecast(spark, tmp_path):
    from skytally.plans import forecast_queries

    spark.createDataFrame([], TREND_SCHEMA).write.parquet(str(tmp_path / "trend_csv.parquet"))
    assert forecast_queries.forecast_linear_csv(spark, str(tmp_path)).count() == 0
    assert forecast_queries.actual_and_forecast_csv(spark, str(tmp_path)).count() == 0
    assert forecast_queries.forecast_forest_csv(spark, str(tmp_path)).count() == 0


def test_appending_the_same_batch_twice_doubles_it(spark, out, obs):
    target = f"{out}/obs"
    jobs.append_observations(obs, target)
    jobs.append_observations(obs, target)
    table = jobs.read_observation_table(spark, target)
    assert table.count() == 8
    assert sorted(r.id for r in table.collect()) == ["1", "1", "2", "2", "3", "3", "4", "4"]


def test_spread_follows_input_size(spark, tmp_path):
    from skytally.sources.tables import spread_rows

    path = str(tmp_path / "one_file")
    spark.range(1000).selectExpr("id", "repeat('x', 1000) AS body").coalesce(1).write.parquet(path)
    narrow = spark.read.parquet(path)
    assert narrow.rdd.getNumPartitions() == 1
    assert spread_rows(narrow, min_partitions=8, bytes_per_task=1).rdd.getNumPartitions() == 8
    assert spread_rows(narrow, min_partitions=8, bytes_per_task=10**12).rdd.getNumPartitions() == 1
    in_memory = spark.createDataFrame([(1,)], "a INT").coalesce(1)
    assert spread_rows(in_memory, min_partitions=8).rdd.getNumPartitions() == 1


def test_csv_values_with_line_breaks_survive_in_report_order(spark, tmp_path):
    # Made-up names that need quoting.
    rows = [(1, "Two\nlines"), (2, ' "Quoted", padded '), (3, None), (4, "")]
    schema = StructType.fromDDL("n INT, name STRING")
    path = str(tmp_path / "report")
    write_report_csv(spark.createDataFrame(rows, schema).repartition(4), path, order_by=[F.desc("n")])
    assert [tuple(r) for r in read_report_csv(spark, path, schema).collect()] == rows[::-1]
