"""Merging the change feed into a document copy, in one run or several.

The feed below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from skytally.operators import changes
from skytally.plans import change_jobs
from skytally.schemas import CHANGE_EVENT_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def _doc(doc_id, country, ts):
    return (doc_id, "abc", "CS", country, 1.0, 2.0, 3.0, False, ts)


FEED = [
    (1, None, _doc("a", "Aland", 1), T0),
    (2, None, _doc("b", "Borduria", 2), T0),
    (3, None, _doc("c", "Carpania", 3), T0),
    (3, None, _doc("c", "Carpania", 3), T0),
    (4, _doc("a", "Aland", 1), _doc("a", "Aland", 10), T0),
    (5, _doc("b", "Borduria", 2), None, T0),
    (6, None, _doc("d", "Dacia", 4), T0),
    (7, _doc("c", "Carpania", 3), None, T0),
    (8, None, _doc("c", "Carpania", 30), T0),
    (9, None, (None, "x", "CS", "Nowhere", 0.0, 0.0, 0.0, False, 5), T0),
    (10, _doc("d", "Dacia", 4), _doc("d", "Dacia", 40), T0),
]


def _current(df):
    return sorted((r.id, r.timestamp) for r in df.collect())


def test_an_update_to_a_document_without_id_is_ignored(spark):
    feed = [(1, None, _doc("a", "Aland", 1), T0), (2, _doc("a", "Aland", 1), _doc(None, "Aland", 2), T0)]
    assert _current(changes.apply_change_feed(spark.createDataFrame(feed, CHANGE_EVENT_SCHEMA))) == [("a", 1)]


def test_batch_replay(spark):
    feed = spark.createDataFrame(FEED, CHANGE_EVENT_SCHEMA)
    assert _current(changes.apply_change_feed(feed)) == [("a", 10), ("c", 30), ("d", 40)]


@pytest.mark.parametrize("cuts", [[], [4], [2, 5, 8], [3, 6, 9, 10]])
def test_incremental_runs_equal_batch(spark, tmp_path, cuts):
    feed = spark.createDataFrame(FEED, CHANGE_EVENT_SCHEMA)
    target = str(tmp_path / uuid.uuid4().hex)
    for cut in cuts + [10]:
        change_jobs.apply_changes(feed.where(F.col("change_seq") <= cut), target)
    state = change_jobs.apply_changes(feed, target)
    assert state.last_change_seq == 10
    assert _current(change_jobs.current_documents(spark, target)) == [("a", 10), ("c", 30), ("d", 40)]


@pytest.mark.parametrize("runs", [[[10, 8, 5], [7, 4, 6, 9], [3, 2, 1]], [[7], [3, 10], [8, 1, 2], [4, 5, 6, 9]]])
def test_messages_may_arrive_late_and_in_any_order(spark, tmp_path, runs):
    feed = spark.createDataFrame(FEED, CHANGE_EVENT_SCHEMA)
    target = str(tmp_path / "docs")
    for run in runs:
        state = change_jobs.apply_changes(feed.where(F.col("change_seq").isin(run)), target)
    assert state.last_change_seq == 10
    assert _current(change_jobs.current_documents(spark, target)) == [("a", 10), ("c", 30), ("d", 40)]


def test_rerun_without_new_messages_writes_nothing(spark, tmp_path):
    feed = spark.createDataFrame(FEED, CHANGE_EVENT_SCHEMA)
    target = str(tmp_path / "docs")
    first = change_jobs.apply_changes(feed, target)
    again = change_jobs.apply_changes(feed, target)
    assert (first.version, again.version) == (1, 1)


def test_change_new_values_keep_repeats_and_drop_deletes(spark):
    feed = spark.createDataFrame(FEED, CHANGE_EVENT_SCHEMA)
    rows = changes.change_new_values(feed).collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r.id == "c") == 3


def test_a_run_rewrites_only_the_parts_of_its_documents(spark, tmp_path):
    target = str(tmp_path / "docs")
    many = [(i, None, _doc(f"d{i}", "Aland", i), T0) for i in range(300)]
    first = change_jobs.apply_changes(spark.createDataFrame(many, CHANGE_EVENT_SCHEMA), target)
    assert set(first.parts.values()) == {1} and len(first.parts) == change_jobs.PARTS
    new = [(400, _doc("d7", "Aland", 7), None, T0), (401, None, _doc("d9", "Aland", 99), T0), (3, None, _doc("d3", "Old", 0), T0)]
    second = change_jobs.apply_changes(spark.createDataFrame(new, CHANGE_EVENT_SCHEMA), target)
    assert len(list((tmp_path / "docs/latest/version=2").glob("part=*"))) == list(second.parts.values()).count(2)
    expected = {f"d{i}": i for i in range(300) if i != 7} | {"d9": 99}
    assert {r.id: r.timestamp for r in change_jobs.current_documents(spark, target).collect()} == expected


def test_a_streamed_feed_is_read_once(spark, tmp_path):
    from skytally.sources.tables import stream_table

    root, target = str(tmp_path / "tables"), str(tmp_path / "docs")
    for part in (FEED[:6], FEED[6:], []):
        if part:
            spark.createDataFrame(part, CHANGE_EVENT_SCHEMA).write.mode("append").parquet(f"{root}/change_events.parquet")
        query = change_jobs.start_merging(stream_table(spark, root, "change_events"), target, f"{target}/checkpoint")
        query.awaitTermination()
        # The third run finds no new file.
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(part)
    assert _current(change_jobs.current_documents(spark, target)) == [("a", 10), ("c", 30), ("d", 40)]
