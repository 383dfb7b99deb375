"""The cleaned relations as SQL views."""

from __future__ import annotations

from skytally.operators import sql_views
from skytally.schemas import OBSERVATION_SCHEMA


def test_rows_kept_by_each_view(spark):
    nan, inf = float("nan"), float("inf")
    seen = [("A", 1.0, 5), ("A", 0.0, None), ("A", nan, 7), ("a", inf, None), (None, -1.0, 5), (None, None, 5), ("B ", None, 9), ("A", 1.0, 5)]
    rows = [(str(i), None, "CS", country, 0.0, 0.0, v, False, t) for i, (country, v, t) in enumerate(seen)]
    kept = sql_views.rows_kept_by_view(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    assert {tuple(r) for r in kept.collect()} == {("A", 3, 3), (None, 1, 2), ("B ", 0, 1)}
    assert spark.table("flights_clean").columns == OBSERVATION_SCHEMA.names
    assert spark.table("flights_time_clean").columns == OBSERVATION_SCHEMA.names
