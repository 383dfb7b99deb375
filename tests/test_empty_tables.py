"""Every named query runs over empty tables: no rows, or a row of zeros."""

from __future__ import annotations

import pytest

from skytally.plans.catalog import named_queries
from skytally.sources.tables import TABLE_SCHEMAS

ONE_ROW = {"row_counts"}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty_tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", sorted(named_queries()))
def test_query_over_empty_tables(spark, empty_root, name):
    rows = named_queries()[name](spark, empty_root).collect()
    if name in ONE_ROW:
        assert len(rows) == 1 and all(v == 0 for v in rows[0])
    elif name == "live_view_refresh":
        assert all(r.new_values == 0 and r.new_positions == 0 for r in rows)
    else:
        assert rows == []
