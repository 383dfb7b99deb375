"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["flight_observations", "snapshot_bodies", "relay_bodies", "change_events", "trend_csv", "events", "customer", "nation"]


def duck_rows(sql: str, tables_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = tables_dir / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("o", v)


def _sort_key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else ("r", repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: Path, ordered: bool = False) -> None:
    """Same column names and the same rows (as a bag, or in order when ``ordered``)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} rows"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
