"""Every named query of the library, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import (
    change_queries,
    flight_queries,
    forecast_queries,
    ingest_queries,
    report_queries,
    storage_queries,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Query name -> function of (session, table folder)."""
    from skytally.streaming import queries as stream_queries

    modules = [report_queries, flight_queries, forecast_queries, ingest_queries, change_queries, storage_queries, stream_queries]
    skip = {"observations", "landed", "decoded", "flattened", "indexed_trend", "read_trend_report",
            "country_indexed_trend", "change_events", "snapshot_observations", "checked_observations",
            "indexed_trend_report_csv"}
    found: dict[str, Query] = {}
    for module in modules:
        for name, value in vars(module).items():
            if name.startswith("_") or name in skip or not callable(value):
                continue
            if getattr(value, "__module__", None) != module.__name__:
                continue
            found[name] = value
    return found
