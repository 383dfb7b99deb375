"""Command line: ``python -m skytally <command> ...`` (or via ``spark-submit``).

Commands:

* ``ingest``        batch ingest of landed responses into the observation table
* ``ingest-stream`` continuous ingest with a checkpoint (``--once`` to drain and stop)
* ``report``        the report job: summary and trend tables plus CSV files
* ``live``          refresh the live views from the change feed (``--once`` to drain and stop)
* ``apply-changes`` merge new change-feed messages into the document copy
* ``forecast``      next-hour forecast from the observation table or a trend CSV report
* ``query``         run any named query over a table folder and show or save its rows
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("skytally")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skytally", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="batch ingest of landed responses")
    p.add_argument("--landing", required=True, help="folder holding snapshot_bodies.parquet")
    p.add_argument("--table", required=True, help="observation table path")
    p.add_argument("--rejects", required=True, help="quarantine table path")
    p.add_argument("--cap", type=int, default=80000)
    p.add_argument("--format", choices=["table", "parquet", "json"], default="table",
                   help="table: <landing>/snapshot_bodies.parquet; parquet/json: landed files under --landing")

    p = sub.add_parser("ingest-stream", help="continuous ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--interval", default="600 seconds")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p.add_argument("--max-files", type=int, help="landed files per micro-batch, to drain a backlog in bounded steps")
    p.add_argument("--format", choices=["table", "parquet", "json"], default="table",
                   help="table: <landing>/snapshot_bodies.parquet; parquet/json: landed files arriving under --landing")

    p = sub.add_parser("report", help="the report job")
    p.add_argument("--tables", required=True, help="folder holding flight_observations.parquet")
    p.add_argument("--out", required=True)

    p = sub.add_parser("live", help="live views from the change feed")
    p.add_argument("--tables", required=True, help="folder holding change_events.parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--interval", default="5 seconds")
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("apply-changes", help="merge the change feed into the document copy")
    p.add_argument("--tables", required=True, help="folder holding change_events.parquet")
    p.add_argument("--target", required=True)

    p = sub.add_parser("forecast", help="next-hour forecast")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding flight_observations.parquet")
    source.add_argument("--trend-csv", help="a trend CSV report with header hour_slot,flights_per_hour")
    p.add_argument("--model", choices=["linear", "forest"], default="linear")

    p = sub.add_parser("query", help="run a named query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--save", help="write all rows as Parquet here instead of printing")

    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "ingest":
        from skytally.plans import jobs
        from skytally.plans.ingest_queries import landed
        from skytally.sources.landing import read_landed

        responses = landed(spark, args.landing) if args.format == "table" else read_landed(spark, args.landing, args.format)
        result = jobs.ingest_snapshots(responses, args.table, args.rejects, cap=args.cap)
        print(f"appended {result.appended} observations, quarantined {result.rejected} responses")
    elif args.command == "ingest-stream":
        from skytally.streaming.ingest import start_ingest_stream

        stream = start_ingest_stream(
            spark,
            args.landing,
            args.table,
            args.rejects,
            args.checkpoint,
            interval=None if args.once else args.interval,
            max_files_per_trigger=args.max_files,
            landing_format=None if args.format == "table" else args.format,
        )
        stream.await_termination()
    elif args.command == "report":
        from skytally.plans import jobs
        from skytally.plans.report_queries import checked_observations

        out = jobs.flight_analysis(checked_observations(spark, args.tables, ["timestamp"]), args.out)
        print(f"summary: {out.summary_table} ({out.summary_csv})\ntrend: {out.trend_table} ({out.trend_csv})")
    elif args.command == "live":
        from skytally.sources.tables import stream_table
        from skytally.streaming import live

        query = live.start_live_view_refresh(
            spark,
            stream_table(spark, args.tables, "change_events"),
            args.out,
            args.checkpoint,
            interval=None if args.once else args.interval,
        )
        query.awaitTermination()
    elif args.command == "apply-changes":
        from skytally.plans import change_jobs
        from skytally.sources.tables import stream_table

        feed = stream_table(spark, args.tables, "change_events")
        change_jobs.start_merging(feed, args.target, f"{args.target}/checkpoint").awaitTermination()
        state = change_jobs.applied_state(spark, args.target)
        print(f"version {state.version}, applied through change {state.last_change_seq}")
    elif args.command == "forecast":
        from skytally.operators import forecast
        from skytally.plans import forecast_queries

        if args.trend_csv:
            indexed = forecast_queries.indexed_trend_report_csv(spark, args.trend_csv)
        else:
            indexed = forecast_queries.indexed_trend(spark, args.tables)
        result = forecast.forecast_linear(indexed) if args.model == "linear" else forecast.forecast_forest(indexed)
        result.show(truncate=False)
    elif args.command == "query":
        from skytally.plans.catalog import named_queries

        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; known: {', '.join(sorted(queries))}")
        df = queries[args.name](spark, args.tables)
        if args.save:
            df.write.mode("overwrite").parquet(args.save)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
