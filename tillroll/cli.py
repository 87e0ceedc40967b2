"""Command line for the batch jobs and stream jobs, for ``spark-submit``.

    spark-submit --py-files tillroll.zip tillroll/cli.py backfill --tables hdfs:///pos/tables --out hdfs:///pos/sales
    python -m tillroll.cli report --tables /data/pos --out /data/reports --as-of 2025-03-30
    python -m tillroll.cli category-stream --tables /data/pos --store /data/store/category \\
        --quarantine /data/quarantine --checkpoint /data/checkpoints/category

Batch jobs write a new version of their output table and print a one-line
summary.  Stream jobs run until stopped (``--once`` drains what is there and exits).
Every command reads the session's ``spark.checkpoint.dir`` for its working tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from tillroll.plans import jobs
from tillroll.plans import tables as T
from tillroll.sources.feed import read_sales_stream
from tillroll.streaming import jobs as stream_jobs
from tillroll.streaming import runner


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("tillroll")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _feed_stream(spark: SparkSession, args) -> object:
    if args.kafka:
        options = {"kafka.bootstrap.servers": args.kafka}
        if args.max_offsets:
            options["maxOffsetsPerTrigger"] = str(args.max_offsets)
        return read_sales_stream(spark, fmt="kafka", options=options)
    return read_sales_stream(spark, args.feed or f"{args.tables.rstrip('/')}/{T.FEED_TABLE}.parquet")


def _run_stream(query, once: bool) -> None:
    if once:
        runner.finish(query)
    else:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    backfill = commands.add_parser("backfill", help="parse the landed feed into typed sales and a quarantine")
    catalog = commands.add_parser("catalog", help="load the menu file into a typed catalog table")
    report = commands.add_parser("report", help="one day's category shares, top products and hours")
    serving = commands.add_parser("serving-backfill", help="recompute totals and merge them into the store")
    for sub in (backfill, catalog, report, serving):
        sub.add_argument("--tables", required=True, help="folder with tr_events, menu_info, total_store ...")
        sub.add_argument("--out", required=True, help="output table folder")
    report.add_argument("--as-of", help="business day yyyy-MM-dd (default: the latest day with a sale)")
    serving.add_argument("--as-of", help="publication time (default: the feed's last broker time)")

    cat_stream = commands.add_parser("category-stream", help="stream category increments into the store")
    prod_stream = commands.add_parser("product-stream", help="stream idle-expiring product totals into the store")
    for sub in (cat_stream, prod_stream):
        sub.add_argument("--tables", required=True, help="folder with menu_info and total_store")
        sub.add_argument("--feed", help="folder or file of landed feed records (default: tables/tr_events)")
        sub.add_argument("--kafka", help="broker list; read the sales topic instead of files")
        sub.add_argument("--max-offsets", type=int, help="records per micro-batch from the broker")
        sub.add_argument("--store", required=True)
        sub.add_argument("--quarantine", required=True)
        sub.add_argument("--checkpoint", required=True)
        sub.add_argument("--state-partitions", type=int)
        sub.add_argument("--state", required=True, help="folder of the job's state table")
        sub.add_argument("--once", action="store_true", help="drain the available input, then stop")

    args = parser.parse_args(argv)
    spark = _session()
    summary: dict = {"command": args.command}

    if args.command == "backfill":
        result = jobs.run_sales_backfill(spark, T.feed(spark, args.tables), args.out)
        summary.update(input_rows=result.input_rows, accepted=result.accepted, rejected=result.rejected)
    elif args.command == "catalog":
        table, skipped = jobs.run_catalog_load(spark, T.menu_lines(spark, args.tables), args.out)
        summary.update(listings=table.count(), skipped=skipped)
    elif args.command == "report":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
        summary.update(rows=jobs.daily_sales_report_job(spark, args.tables, as_of, args.out).count())
    elif args.command == "serving-backfill":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
        summary.update(keys=jobs.serving_backfill_job(spark, args.tables, as_of, args.out).count())
    else:
        trigger = {"availableNow": True} if args.once else None
        feed = _feed_stream(spark, args)
        if args.command == "category-stream":
            query = stream_jobs.category_revenue_stream_job(
                feed, T.catalog(spark, args.tables), T.store(spark, args.tables), args.store, args.state,
                args.quarantine, args.checkpoint, trigger=trigger, state_partitions=args.state_partitions)
        else:
            query = stream_jobs.product_revenue_stream_job(
                feed, T.store(spark, args.tables), args.store, args.state, args.quarantine,
                args.checkpoint, trigger=trigger, state_partitions=args.state_partitions)
        _run_stream(query, args.once)
        summary.update(query=str(query.id))
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
