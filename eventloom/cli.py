"""Command line: run a job over a tables folder, a daily run or a backfill.

Examples (with ``spark-submit`` or plain ``python`` on a machine with Spark)::

    python -m eventloom.cli job first_touch_attribution_full --tables /data/tables --out /data/out/firsts
    python -m eventloom.cli run-day --tables /data/tables --warehouse /data/wh --day 2025-04-28
    python -m eventloom.cli backfill --tables /data/tables --warehouse /data/wh --start 2025-04-18 --end 2025-04-27
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventloom.plans import analytics, attribution, daily, events, ingest, metrics, quality, sequence, web
from eventloom.plans.storage import Warehouse
from eventloom.sources import read_table

MODULES = [analytics, attribution, events, ingest, metrics, quality, sequence, web]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def session() -> SparkSession:
    spark = SparkSession.builder.appName("eventloom").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="eventloom")
    sub = p.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    r = sub.add_parser("run-day", help="stage saved pages of one day and update the warehouse")
    r.add_argument("--tables", required=True, help="folder with api_pages and source_columns")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--day", required=True, type=dt.date.fromisoformat)
    r.add_argument("--allow-empty", action="store_true")
    r.add_argument("--report-only", action="store_true", help="do not stop when a batch check fails")
    b = sub.add_parser("backfill", help="run staged days in ascending order, skipping completed days")
    b.add_argument("--tables", required=True, help="folder with app_staged, web_staged and source_columns")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--start", required=True, type=dt.date.fromisoformat)
    b.add_argument("--end", required=True, type=dt.date.fromisoformat)
    b.add_argument("--stop-on-failure", action="store_true", help="stop before loading a batch that fails a check")
    args = p.parse_args(argv)

    spark = session()
    if args.cmd == "job":
        find_job(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.cmd == "run-day":
        wh = Warehouse(spark, args.warehouse)
        pages = read_table(spark, args.tables, "api_pages")
        staged = daily.stage_from_pages(
            wh, pages, args.day, allow_empty=args.allow_empty,
            source_columns=read_table(spark, args.tables, "source_columns"),
        )
        expected = quality.expected_columns(read_table(spark, args.tables, "source_columns"))
        daily.check_batch(wh, staged, expected, args.day, stop_on_failure=not args.report_only)
        daily.run_staged_day(wh, staged, args.day)
    elif args.cmd == "backfill":
        staged = events.union_staged(
            read_table(spark, args.tables, "app_staged"), read_table(spark, args.tables, "web_staged"), with_source=True
        ).where(F.col("day").between(F.lit(args.start), F.lit(args.end)))
        expected = quality.expected_columns(read_table(spark, args.tables, "source_columns"))
        days = daily.staged_days(staged)
        daily.backfill(Warehouse(spark, args.warehouse), staged, days, expected=expected, stop_on_failure=args.stop_on_failure)


if __name__ == "__main__":
    main()
