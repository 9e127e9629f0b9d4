"""The command line runs a job and a backfill in the current Spark session."""

import datetime as dt

from eventloom import cli
from eventloom.plans import metrics
from eventloom.plans.storage import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_job_writes_the_result(spark, scratch):
    out = f"{scratch}/metrics"
    cli.main(["job", "daily_event_metrics", "--tables", data_dir("odd"), "--out", out])
    assert_same_rows(spark.read.parquet(out).collect(), metrics.daily_event_metrics(spark, data_dir("odd")).collect())


def test_backfill_records_completed_days(spark, scratch):
    cli.main(["backfill", "--tables", data_dir("odd"), "--warehouse", scratch, "--start", "2025-04-18", "--end", "2025-04-19"])
    assert Warehouse(spark, scratch).done_days() == {dt.date(2025, 4, 18), dt.date(2025, 4, 19)}
