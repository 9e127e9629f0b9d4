"""Physical plans: no Python in transformations, pruned scans, pushed filters and few exchanges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventloom.plans import attribution, events, metrics, quality, sequence, web
from eventloom.plans.storage import Warehouse
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_filter_reaches_the_scan(spark):
    text = plan(metrics.daily_metrics_one_day(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_sequence_reads_three_columns(spark):
    text = plan(sequence.rebuild_event_sequence(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,created_at:timestamp,user_id:string>" in text


def test_web_parsing_adds_no_exchange_on_a_split_input(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('sf0.01')}/web_staged.parquet")
    src.repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(str(tmp_path / "web_staged.parquet"))
    text = plan(web.parse_web_events(spark, str(tmp_path)))
    assert "Exchange" not in text


def test_warehouse_day_read_prunes_partitions(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    wh.import_tables(
        spark.read.parquet(f"{folder}/event_store.parquet"),
        spark.read.parquet(f"{folder}/attribution_store.parquet"),
        spark.read.parquet(f"{folder}/metrics_store.parquet"),
    )
    text = plan(wh.events().where(F.col("day") == F.lit(dt.date(2025, 4, 1))))
    assert "PartitionFilters: [isnotnull(day" in text


def test_repeated_rows_are_found_without_shuffling_json(spark):
    text = plan(quality.report_repeated_rows(spark, data_dir("sf0.001")))
    keys = [line for line in text.splitlines() if "Exchange hashpartitioning" in line or "HashAggregate(keys" in line]
    assert keys and not any("metadata" in line or "event_properties" in line for line in keys)
