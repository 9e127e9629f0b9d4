"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from pyspark.sql import functions as F

from eventloom.plans import attribution, ingest, metrics, web
from eventloom.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split_table(spark, src_folder, name, dst_root, parts, first):
    """Write the table as several files; the first ``first`` go in now, the rest by the returned callable."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet").withColumn("_k", F.rand(11))
    chunks = df.randomSplit([1.0] * parts, seed=5)
    path = f"{dst_root}/{name}.parquet"
    for c in chunks[:first]:
        c.drop("_k").coalesce(1).write.mode("append").parquet(path)

    def rest():
        for c in chunks[first:]:
            c.drop("_k").coalesce(1).write.mode("append").parquet(path)

    return rest


def run_in_two_parts(spark, scratch, name, job, extra=()):
    folder = data_dir("odd")
    root = f"{scratch}/tables"
    for t in extra:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    rest = split_table(spark, folder, name, root, parts=4, first=2)
    work = f"{scratch}/work"
    job(spark, root, work=work, files_per_batch=1)
    rest()
    return job(spark, root, work=work, files_per_batch=1), folder


def test_stream_ingest_equals_batch(spark, scratch):
    got, folder = run_in_two_parts(spark, scratch, "api_pages", jobs.stream_ingest_events)
    want = ingest.ingest_source_pages(spark, folder)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_stream_tags_equal_batch(spark, scratch):
    got, folder = run_in_two_parts(spark, scratch, "web_staged", jobs.stream_utm_extraction)
    want = web.utm_tags_long(spark, folder)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_stream_metrics_equal_batch(spark, scratch):
    got, folder = run_in_two_parts(spark, scratch, "event_store", jobs.stream_daily_metrics)
    want = metrics.daily_event_metrics(spark, folder)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_stream_first_touch_equals_batch(spark, scratch):
    got, folder = run_in_two_parts(spark, scratch, "web_staged", jobs.stream_first_touch_attribution, extra=["attribution_store"])
    webs = spark.read.parquet(f"{folder}/web_staged.parquet")
    history = spark.read.parquet(f"{folder}/attribution_store.parquet").select("user_id")
    want = attribution.first_touch(attribution.tagged_visits(webs)).join(history, "user_id", "left_anti")
    assert_same_rows(got.collect(), want.collect())
