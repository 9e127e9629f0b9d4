"""Storage-backed daily runs: day replacement, reruns, backfill and restart."""

import datetime as dt

from pyspark.sql import functions as F

from eventloom.plans import attribution, daily, events
from eventloom.plans.storage import Warehouse
from eventloom.schemas import ATTRIBUTION_COLUMNS, EVENT_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = dt.date(2025, 4, 20)


def staged(spark, folder):
    return events.union_staged(
        spark.read.parquet(f"{folder}/app_staged.parquet"), spark.read.parquet(f"{folder}/web_staged.parquet"), with_source=True
    )


def test_stored_day_load_equals_replace_day_and_rerun_is_stable(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    store = spark.read.parquet(f"{folder}/event_store.parquet")
    wh.import_tables(store, spark.read.parquet(f"{folder}/attribution_store.parquet"), spark.read.parquet(f"{folder}/metrics_store.parquet"))
    batch = staged(spark, folder).where(F.col("day") == F.lit(DAY))
    wh.replace_event_day(batch.select(*EVENT_COLUMNS), DAY)
    expected = events.replace_day(store, batch, DAY).collect()
    assert_same_rows(wh.events().select(*EVENT_COLUMNS).collect(), expected)
    wh.replace_event_day(batch.select(*EVENT_COLUMNS), DAY)
    assert_same_rows(wh.events().select(*EVENT_COLUMNS).collect(), expected)


def test_empty_batch_clears_the_day(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    store = spark.read.parquet(f"{folder}/event_store.parquet")
    wh.import_tables(store, spark.read.parquet(f"{folder}/attribution_store.parquet"), spark.read.parquet(f"{folder}/metrics_store.parquet"))
    empty = store.limit(0)
    wh.replace_event_day(empty, dt.date(2025, 4, 1))
    left = wh.events().where(F.col("day") == F.lit(dt.date(2025, 4, 1))).count()
    assert left == 0
    assert wh.events().count() == store.count() - store.where(
        (F.col("created_at") >= F.lit(dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)))
        & (F.col("created_at") < F.lit(dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc)))
    ).count()


def chained_attribution(spark, folder, days):
    table = spark.read.parquet(f"{folder}/attribution_store.parquet").select(*ATTRIBUTION_COLUMNS)
    web = spark.read.parquet(f"{folder}/web_staged.parquet")
    for d in days:
        table = attribution.apply_day(table, web.where(F.col("day") == F.lit(d)), d).checkpoint()
    return table


def test_backfill_equals_day_by_day_and_restart(spark):
    folder = data_dir("odd")
    days = sorted(r.day for r in staged(spark, folder).select("day").distinct().collect())
    expected = chained_attribution(spark, folder, days).collect()
    assert_same_rows(daily.backfill_range(spark, folder).collect(), expected)
    for step, call in [("attribution", 3), ("events", 1)]:
        got = daily.resume_backfill(spark, folder, stop_at=step, stop_on_call=call)
        assert_same_rows(got.collect(), expected)


def test_incremental_sequence_equals_full_rebuild(spark, scratch):
    from eventloom.plans import sequence

    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    store = spark.read.parquet(f"{folder}/event_store.parquet")
    wh.import_tables(store, spark.read.parquet(f"{folder}/attribution_store.parquet"), spark.read.parquet(f"{folder}/metrics_store.parquet"))
    wh.link_days()
    day_batch = staged(spark, folder).where(F.col("day") == F.lit(DAY))
    wh.write_staged(day_batch)
    daily.run_staged_day(wh, wh.staged().where(F.col("day") == F.lit(DAY)), DAY)
    full = sequence.sequence(events.replace_day(store, day_batch, DAY))
    assert_same_rows(wh.sequence().collect(), full.collect())


def test_same_day_twice_leaves_tables_unchanged(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    wh.import_tables(
        spark.read.parquet(f"{folder}/event_store.parquet"),
        spark.read.parquet(f"{folder}/attribution_store.parquet"),
        spark.read.parquet(f"{folder}/metrics_store.parquet"),
    )
    batch = staged(spark, folder).where(F.col("day") == F.lit(DAY))

    def run():
        wh.replace_staged_day(batch, DAY)
        daily.run_staged_day(wh, wh.staged().where(F.col("day") == F.lit(DAY)), DAY)
        return [t.collect() for t in (wh.events().drop("load_day"), wh.sequence(), wh.metrics(), wh.attribution())]

    first = run()
    second = run()
    for a, b in zip(first, second):
        assert_same_rows(b, a)


def test_views_expose_the_four_tables(spark, scratch):
    folder = data_dir("odd")
    wh = Warehouse(spark, scratch)
    wh.import_tables(
        spark.read.parquet(f"{folder}/event_store.parquet"),
        spark.read.parquet(f"{folder}/attribution_store.parquet"),
        spark.read.parquet(f"{folder}/metrics_store.parquet"),
    )
    names = wh.register_views(prefix="wh_")
    assert names == ["wh_event", "wh_event_sequence", "wh_event_metrics", "wh_attribution"]
    assert spark.sql("select count(*) from wh_event").first()[0] == spark.read.parquet(f"{folder}/event_store.parquet").count()
    assert spark.table("wh_attribution").columns == ATTRIBUTION_COLUMNS
    assert spark.table("wh_event").columns == EVENT_COLUMNS
