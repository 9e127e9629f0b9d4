"""Streamed sessions: equal to one batch over all rows, whatever the batches and restarts; closed sessions leave the state."""

import datetime as dt

from pyspark.sql import functions as F

from eventloom.functions import day_start
from eventloom.plans.journeys import join_sessions, session_parts
from eventloom.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from eventloom.streaming import sessions as streamed
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = dt.date(2021, 5, 3)


def staged(spark, rows):
    """Rows of (source, day number, minutes after that day's start, user)."""
    start = lambda day: dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time(), dt.timezone.utc)
    full = [
        tuple({"id": f"e{i}", "user_id": user, "created_at": start(day) + dt.timedelta(minutes=m)}.get(f.name) for f in EVENT_SCHEMA.fields)
        + (DAY + dt.timedelta(days=day), source)
        for i, (source, day, m, user) in enumerate(rows)
    ]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    return spark.createDataFrame(full, f"{fields}, day date, source string")


def result(spark, work):
    return [(r.user_id, r.n_events, r.n_app, r.n_web) for r in streamed.current_sessions(spark, work).orderBy("started_at", "user_id").collect()]


def test_sessions_close_once_both_sources_are_past_them(spark, scratch):
    write = streamed.session_writer(scratch)
    write(staged(spark, [("app", 0, 600, "x"), ("web", 0, 1425, "x"), ("web", 0, 1425, None), ("web", 0, 3000, "y")]), 0)
    write(staged(spark, [("app", 0, 620, "x"), ("app", 0, 640, "x"), ("web", 1, 10, "x"), ("web", 1, -5, "x")]), 1)
    assert spark.read.parquet(f"{scratch}/closed/batch_id=1").isEmpty()
    second = staged(spark, [("app", 1, 39, "x"), ("app", 1, 69, "x"), ("app", 1, 1560, "y")])
    write(second, 2)
    write(second, 2)  # as after a crash
    assert result(spark, scratch) == [("x", 3, 3, 0), ("x", 3, 1, 2), ("x", 1, 1, 0), ("y", 2, 1, 1)]
    # Only the session of the first day's morning is out of reach: the other one goes on after midnight.
    assert [r.n_events for r in spark.read.parquet(f"{scratch}/closed/batch_id=2").collect()] == [3]
    late = streamed.late_rows(spark, scratch, second.schema).collect()
    assert [(r.id, r.source, r.day) for r in late] == [("e3", "web", DAY + dt.timedelta(days=1))]


def test_unfinished_batch_does_not_count(spark, scratch):
    streamed.session_writer(scratch)(staged(spark, [("app", 0, 0, "x"), ("web", 0, 5, "x")]), 0)
    spark.read.parquet(f"{scratch}/open/batch_id=0").write.parquet(f"{scratch}/open/batch_id=1")  # stopped before "seen"
    assert result(spark, scratch) == [("x", 2, 1, 1)]


def test_stream_equals_one_batch_over_all_rows(spark, scratch):
    """The first days in one run, the others after a restart."""
    folder, root, work = data_dir("odd"), f"{scratch}/tables", f"{scratch}/work"
    tables = {s: spark.read.parquet(f"{folder}/{s}_staged.parquet") for s in streamed.SOURCES}
    days = sorted({r.day for t in tables.values() for r in t.select("day").distinct().collect()})
    for part in (days[:5], days[5:]):
        for source, table in tables.items():
            table.where(F.col("day").isin(part)).coalesce(1).write.mode("append").parquet(f"{root}/{source}_staged.parquet")
        got = streamed.stream_user_sessions(spark, root, work=work, files_per_batch=1)
    rows = tables["app"].withColumn("source", F.lit("app")).unionByName(tables["web"].withColumn("source", F.lit("web")))
    on_time = rows.where(F.col("created_at") >= day_start("day"))
    want = join_sessions(session_parts(on_time, F.col("source") == "app"))
    assert_same_rows(got.collect(), want.collect())
    assert got.agg(F.sum("n_events")).first()[0] == on_time.where("user_id is not null").count()
    late = streamed.late_rows(spark, work, rows.schema)
    assert_same_rows(late.select(EVENT_COLUMNS).collect(), rows.where(F.col("created_at") < day_start("day")).select(EVENT_COLUMNS).collect())
