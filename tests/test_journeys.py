"""Sessions, retention and conversion on a few made-up events with known results."""

import datetime as dt

from pyspark.sql import functions as F

from eventloom.plans import journeys
from eventloom.plans.storage import Warehouse
from eventloom.schemas import ATTRIBUTION_SCHEMA, EVENT_SCHEMA, METRICS_SCHEMA
from tests.conftest import data_dir

START = dt.datetime(2021, 5, 3, 23, 0, tzinfo=dt.timezone.utc)  # a Monday


def events(spark, rows):
    """Rows of (id, user, minutes after START, app)."""
    full = [{"id": i, "user_id": u, "created_at": START + dt.timedelta(minutes=m), "platform": "ios" if app else None, "ip_address": "192.0.2.1", "device_id": "d", "uuid": "u"} for i, u, m, app in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in EVENT_SCHEMA.fields) for r in full], EVENT_SCHEMA)


def minutes(column):
    return ((F.unix_micros(column) - F.lit(int(START.timestamp() * 1e6))) / 60_000_000).cast("int")


def test_sessions_cross_hours_and_split_at_the_gap(spark):
    ev = events(spark, [("a", "x", 0, True), ("b", "x", 29, False), ("c", "x", 58, False), ("d", "x", 70, False), ("e", "x", 100, True), ("e", "x", 100, True), ("f", None, 0, True), ("g", "", 5, False)])
    rows = journeys.sessions(ev).select("user_id", minutes("started_at"), minutes("ended_at"), "n_events", "n_app", "n_web").collect()
    assert {tuple(r) for r in rows} == {("x", 0, 70, 4, 1, 3), ("x", 100, 100, 2, 2, 0), ("", 5, 5, 1, 0, 1)}


def test_retention_by_cohort(spark):
    week = 7 * 24 * 60
    ev = events(spark, [("a", "x", 0, True), ("b", "x", 2 * week, False), ("c", "y", 10, True), ("d", "y", 11, True), ("e", "z", week, True)])
    rows = {(r.weeks_later, r.cohort_size, r.n_active, r.retention) for r in journeys.retention(ev).collect()}
    assert rows == {(0, 2, 2, 1.0), (2, 2, 1, 0.5), (0, 1, 1, 1.0)}


def test_conversion_needs_a_later_app_event(spark):
    firsts = spark.createDataFrame([("x", START, "s", None), ("y", START, "s", None), ("z", START, "", "m")], "user_id string, visited_at timestamp, utm_source string, utm_medium string")
    ev = events(spark, [("a", "x", 0, True), ("b", "y", 1, True), ("c", "z", 5, False)])
    rows = {tuple(r) for r in journeys.conversion(firsts, ev).collect()}
    assert rows == {("s", None, 2, 1, 0.5), ("", "m", 1, 0, 0.0)}


def test_repair_keeps_one_whole_row_per_id(spark, scratch):
    wh = Warehouse(spark, scratch)
    ev = events(spark, [("a", "x", 0, True), ("a", "y", 90, False), ("b", None, 0, True)])
    wh.import_tables(ev, spark.createDataFrame([("x", START), ("x", START + dt.timedelta(days=1))], "user_id string, visited_at timestamp").select("*", *[F.lit(None).cast("string").alias(f.name) for f in ATTRIBUTION_SCHEMA.fields[2:]]), spark.createDataFrame([], METRICS_SCHEMA))
    wh.repair_events()
    rows = {(r.id, r.user_id, r.platform) for r in wh.events().collect()}
    assert len(rows) == 2 and rows <= {("a", "x", "ios"), ("a", "y", None), ("b", None, "ios")}
    wh.repair_attribution()
    assert [r.visited_at.day for r in wh.attribution().collect()] == [START.day]


def test_paths_skip_repeats_and_stay_within_sessions(spark):
    made = [("a", "x", 0, "A"), ("b", "x", 1, "A"), ("c", "x", 29, "B"), ("d", "x", 58, "A"), ("d", "x", 58, "A"), ("e", "x", 61, "B"), ("f", "x", 91, "C"), ("g", "x", 92, "D")]
    made += [("h", "y", 0, "A"), ("i", "y", 5, "B"), ("j", "y", 5, "A"), ("k", "z", 0, "A"), ("l", "z", 1, "B"), ("m", "z", 31, "C")]
    rows = spark.createDataFrame([(u, START + dt.timedelta(minutes=m), i, s) for i, u, m, s in made], "user_id string, created_at timestamp, id string, step string")
    assert {tuple(r) for r in journeys.paths(rows).collect()} == {("A", "B", "A", 2, 2), ("B", "A", "B", 1, 1)}


def test_paths_equal_a_plain_walk_through_each_chain(spark):
    rows = journeys.steps(spark.read.parquet(f"{data_dir('odd')}/event_store.parquet"))
    chains, walked = {}, {}
    for r in rows.collect():
        chains.setdefault(r.user_id, []).append((r.created_at, r.id, r.step))
    for user, chain in chains.items():
        last, taken = None, []
        for at, _, step in sorted(chain):
            if last is None or at - last >= dt.timedelta(minutes=30):
                taken = []
            if not taken or taken[-1] != step:
                taken.append(step)
                if len(taken) > 2:
                    walked.setdefault(tuple(taken[-3:]), []).append(user)
            last = at
    assert {tuple(r) for r in journeys.paths(rows).collect()} == {(*path, len(users), len(set(users))) for path, users in walked.items()}
    assert walked


def test_steps_name_app_events_and_pages(spark):
    full = [("a", "ios", "tap", None), ("b", "ios", None, None), ("c", None, "page_view", '{"page_path": "/p"}'), ("d", None, None, '{"page_path": 3}'), ("e", None, None, "{")]
    rows = [tuple({"id": i, "user_id": "x", "created_at": START, "platform": p, "event_type": e, "metadata": m}.get(f.name) for f in EVENT_SCHEMA.fields) for i, p, e, m in full]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    found = journeys.steps(spark.createDataFrame(rows, fields)).orderBy("id").collect()
    assert [r.step for r in found] == ["app:tap", "app:", "web:/p", "web:", "web:"]
