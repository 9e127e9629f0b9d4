"""What reruns leave behind, and inputs that must stop a run. All events here are made up for the tests."""

import datetime as dt
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from eventloom.functions import is_valid_json, json_object_map, normalize_json
from eventloom.plans import metrics, web
from eventloom.plans.daily import BatchCheckFailed, backfill, load_pages, stage_from_pages
from eventloom.plans.storage import Warehouse
from eventloom.schemas import ATTRIBUTION_SCHEMA, EVENT_SCHEMA, METRICS_SCHEMA, PAGES_SCHEMA
from eventloom.sources import distinct_pages
from eventloom.sources.paged_source import PagedRecordsReader, PageNotFetched

DAY = dt.date(2021, 5, 2)
UTC = dt.timezone.utc


def event(name, when):
    row = {f.name: None for f in EVENT_SCHEMA.fields} | {"id": name, "created_at": when, "ip_address": "192.0.2.1", "device_id": "d", "uuid": "u"}
    return tuple(row[f.name] for f in EVENT_SCHEMA.fields)


def warehouse(spark, path, events=()):
    wh = Warehouse(spark, path)
    wh.import_tables(spark.createDataFrame(list(events), EVENT_SCHEMA), spark.createDataFrame([], ATTRIBUTION_SCHEMA), spark.createDataFrame([], METRICS_SCHEMA))
    return wh


def test_rerun_replaces_late_rows_and_metrics(spark, scratch):
    noon, late = dt.datetime(2021, 5, 2, 12, tzinfo=UTC), dt.datetime(2021, 4, 30, 12, tzinfo=UTC)
    wh = warehouse(spark, scratch, [event("old", noon)])

    def load(rows):
        touched = wh.replace_event_day(spark.createDataFrame(rows, EVENT_SCHEMA), DAY)
        wh.replace_metrics(metrics.daily_counts(wh.events().where(F.col("day").isin(touched))), touched)
        return {r.id for r in wh.events().collect()}, {r.date for r in wh.metrics().collect()}

    assert load([event("a", noon), event("b", late)]) == ({"a", "b"}, {DAY, late.date()})
    assert load([event("a", noon)]) == ({"a"}, {DAY})
    assert load([]) == (set(), set())


def test_failed_page_fails_the_read():
    class Broken:
        def fetch(self, table, day, offset):
            return (503, None) if offset else (200, json.dumps({"records": [], "offset": "p2"}))

    with pytest.raises(PageNotFetched):
        list(PagedRecordsReader._walk(Broken(), 0, "Web events", "2021-05-02"))


def test_incomplete_chain_stops_staging(spark, scratch):
    body = json.dumps({"records": [{"id": "r", "createdTime": "", "fields": {}}], "offset": "p2"})
    pages = spark.createDataFrame([(1, "Web events", DAY, 1, None, dt.datetime(2021, 5, 3, tzinfo=UTC), 200, body)], PAGES_SCHEMA)
    with pytest.raises(BatchCheckFailed, match="pages missing"):
        stage_from_pages(Warehouse(spark, scratch), pages, DAY)


def test_day_fetched_twice_is_staged_whole(spark, scratch):
    """The second fetch has offsets of its own, so the day's pages form two chains; all records are made up."""
    def page(k, source, no, offset, following):
        when = dt.datetime(2021, 5, 3, tzinfo=UTC)
        record = {"id": f"r{k}", "createdTime": "", "fields": fields(f"e{k}", "2021-05-02T10:00:00Z")}
        return k, source, DAY, no, offset, when, 200, json.dumps({"records": [record]} | ({"offset": following} if following else {}))

    rows = [page(1, "App events", 1, None, "a"), page(2, "App events", 2, "a", None), page(3, "App events", 1, None, "b"), page(4, "App events", 2, "b", "c"), page(5, "App events", 3, "c", None), page(6, "Web events", 1, None, None)]
    staged = stage_from_pages(Warehouse(spark, scratch), spark.createDataFrame(rows, PAGES_SCHEMA), DAY)
    assert sorted(r.id for r in staged.collect()) == ["e1", "e2", "e4", "e5", "e6"]  # the first page counts once
    for gone in ({1, 3}, {2}, {5}):
        with pytest.raises(BatchCheckFailed, match="pages missing"):
            stage_from_pages(Warehouse(spark, scratch), spark.createDataFrame([r for r in rows if r[0] not in gone], PAGES_SCHEMA), DAY)


@pytest.mark.parametrize("text", ["{'a':1}", '{"a":1}x', '{"a":NaN}', '{"page_search":"?utm_source=x"} tail', '{"a":1}],[2', '{"a":1},{"b":2}', "", "[1]"])
def test_invalid_metadata_has_no_members(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(json_object_map("t")).first()[0] is None


def test_valid_metadata_is_kept_whole(spark):
    rows = spark.createDataFrame([(1, '{"a":{"x":1,"x":2},"b":1}'), (2, '{"a":"]","b":[1]}')], "id int, metadata string")
    found = {(r.id, r.key): r.is_nested for r in web.metadata_members(rows, keep=("id",)).collect()}
    assert found == {(1, "a"): True, (1, "b"): False, (2, "a"): False, (2, "b"): True}


def test_long_numbers_keep_their_digits(spark):
    text = '{"n": ' + "1234567890" * 4 + "1234}"
    row = spark.createDataFrame([(text, '{"a":1}],[2')], "t string, u string").select(normalize_json("t"), is_valid_json("t"), is_valid_json("u")).first()
    assert tuple(row) == (text, True, False)


@pytest.mark.parametrize(
    "text, normal",
    [
        ('{"a":1,"a":2,"n":' + "1" * 40 + "}", None),  # a repeated name
        ("{'h':'" + "1" * 40 + "'}", None),
        ("1234567890123456789012e0", "1234567890123456789012e0"),
        ('{"a": 1e400}', '{"a": 1e400}'),
        ('{"a": [1, 2.50]}', '{"a":[1,2.5]}'),
    ],
)
def test_normal_form_keeps_values_and_marks_invalid_text(spark, text, normal):
    row = spark.createDataFrame([(text,)], "t string").select(normalize_json("t"), is_valid_json("t")).first()
    assert tuple(row) == (normal, normal is not None)


def test_members_keep_long_numbers(spark):
    number = "1234567890" * 4 + "1234"
    rows = spark.createDataFrame([(1, f'{{"n": {number}, "b": true, "f": 1.5}}')], "id int, metadata string")
    assert {r.key: r.value for r in web.metadata_members(rows, keep=("id",)).collect()} == {"n": number, "b": "true", "f": "1.5"}


def pages_of(spark, bodies):
    """Saved pages, one for each (source, day, fields of its records); all fields are made up."""
    rows = []
    for k, (source, day, fields) in enumerate(bodies):
        body = json.dumps({"records": [{"id": f"r{k}-{i}", "createdTime": "", "fields": f} for i, f in enumerate(fields)]})
        rows.append((k, source, day, 1, None, dt.datetime(2021, 5, 3, tzinfo=UTC), 200, body))
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def fields(name, when, **more):
    return {"ID": name, "CREATED_AT": when, "IP_ADDRESS": "192.0.2.1", "DEVICE_ID": "d", "UUID": "u", "EVENT_TYPE": "tap"} | more


def test_days_load_whole_or_not_at_all(spark, scratch):
    next_day = DAY + dt.timedelta(days=1)
    noon, later = dt.datetime(2021, 5, 2, 12, tzinfo=UTC), dt.datetime(2021, 5, 3, 12, tzinfo=UTC)
    app, web_ = "App events", "Web events"
    wh = warehouse(spark, scratch, [event("old", noon), event("kept", later)])
    pages = pages_of(spark, [
        (app, DAY, [fields("a", "2021-05-02T00:00:00Z"), fields("bad", "2021-05-02T01:00:00Z", METADATA="{'x':1}")]),
        (web_, DAY, [fields("w", "2021-05-02T23:59:59Z")]),
        (app, next_day, [fields("b", "2021-05-03T05:00:00Z")]),
        (web_, next_day, [fields("outside", "2021-05-02T05:00:00Z")]),
    ])
    columns = spark.createDataFrame([(s, c, True) for s in (app, web_) for c in ("id", "platform")], "source_table string, column_name string, not_null boolean")
    ids = lambda: sorted(r.id for r in wh.events().collect())
    with pytest.raises(BatchCheckFailed, match="invalid JSON in 1 records"):
        load_pages(wh, pages, columns, lenient=False)
    assert ids() == ["kept", "old"]
    for _ in range(2):
        outcome = {r.day: (r.loaded, r.reason) for r in load_pages(wh, pages, columns).collect()}
        assert outcome == {DAY: (True, None), next_day: (False, "no loadable rows from web_events")}
        assert ids() == ["a", "kept", "w"]
    assert {(r.record_id, r.reason) for r in spark.read.parquet(wh.path("quarantine")).collect()} == {("r0-1", "bad_json"), ("r3-0", "outside_day")}


def test_crash_while_loading_leaves_the_old_day(spark, scratch):
    noon, late = dt.datetime(2021, 5, 2, 12, tzinfo=UTC), dt.datetime(2021, 4, 30, 12, tzinfo=UTC)
    wh = warehouse(spark, scratch, [event("old", noon), event("other", late)])
    batch = spark.createDataFrame([event("new", noon), event("late", late)], EVENT_SCHEMA)

    def crash(step):
        raise RuntimeError(step)

    with pytest.raises(RuntimeError, match="written"):
        wh.replace_event_day(batch, DAY, stop=crash)
    assert {r.id for r in wh.events().collect()} == {"old", "other"}
    wh.replace_event_day(batch, DAY)
    assert {r.id for r in wh.events().collect()} == {"new", "late", "other"}


def test_load_rewrites_only_the_links_of_its_days(spark, scratch):
    at = lambda day, hour: dt.datetime(2021, 5, day, hour, tzinfo=UTC)
    named = lambda name, when, user: tuple(user if f.name == "user_id" else v for f, v in zip(EVENT_SCHEMA.fields, event(name, when)))
    wh = warehouse(spark, scratch, [named("a", at(1, 5), "u"), named("b", at(2, 5), "u"), named("c", at(3, 5), "u"), named("x", at(3, 6), "v")])
    wh.link_days()
    links = lambda: {r.id: (r.previous_id, r.next_id) for r in wh.sequence().collect()}
    files = lambda day: sorted(p.name for p in pathlib.Path(scratch, "event_sequence", f"day=2021-05-0{day}").glob("*.parquet"))
    assert links() == {"a": (None, "b"), "b": ("a", "c"), "c": ("b", None), "x": (None, None)}
    before = files(1), files(3)
    batch = spark.createDataFrame([named("d", at(2, 7), "u"), named("e", at(2, 8), "u"), named("y", at(2, 8), "v")], EVENT_SCHEMA)
    wh.link_days(wh.replace_event_day(batch, DAY))
    assert links() == {"a": (None, "d"), "d": ("a", "e"), "e": ("d", "c"), "c": ("e", None), "y": (None, "x"), "x": ("y", None)}
    assert (files(1), files(3)) == before


def test_pages_fetched_twice_count_once(spark):
    page = pages_of(spark, [("App events", DAY, [fields("a", "2021-05-02T00:00:00Z")])] * 3 + [("Web events", DAY, [])])
    for most in (0, 10):
        assert sorted(r.page_id for r in distinct_pages(page, most).collect()) == [0, 3]


def test_backfill_stops_before_a_batch_that_fails_a_check(spark, scratch):
    noon = dt.datetime(2021, 5, 2, 12, tzinfo=UTC)
    wh = warehouse(spark, scratch, [event("old", noon)])
    rows = spark.createDataFrame([event("new", noon)], EVENT_SCHEMA).withColumn("day", F.lit(DAY))
    staged = rows.withColumn("source", F.lit("app_events")).unionByName(rows.withColumn("source", F.lit("web_events")))
    expected = spark.createDataFrame([("app_events", "platform", True), ("web_events", "id", True)], "source string, column_name string, not_null boolean")
    with pytest.raises(BatchCheckFailed, match="platform"):
        backfill(wh, staged, [DAY], expected=expected)
    assert [r.id for r in wh.events().collect()] == ["old"] and not wh.done_days()
    backfill(wh, staged, [DAY], expected=expected, stop_on_failure=False)
    assert [r.id for r in wh.events().collect()] == ["new", "new"] and wh.done_days() == {DAY}
    assert [r.column_name for r in spark.read.parquet(wh.path("validation")).where("failed and check = 'absent_column'").collect()] == ["platform"]
