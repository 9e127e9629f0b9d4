"""Ingestion of saved pages on hand-made pages (all values are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventloom.plans import ingest
from eventloom.schemas import EVENT_COLUMNS, PAGES_SCHEMA
from eventloom.sources import unwrap_pages

DAY = dt.date(2021, 5, 1)
FETCHED = dt.datetime(2021, 5, 2, 2, tzinfo=dt.timezone.utc)


def rec(rid, **fields):
    return {"id": rid, "createdTime": "2021-05-01T00:00:00.000Z", "fields": fields}


def web_fields(i, created, **extra):
    f = {"ID": f"w{i}", "CREATED_AT": created, "IP_ADDRESS": "192.0.2.1", "DEVICE_ID": "d1", "USER_ID": "u1",
         "UUID": f"uuid-w{i}", "USER_EMAIL": "u1@example.com", "METADATA": '{ "b" : 1, "a": "\\u00e9" }'}
    f.update(extra)
    return f


def pages_df(spark):
    p1 = {"records": [
        rec("r1", **web_fields(1, "2021-05-01T10:00:00.000Z")),
        rec("r2", **web_fields(2, "2021-05-02T01:30:00+02:00", Notes="extra")),
        rec("r3", **web_fields(3, "2021-05-01T00:00:00Z", METADATA="{bad")),
    ], "offset": "cur-2"}
    p2 = {"records": [
        rec("r4", **web_fields(4, "05/01/2021")),
        rec("r5", **{k: v for k, v in web_fields(5, "2021-05-02T00:00:00Z").items() if k != "UUID"}),
        rec("r6", **{("Created_At" if k == "CREATED_AT" else k): v
                     for k, v in web_fields(6, "2021-05-01T23:59:59.999999Z", METADATA=None).items()}),
    ]}
    app = {"records": [rec("a1", ID="a1", CREATED_AT="2021-05-01T09:00:00Z", IP_ADDRESS="x", DEVICE_ID="d", UUID="u",
                           PLATFORM="ios")]}
    rows = [
        (1, "Web events", DAY, 1, None, FETCHED, 200, json.dumps(p1)),
        (2, "Web events", DAY, 2, "cur-2", FETCHED, 200, json.dumps(p2)),
        (3, "Web events", DAY, 2, "cur-2", FETCHED, 200, json.dumps(p2)),
        (4, "App events", DAY, 1, None, FETCHED, 200, json.dumps(app)),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_stage_and_quarantine(spark):
    records = unwrap_pages(pages_df(spark))
    assert records.count() == 7
    staged = {r.id: r for r in ingest.stage(records).collect()}
    # r2 is 2021-05-01 23:30 UTC (inside), r4 has an unreadable time, r5 lies on the next day.
    assert set(staged) == {"w1", "w2", "w3", "w6", "a1"}
    assert staged["w2"].created_at == dt.datetime(2021, 5, 1, 23, 30)
    assert staged["w1"].source == "web_events" and staged["w1"].day == DAY
    assert json.loads(staged["w1"].metadata) == {"b": 1, "a": "é"}
    assert staged["w3"].metadata == "{bad"
    assert staged["w6"].metadata is None
    assert staged["a1"].platform == "ios" and staged["a1"].device_type is None
    reasons = {(r.record_id, r.reason) for r in ingest.quarantine(records).collect()}
    assert reasons == {
        ("r3", "bad_json"), ("r4", "bad_time"), ("r5", "outside_day"),
        ("r5", "missing_required"), ("a1", "missing_required"),
    }


def test_conform_keeps_twelve_columns(spark):
    out = ingest.conform(unwrap_pages(pages_df(spark))).select(*EVENT_COLUMNS)
    assert out.columns == EVENT_COLUMNS
    row = out.where(F.col("id") == "w2").first()
    assert row.created_at == "2021-05-02T01:30:00+02:00"


def test_cursors_counts_and_missing_fields(spark):
    pages = pages_df(spark)
    rep = {r.source_table: r for r in ingest.cursor_report(pages).collect()}
    assert rep["Web events"].n_pages == 2 and rep["Web events"].n_records == 6
    assert rep["Web events"].n_refetched == 1 and rep["Web events"].complete
    assert rep["App events"].complete
    counts = {r.source_table: (r.n_records, r.empty) for r in ingest.record_counts(pages).collect()}
    assert counts == {"Web events": (6, False), "App events": (1, False)}
    expected = spark.createDataFrame(
        [("Web events", "uuid", True), ("Web events", "user_email", False), ("App events", "event_type", True)],
        "source_table string, column_name string, not_null boolean",
    )
    miss = {(r.source_table, r.column_name): (r.n_missing, r.absent, r.failed)
            for r in ingest.missing_fields(unwrap_pages(pages), expected).collect()}
    assert miss == {("Web events", "uuid"): (1, False, False), ("App events", "event_type"): (1, True, True)}


def test_broken_chain_is_incomplete(spark):
    pages = pages_df(spark).where(F.col("page_no") == 1).where(F.col("source_table") == "Web events")
    rep = ingest.cursor_report(pages).first()
    assert rep.n_pages == 1 and not rep.complete


def test_lower_keys_merges_names_that_coincide(spark):
    from eventloom.sources.pages import lower_keys

    df = spark.createDataFrame([('{"ID": "1", "Id": "2", "X": null}',), ('{"A": "a"}',)], "t string")
    df = df.select(F.from_json("t", "map<string,string>").alias("f"))
    rows = df.select(lower_keys(F.col("f")).alias("m")).select(F.col("m")["id"].alias("id"), F.size("m").alias("n")).collect()
    assert [(r.id, r.n) for r in rows] == [("2", 2), (None, 1)]


def test_daily_staging_stops_when_a_required_field_is_absent(spark, scratch):
    import pytest

    from eventloom.plans import daily
    from eventloom.plans.storage import Warehouse

    pages = pages_df(spark).where(F.col("source_table") == "App events")
    expected = spark.createDataFrame(
        [("App events", "event_type", True), ("App events", "device_type", False)],
        "source_table string, column_name string, not_null boolean",
    )
    wh = Warehouse(spark, scratch)
    with pytest.raises(daily.BatchCheckFailed, match="event_type"):
        daily.stage_from_pages(wh, pages, DAY, allow_empty=True, source_columns=expected)
    ok = expected.where("column_name = 'device_type'")
    staged = daily.stage_from_pages(wh, pages, DAY, allow_empty=True, source_columns=ok)
    # a1 lacks event_type, which App events require: it is quarantined, not staged.
    assert staged.count() == 0
    quarantined = spark.read.parquet(wh.path("quarantine")).collect()
    assert [(r.record_id, r.reason, r.source) for r in quarantined] == [("a1", "missing_required", "app_events")]
    with pytest.raises(daily.BatchCheckFailed, match="no records"):
        daily.stage_from_pages(wh, pages, DAY, source_columns=ok)
