"""A two-day hand-made event set with known results (all values are made up for the test).

It exercises a midnight event, an untagged first visit, chains across app
and web, tags that must not mix across visits, an anonymous visit, a visit
without a query string, a tie on created_at and an empty tag value.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventloom.plans import attribution, metrics, sequence
from eventloom.schemas import ATTRIBUTION_SCHEMA, EVENT_COLUMNS, STAGED_SCHEMA

ABSENT = object()

# id, source, created_at (2021), user_id, page_search
ROWS = [
    ("w0", "web", (5, 1, 0, 0, 0, 0), "u4", "?utm_source=midnight"),
    ("w1", "web", (5, 1, 8, 0, 0, 0), "u1", ""),
    ("a1", "app", (5, 1, 9, 0, 0, 0), "u1", None),
    ("w2", "web", (5, 1, 10, 0, 0, 0), "u1", "?utm_source=google&utm_medium=cpc"),
    ("w3", "web", (5, 1, 11, 0, 0, 0), "u1", "?utm_source=bing&utm_term=late"),
    ("w4", "web", (5, 1, 12, 0, 0, 0), None, "?utm_source=anon"),
    ("w5", "web", (5, 1, 13, 0, 0, 0), "u2", ABSENT),
    ("a2", "app", (5, 2, 7, 0, 0, 0), "u2", None),
    ("w6", "web", (5, 2, 8, 0, 0, 0), "u1", "?utm_source=again"),
    ("w7", "web", (5, 2, 9, 0, 0, 0), "u2", "?utm_campaign=spring%20sale"),
    ("w8", "web", (5, 2, 9, 0, 0, 0), "u2", "?utm_campaign=tie"),
    ("w9", "web", (5, 2, 23, 59, 59, 999000), "u3", "?utm_source="),
]


def ts(parts):
    m, d, h, mi, s, us = parts
    return dt.datetime(2021, m, d, h, mi, s, us)


def event_rows():
    out = []
    for rid, source, when, user, search in ROWS:
        meta = None
        if source == "web":
            obj = {"page_path": "/"}
            if search is not ABSENT:
                obj["page_search"] = search
            meta = json.dumps(obj)
        app = source == "app"
        out.append((rid, ts(when), "192.0.2.1", "d1", user, f"uuid-{rid}", "view" if app else None,
                    None, "ios" if app else None, None, None if app else f"{user}@example.com", meta))
    return out


@pytest.fixture
def events(spark):
    schema = StructType(STAGED_SCHEMA.fields[: len(EVENT_COLUMNS)])
    return spark.createDataFrame(event_rows(), schema)


def test_sequence(events):
    got = {r.id: (r.user_id, r.previous_id, r.next_id) for r in sequence.sequence(events).collect()}
    assert got == {
        "w1": ("u1", None, "a1"), "a1": ("u1", "w1", "w2"), "w2": ("u1", "a1", "w3"), "w3": ("u1", "w2", "w6"),
        "w6": ("u1", "w3", None), "w5": ("u2", None, "a2"), "a2": ("u2", "w5", "w7"), "w7": ("u2", "a2", "w8"),
        "w8": ("u2", "w7", None), "w9": ("u3", None, None), "w0": ("u4", None, None),
    }


def test_sequence_after_day_one_only(events):
    day1 = events.where(F.col("created_at") < dt.datetime(2021, 5, 2))
    got = {r.id: r.next_id for r in sequence.sequence(day1).collect()}
    assert got["w3"] is None and got["w5"] is None


def test_metrics(events):
    got = {r.date: (r.nb_app_events, r.nb_web_events) for r in metrics.daily_counts(events).collect()}
    assert got == {dt.date(2021, 5, 1): (1, 6), dt.date(2021, 5, 2): (1, 4)}
    compat = {r.date: (r.nb_app_events, r.nb_web_events) for r in metrics.daily_counts(events, compat=True).collect()}
    assert compat == {dt.date(2021, 5, 1): (5, 1), dt.date(2021, 5, 2): (4, 1)}


EXPECTED = {
    "u1": (dt.datetime(2021, 5, 1, 10), {"utm_source": "google", "utm_medium": "cpc"}),
    "u2": (dt.datetime(2021, 5, 2, 9), {"utm_campaign": "spring sale"}),
    "u3": (dt.datetime(2021, 5, 2, 23, 59, 59, 999000), {"utm_source": ""}),
    "u4": (dt.datetime(2021, 5, 1), {"utm_source": "midnight"}),
}


def as_dict(rows):
    out = {}
    for r in rows:
        tags = {k: v for k, v in r.asDict().items() if k.startswith("utm_") and v is not None}
        out[r.user_id] = (r.visited_at, tags)
    return out


def test_whole_range_attribution(events):
    web = events.where(F.col("platform").isNull())
    assert as_dict(attribution.first_touch(attribution.tagged_visits(web)).collect()) == EXPECTED


def test_day_by_day_attribution(spark, events):
    web = events.where(F.col("platform").isNull()).withColumn("day", F.to_date("created_at"))
    table = spark.createDataFrame([], ATTRIBUTION_SCHEMA)
    for day in [dt.date(2021, 5, 1), dt.date(2021, 5, 2)]:
        table = attribution.apply_day(table, web.where(F.col("day") == F.lit(day)), day).checkpoint()
    assert as_dict(table.collect()) == EXPECTED
    again = attribution.apply_day(table, web.where(F.col("day") == F.lit(dt.date(2021, 5, 2))), dt.date(2021, 5, 2))
    assert as_dict(again.collect()) == EXPECTED
