"""Shared campaign credit and stitched devices, against row-by-row statements and known results. Events here are made up."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventloom.plans import identity, quality, touchpoints
from eventloom.schemas import EVENT_SCHEMA
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc


def table(spark, rows):
    base = {f.name: None for f in EVENT_SCHEMA.fields}
    return spark.createDataFrame([tuple((base | r).values()) for r in rows], EVENT_SCHEMA)


def visit(user, minute, source, **more):
    return {"id": "v", "user_id": user, "created_at": dt.datetime(2021, 5, 2, 10, tzinfo=UTC) + dt.timedelta(minutes=minute), "metadata": f'{{"page_search": "?utm_source={source}"}}'} | more


def app(user, minute):
    return visit(user, minute, "", metadata=None, platform="ios")


def test_credit_ends_at_the_first_app_event_after_a_touch(spark):
    rows = [
        app("a", 0), visit("a", 1, "x"), visit("a", 2, "x"), visit("a", 129, "y"), app("a", 130), app("a", 131), visit("a", 140, "z"),
        visit("b", 5, "x"), app("b", 5), app("b", 4),  # none after the touch
        app("c", 1), visit("c", 3, "y"), app("c", 4),
        visit(None, 1, "x"), app(None, 2),
    ]
    credit = touchpoints.shared_credit(touchpoints.converting_touches(table(spark, rows)), ["utm_source"])
    assert_same_rows(credit.collect(), [("x", 2, 1, 2 / 3), ("y", 2, 2, 1 / 3 + 1)])


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_multi_touch_equals_row_by_row_statement(spark, dataset):
    users = defaultdict(lambda: ([], []))
    for r in spark.read.parquet(f"{data_dir(dataset)}/event_store.parquet").collect():
        if r.user_id is not None:
            tags = None if brute.is_app(r) else brute.campaign_tags(r.metadata)
            if tags is None:
                users[r.user_id][1].append(r.created_at)
            elif tags:
                users[r.user_id][0].append((r.created_at, tuple(tags.get(t) for t in ("utm_source", "utm_medium", "utm_campaign"))))
    n, who, credit, converted = Counter(), defaultdict(set), Counter(), 0
    for user, (visits, apps) in users.items():
        after = [t for t in apps if visits and t > min(v[0] for v in visits)]
        if after:
            counted = [tags for at, tags in visits if at < min(after)]
            converted += 1
            for tags in counted:
                n[tags] += 1
                who[tags].add(user)
                credit[tags] += 1 / len(counted)
    got = touchpoints.multi_touch_attribution(spark, data_dir(dataset)).collect()
    assert_same_rows(got, [(*tags, n[tags], len(who[tags]), credit[tags]) for tags in n])
    assert sum(r.credit for r in got) == pytest.approx(converted)


def test_removal_effect_of_known_paths(spark):
    rows = [visit("a", 1, "x"), visit("a", 2, "y"), app("a", 3), visit("a", 4, "z"), visit("b", 1, "x"), visit("c", 1, "y"), visit("c", 1, "w", id="w"), app("c", 9), app("d", 1)]
    got = touchpoints.removal_effects(touchpoints.source_moves(touchpoints.touches_until_conversion(table(spark, rows), ["utm_source"]))).collect()
    # Start leads to x (2/3) or y (1/3), x to y or away, y to w or a conversion, and w to a conversion.
    assert_same_rows(got, [("x", 2, 1 / 2, 2 / 4), ("y", 2, 1.0, 2 / 2), ("w", 1, 1 / 2, 2 / 4)])
    nobody = touchpoints.source_moves(touchpoints.touches_until_conversion(table(spark, rows[4:5]), ["utm_source"]))
    assert touchpoints.removal_effects(nobody).collect() == []


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_removal_effect_equals_the_chain_without_each_source(spark, dataset):
    users = defaultdict(lambda: ([], []))
    for r in spark.read.parquet(f"{data_dir(dataset)}/event_store.parquet").collect():
        if r.user_id is not None:
            tags = None if brute.is_app(r) else brute.campaign_tags(r.metadata)
            if tags is None:
                users[r.user_id][1].append(r.created_at)
            elif tags:
                source = tags.get("utm_source")
                users[r.user_id][0].append((r.created_at, r.id, source is not None, source or "", (source,)))
    moves, n, converted, paths = defaultdict(Counter), Counter(), 0, 0
    for visits, apps in users.values():
        if visits:
            end = min((t for t in apps if t > min(visits)[0]), default=None)
            path = [v[-1] for v in sorted(visits) if end is None or v[0] < end]
            n.update(path)
            paths += 1
            converted += end is not None
            for a, b in zip(["start", *path], [*path, "lost" if end is None else "converted"]):
                moves[a][b] += 1

    def chance(removed=None):
        p = dict.fromkeys(moves, 0.0) | {"converted": 1.0, "lost": 0.0}
        for _ in range(3000):
            for a, to in moves.items():
                p[a] = sum(k * (0.0 if b == removed else p[b]) for b, k in to.items()) / to.total()
        return p["start"]

    assert chance() == pytest.approx(converted / paths)
    effect = {s: 1 - chance(s) / chance() for s in n}
    want = [(s[0], n[s], e, converted * e / sum(effect.values())) for s, e in effect.items()]
    assert_same_rows(touchpoints.source_removal_effect(spark, data_dir(dataset)).collect(), want)


def test_shared_and_busy_devices(spark):
    at = lambda k: dt.datetime(2021, 5, 2, tzinfo=UTC) + dt.timedelta(minutes=7 * k)
    event = lambda k, device, user: {"id": str(k), "created_at": at(k), "device_id": device, "user_id": user}
    busy = [event(k, "busy", None) for k in range(2000)] + [event(5000, "busy", "a")]
    rows = busy + [event(1, "shared", "a"), event(2, "shared", None), event(9000, "shared", "b"), event(3, "unknown", None), event(4, "Busy", None), event(5, "empty", ""), event(6, "empty", None)]
    got = Counter((r.device_id, r.user_id, r.stitched) for r in identity.stitch(table(spark, rows)).collect())
    assert got == {("busy", "a", True): 2000, ("busy", "a", False): 1, ("shared", "a", False): 1, ("shared", None, False): 1, ("shared", "b", False): 1, ("unknown", None, False): 1, ("Busy", None, False): 1, ("empty", "", False): 1, ("empty", "", True): 1}


def test_stitching_keeps_every_stored_row(spark):
    events = spark.read.parquet(f"{data_dir('odd')}/event_store.parquet").collect()
    users = defaultdict(set)
    for r in events:
        if r.user_id is not None:
            users[r.device_id].add(r.user_id)
    only = lambda d: next(iter(users[d])) if len(users[d]) == 1 else None
    want = [(r.id, r.created_at, r.device_id, r.user_id, False) if r.user_id is not None else (r.id, r.created_at, r.device_id, only(r.device_id), only(r.device_id) is not None) for r in events]
    assert_same_rows(identity.stitch_anonymous_events(spark, data_dir("odd")).collect(), want)


def test_declared_constraints_and_key_conflicts(spark):
    folder = data_dir("odd")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    events, staged = read("event_store"), read("app_staged") + read("web_staged")
    report = {(r.table_name, r.rule, r.column_name): (r.n_rows, r.n_violations) for r in quality.check_declared_constraints(spark, folder).collect()}
    assert len(report) == 17
    linked = [r.id for r in events if r.user_id is not None]
    assert report["event_sequence", "primary_key", "id"] == (len(linked), len(linked) - len(set(linked)))
    assert report["event", "not_null", "event_type"] == (len(events), sum(r.event_type is None for r in events))
    dates = [r.date for r in read("metrics_store")]
    assert report["event_metrics", "primary_key", "date"] == (len(dates), len(dates) - len(set(dates)))
    batch = Counter((r.day, r.id) for r in staged)
    stored = Counter((r.id, r.created_at.date()) for r in events)
    per_id = Counter(r.id for r in events)
    want = [(day, i, n, per_id[i] - stored[i, day]) for (day, i), n in batch.items() if n + per_id[i] - stored[i, day] > 1]
    assert_same_rows(quality.preload_key_conflicts(spark, folder).collect(), want)
