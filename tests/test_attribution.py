"""First-touch attribution against a row-by-row statement of the rules."""

import datetime as dt

import pandas as pd
import pytest

from eventloom.plans import attribution
from eventloom.schemas import TAG_COLUMNS
from tests import brute
from tests.conftest import data_dir

DAY = dt.date(2025, 4, 20)


def _ts(v):
    v = pd.Timestamp(v)
    if v.tzinfo is not None:
        v = v.tz_convert("UTC").tz_localize(None)
    return v.to_pydatetime()


def acceptable_firsts(rows):
    """user -> set of acceptable output tuples (ties on created_at and id allow any tied row)."""
    best = {}
    for r in rows:
        tags = brute.campaign_tags(r["metadata"])
        if not tags or r["user_id"] is None:
            continue
        k = (_ts(r["created_at"]), r["id"])
        out = (r["user_id"], k[0], *[tags.get(c) for c in TAG_COLUMNS])
        cur = best.get(r["user_id"])
        if cur is None or k < cur[0]:
            best[r["user_id"]] = (k, {out})
        elif k == cur[0]:
            cur[1].add(out)
    return {u: v[1] for u, v in best.items()}


def check(actual_rows, expected):
    got = {}
    for r in actual_rows:
        assert r.user_id not in got, f"two rows for {r.user_id}"
        got[r.user_id] = (r.user_id, _ts(r.visited_at), *[r[c] for c in TAG_COLUMNS])
    assert set(got) == set(expected)
    for u, row in got.items():
        assert row in expected[u], (row, expected[u])


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_full_history_first_touch(spark, dataset):
    folder = data_dir(dataset)
    ev = pd.read_parquet(f"{folder}/event_store.parquet").astype(object).where(lambda d: d.notna(), None)
    web = [r for r in ev.to_dict("records") if not brute.is_app(r)]
    check(attribution.first_touch_attribution_full(spark, folder).collect(), acceptable_firsts(web))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_incremental_day(spark, dataset):
    folder = data_dir(dataset)
    web = pd.read_parquet(f"{folder}/web_staged.parquet").astype(object).where(lambda d: d.notna(), None)
    rows = [r for r in web.to_dict("records") if r["day"] == DAY]
    hist = pd.read_parquet(f"{folder}/attribution_store.parquet")
    start = pd.Timestamp(DAY).tz_localize("UTC")
    seen = set(hist.loc[hist["visited_at"] < start, "user_id"])
    expected = {u: v for u, v in acceptable_firsts(rows).items() if u not in seen}
    check(attribution.incremental_attribution(spark, folder).collect(), expected)


def test_day_run_replaces_day_and_appends(spark):
    folder = data_dir("odd")
    out = attribution.first_touch_attribution_day(spark, folder)
    new = attribution.incremental_attribution(spark, folder)
    hist = spark.read.parquet(f"{folder}/attribution_store.parquet")
    start = dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    kept = hist.where((hist.visited_at < start) | (hist.visited_at >= end))
    assert out.count() == kept.count() + new.count()
    assert out.exceptAll(kept.unionByName(new)).count() == 0
