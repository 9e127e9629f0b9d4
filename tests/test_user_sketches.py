"""Estimated users of date ranges against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventloom.functions import is_app, utc_date
from eventloom.plans import user_sketches
from tests.conftest import data_dir


def users_by_date(spark, events):
    rows = events.where("user_id is not null").select(utc_date("created_at").alias("date"), "user_id", is_app().alias("app")).distinct().collect()
    found = {}
    for r in rows:
        found.setdefault(r.date, (set(), set()))[0 if r.app else 1].add(r.user_id)
    return found


def check(row, app, web):
    everyone = len(app | web)
    assert row.est_app_users == pytest.approx(len(app), rel=0.05)
    assert row.est_web_users == pytest.approx(len(web), rel=0.05)
    assert row.est_all_users == pytest.approx(everyone, rel=0.05)
    assert abs(row.est_both_users - len(app & web)) <= 0.05 * everyone


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_rolling_users_are_close_to_exact_counts(spark, dataset):
    by_date = users_by_date(spark, spark.read.parquet(f"{data_dir(dataset)}/event_store.parquet"))
    rows = user_sketches.approx_rolling_active_users(spark, data_dir(dataset)).collect()
    assert sorted((r.date, r.window_days) for r in rows) == sorted((d, n) for d in by_date for n in (7, 28))
    for r in rows:
        days = [by_date[d] for d in by_date if 0 <= (r.date - d).days < r.window_days]
        check(r, set().union(*[a for a, _ in days]), set().union(*[w for _, w in days]))


def test_large_counts_and_reloaded_dates(spark, scratch):
    """More users than a sketch can hold, an empty user_id, a date without app events and a date that is loaded again."""
    at = lambda day: F.lit(dt.datetime(2021, 5, day, 12, tzinfo=dt.timezone.utc))
    rows = lambda first, last, day, app: spark.range(first, last).select(
        F.when(F.col("id") == 0, "").otherwise(F.col("id").cast("string")).alias("user_id"), at(day).alias("created_at"),
        F.lit("ios" if app else None).cast("string").alias("platform"), F.lit(None).cast("string").alias("device_type"), F.lit(None).cast("string").alias("event_properties"),
    )
    user_sketches.store_daily_sketches(rows(0, 60_000, 3, True).union(rows(0, 3, 4, False)), scratch)
    user_sketches.store_daily_sketches(rows(40_000, 100_000, 4, False), scratch)
    stored = spark.read.parquet(scratch)
    found = user_sketches.users_between(stored, dt.date(2021, 5, 3), dt.date(2021, 5, 4)).first()
    check(found, set(range(60_000)), set(range(40_000, 100_000)))
    one = user_sketches.users_between(user_sketches.daily_sketches(rows(0, 3, 3, True)), dt.date(2021, 5, 3), dt.date(2021, 5, 3)).first()
    assert tuple(one) == (3.0, 0.0, 0.0, 3.0)
