"""Daily app and web event counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import in_day, is_app, utc_date
from eventloom.functions.events import MICROS_PER_DAY
from eventloom.plans.events import DEFAULT_DAY
from eventloom.sources import read_table


def daily_counts(events: DataFrame, *, compat: bool = False) -> DataFrame:
    """One row per UTC day with events: ``date``, ``nb_app_events``, ``nb_web_events``.

    Anonymous, repeated and late rows all count. ``compat`` reproduces the
    legacy counting rule: events at exactly midnight are lost and the two labels are
    swapped (``nb_app_events`` counts web rows).
    """
    ev = events.select("created_at", is_app().alias("_app"))
    if compat:
        ev = ev.where(F.unix_micros("created_at") % F.lit(MICROS_PER_DAY) != 0)
    app = F.count_if(F.col("_app"))
    web = F.count_if(~F.col("_app"))
    if compat:
        app, web = web, app
    return ev.groupBy(utc_date("created_at").alias("date")).agg(
        app.alias("nb_app_events"), web.alias("nb_web_events")
    )


def one_day_counts(events: DataFrame, day: dt.date) -> DataFrame:
    """Counts of a single day; the time filter reaches the Parquet scan."""
    ev = events.where(in_day("created_at", day))
    return ev.groupBy(F.lit(day).alias("date")).agg(
        F.count_if(is_app()).alias("nb_app_events"), F.count_if(~is_app()).alias("nb_web_events")
    )


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored metrics with every freshly counted date replaced by its fresh row."""
    kept = stored.join(fresh.select("date"), "date", "left_anti")
    return kept.select("date", "nb_app_events", "nb_web_events").unionByName(
        fresh.select("date", "nb_app_events", "nb_web_events")
    )


def drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Dates whose stored and fresh counts differ, are missing on one side or are stored twice."""
    s = stored.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.max(F.struct("nb_app_events", "nb_web_events")).alias("_v"),
    ).select("date", "n_stored", F.col("_v.nb_app_events").alias("stored_app"), F.col("_v.nb_web_events").alias("stored_web"))
    f = fresh.select("date", F.col("nb_app_events").alias("fresh_app"), F.col("nb_web_events").alias("fresh_web"))
    j = s.join(f, "date", "full_outer")
    differs = (
        F.col("n_stored").isNull()
        | F.col("fresh_app").isNull()
        | (F.col("n_stored") > 1)
        | (F.col("stored_app") != F.col("fresh_app"))
        | (F.col("stored_web") != F.col("fresh_web"))
    )
    return j.where(differs).select(
        "date", F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored"),
        "stored_app", "stored_web", "fresh_app", "fresh_web",
    )


# ---------------------------------------------------------------- jobs


def daily_event_metrics(spark: SparkSession, root: str) -> DataFrame:
    """App and web event counts per UTC day over the stored event table."""
    return daily_counts(read_table(spark, root, "event_store"))


def daily_metrics_compat(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts by the legacy rule: labels swapped, midnight events lost."""
    return daily_counts(read_table(spark, root, "event_store"), compat=True)


def daily_metrics_one_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """App and web counts of one day."""
    return one_day_counts(read_table(spark, root, "event_store"), day)


def upsert_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after replacing every day with events by fresh counts."""
    fresh = daily_counts(read_table(spark, root, "event_store"))
    return upsert(read_table(spark, root, "metrics_store"), fresh)


def metrics_drift(spark: SparkSession, root: str) -> DataFrame:
    """Days where stored metrics disagree with counts recomputed from stored events."""
    fresh = daily_counts(read_table(spark, root, "event_store"))
    return drift(read_table(spark, root, "metrics_store"), fresh)
