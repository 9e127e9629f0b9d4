"""The stored event table: classification, unions and day replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import event_kind, in_day, is_app, utc_date
from eventloom.schemas import APP_SLUG, EVENT_COLUMNS, WEB_SLUG
from eventloom.sources import read_table

# Day of the single-day jobs over the stored tables.
DEFAULT_DAY = dt.date(2025, 4, 20)


def union_staged(app: DataFrame, web: DataFrame, *, with_source: bool = False) -> DataFrame:
    """All rows of both staged sources in the 12-column schema plus ``day`` (and ``source``)."""
    cols = [*EVENT_COLUMNS, "day"]
    a = app.select(*cols)
    w = web.select(*cols)
    if with_source:
        a = a.withColumn("source", F.lit(APP_SLUG))
        w = w.withColumn("source", F.lit(WEB_SLUG))
    return a.unionByName(w)


def replace_day(store: DataFrame, staged: DataFrame, day: dt.date) -> DataFrame:
    """The event table after deleting ``[day, day + 1)`` and inserting the staged rows of ``day``."""
    kept = store.where(~in_day("created_at", day)).select(*EVENT_COLUMNS)
    new = staged.where(F.col("day") == F.lit(day)).select(*EVENT_COLUMNS)
    return kept.unionByName(new)


def replace_days(store: DataFrame, staged: DataFrame) -> DataFrame:
    """The event table after replacing every staged day with that day's staged rows.

    Store rows are dropped when their UTC date is a staged day. The anti join
    is against the distinct staged days, one row per calendar day whatever
    the data volume, so that side is broadcast and the store is not shuffled
    (a day holding a large share of the rows cannot skew it).
    """
    days = F.broadcast(staged.select(F.col("day").alias("_d")).distinct())
    kept = store.join(days, utc_date("created_at") == F.col("_d"), "left_anti").select(*EVENT_COLUMNS)
    return kept.unionByName(staged.select(*EVENT_COLUMNS))


def day_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id: added, removed, changed or same, comparing each side's set of distinct rows.

    Rows of both sides are grouped on the whole row (nulls equal), so exact
    repeats collapse before the shuffle; then one row per id is built.
    """
    sided = old.select(*EVENT_COLUMNS, F.lit(True).alias("_o")).unionByName(
        new.select(*EVENT_COLUMNS, F.lit(False).alias("_o"))
    )
    per_row = sided.groupBy(*EVENT_COLUMNS).agg(
        F.count_if("_o").alias("_no"), F.count_if(~F.col("_o")).alias("_nn")
    )
    per_id = per_row.groupBy("id").agg(
        F.sum("_no").cast("long").alias("n_old"),
        F.sum("_nn").cast("long").alias("n_new"),
        F.bool_and((F.col("_no") > 0) & (F.col("_nn") > 0)).alias("_same"),
    )
    status = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(F.col("_same"), "same")
        .otherwise("changed")
    )
    return per_id.select("id", status.alias("status"), "n_old", "n_new")


def late_rows(staged: DataFrame) -> DataFrame:
    """Rows whose UTC creation date differs from their batch day, counted by days off."""
    off = F.datediff(utc_date("created_at"), F.col("day"))
    return (
        staged.select("source", "day", off.alias("days_off"))
        .where(F.col("days_off") != 0)
        .groupBy("source", "day", "days_off")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# ---------------------------------------------------------------- jobs


def _staged(spark: SparkSession, root: str, *, with_source: bool = False) -> DataFrame:
    return union_staged(
        read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"), with_source=with_source
    )


def classify_app_web(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event labelled app or web by whether its app-only columns are set."""
    ev = read_table(spark, root, "event_store")
    return ev.select("id", "created_at", event_kind().alias("kind"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Staged app and web rows in one 13-column set, every row kept."""
    return _staged(spark, root)


def load_events_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The event table after replacing one day with that day's staged batches."""
    return replace_day(read_table(spark, root, "event_store"), _staged(spark, root), day)


def load_events_range(spark: SparkSession, root: str) -> DataFrame:
    """The event table after replacing every staged day."""
    return replace_days(read_table(spark, root, "event_store"), _staged(spark, root))


def rerun_day_diff(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Which stored event ids reloading ``day`` would add, remove or change."""
    old = read_table(spark, root, "event_store").where(in_day("created_at", day))
    new = _staged(spark, root).where(F.col("day") == F.lit(day))
    return day_diff(old, new)


def event_store_repair(spark: SparkSession, root: str) -> DataFrame:
    """The stored event table reduced to one whole row per event id."""
    return read_table(spark, root, "event_store").select(*EVENT_COLUMNS).dropDuplicates(["id"])


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows created outside their batch day, by source, day and days off."""
    return late_rows(_staged(spark, root, with_source=True))


def web_rows_missing_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day: staged web rows and those without an event type."""
    web = read_table(spark, root, "web_staged")
    return web.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("event_type").isNull()).alias("n_missing")
    )


def source_mislabel_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that the null-based app/web rule places in the other source."""
    app = read_table(spark, root, "app_staged").where(~is_app()).select(F.lit(APP_SLUG).alias("source"), "day", "id")
    web = read_table(spark, root, "web_staged").where(is_app()).select(F.lit(WEB_SLUG).alias("source"), "day", "id")
    return app.unionByName(web)
