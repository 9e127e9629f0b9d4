"""First-touch attribution: the campaign tags of each user's first tagged web visit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import campaign_tags, day_start, in_day, is_web, utc_date
from eventloom.operators import first_row_per_key
from eventloom.plans.events import DEFAULT_DAY
from eventloom.plans.web import enrich, may_carry_tags, tag_map
from eventloom.schemas import ATTRIBUTION_COLUMNS, TAG_COLUMNS
from eventloom.sources import read_table


def tagged_visits(web: DataFrame, tags=TAG_COLUMNS) -> DataFrame:
    """Identified web rows with ``tagged`` and the six tag columns.

    A row is tagged when its query string yields a tag (any ``utm_`` key) or
    its metadata has a member whose name starts with 'utm' and whose value is
    not null; the query string wins a clash. Untagged rows stay (with
    ``tagged`` false) so that no filter on the parsed tags is pushed below the
    parsing projection, which would parse every row twice.
    """
    e = enrich(
        web.where(F.col("user_id").isNotNull()).select("id", "user_id", "created_at", "metadata"),
        only_if=may_carry_tags(),
    )
    t = e.withColumn("utm", tag_map()).withColumn("_all", campaign_tags(F.col("utm"), F.col("meta")))
    return t.select(
        "id", "user_id", "created_at", (F.size("_all") > 0).alias("tagged"),
        *[F.col("_all")[c].alias(c) for c in tags],
    )


def first_touch(visits: DataFrame, tags=TAG_COLUMNS) -> DataFrame:
    """One row per user from their tagged visit first by created_at, then id.

    ``visits`` is the output of :func:`tagged_visits` with the same ``tags``
    (the output tag columns; any tag qualifies a visit); users without a
    tagged visit give no row.
    """
    first = first_row_per_key(visits, "user_id", ["created_at", "id"], list(tags), where="tagged")
    return first.select("user_id", F.col("created_at").alias("visited_at"), *tags)


def new_attributions(web_batch: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Rows to append for ``day``: first touches of users not attributed before the day.

    Only history rows with ``visited_at < day`` are read; the anti join keeps
    both sides distributed (history grows without bound, so it is never
    broadcast on purpose).
    """
    firsts = first_touch(tagged_visits(web_batch))
    seen = history.where(F.col("visited_at") < day_start(day)).select("user_id")
    return firsts.join(seen, "user_id", "left_anti").select(*ATTRIBUTION_COLUMNS)


def apply_day(table: DataFrame, web_batch: DataFrame, day: dt.date) -> DataFrame:
    """Attribution table after one daily run: the day's rows replaced by the new rows."""
    kept = table.where(~in_day("visited_at", day)).select(*ATTRIBUTION_COLUMNS)
    return kept.unionByName(new_attributions(web_batch, table, day))


def earliest_per_user(attribution: DataFrame) -> DataFrame:
    """One whole row per user: smallest visited_at, then smallest tags (nulls first)."""
    first = first_row_per_key(attribution, "user_id", ["visited_at", *TAG_COLUMNS], [])
    return first.select(*ATTRIBUTION_COLUMNS)


# ---------------------------------------------------------------- jobs


def _full(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "event_store").where(is_web())
    return first_touch(tagged_visits(ev))


def first_touch_attribution_full(spark: SparkSession, root: str) -> DataFrame:
    """Each identified user's first tagged web visit over the whole stored history."""
    return _full(spark, root)


def incremental_attribution(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """New attribution rows for one day of staged web events."""
    web = read_table(spark, root, "web_staged").where(F.col("day") == F.lit(day))
    return new_attributions(web, read_table(spark, root, "attribution_store"), day)


def first_touch_attribution_day(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The attribution table after the daily run for ``day``."""
    web = read_table(spark, root, "web_staged").where(F.col("day") == F.lit(day))
    return apply_day(read_table(spark, root, "attribution_store"), web, day)


def attribution_store_repair(spark: SparkSession, root: str) -> DataFrame:
    """The attribution table reduced to each user's earliest row."""
    return earliest_per_user(read_table(spark, root, "attribution_store"))


def attribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Users whose stored attribution is missing or later than their first tagged visit."""
    f = _full(spark, root).select("user_id", F.col("visited_at").alias("event_at"))
    s = read_table(spark, root, "attribution_store").groupBy("user_id").agg(F.min("visited_at").alias("stored_at"))
    j = f.join(s, "user_id", "left")
    status = F.when(F.col("stored_at").isNull(), "missing").when(F.col("stored_at") > F.col("event_at"), "later")
    return j.select("user_id", "event_at", "stored_at", status.alias("status")).where(F.col("status").isNotNull())


def attribution_source_medium_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored attributions per source and medium: rows, distinct users, first and last visit."""
    a = read_table(spark, root, "attribution_store")
    per_user = a.groupBy("utm_source", "utm_medium", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("visited_at").alias("_f"), F.max("visited_at").alias("_l")
    )
    return per_user.groupBy("utm_source", "utm_medium").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count("user_id").alias("n_users"),
        F.min("_f").alias("first_at"),
        F.max("_l").alias("last_at"),
    )


def campaign_first_touch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Newly attributed users per day, source, medium and campaign."""
    f = _full(spark, root)
    return f.groupBy(
        utc_date("visited_at").alias("date"), "utm_source", "utm_medium", "utm_campaign"
    ).agg(F.count(F.lit(1)).alias("n_users"))


def untagged_identified_users(spark: SparkSession, root: str) -> DataFrame:
    """Identified users with web visits but no tagged web visit."""
    visits = tagged_visits(read_table(spark, root, "event_store").where(is_web()))
    per_user = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_web"), F.min("created_at").alias("first_visit_at"), F.bool_or("tagged").alias("_t")
    )
    return per_user.where(~F.col("_t")).select("user_id", "n_web", "first_visit_at")
