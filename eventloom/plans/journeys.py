"""What users do over time: sessions, paths through them, returns in later weeks and first app events after a campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import event_kind, is_app, is_web, json_object_map, utc_date
from eventloom.operators.chain import link_chain
from eventloom.plans.attribution import first_touch_attribution_full
from eventloom.plans.web import string_member
from eventloom.sources import read_table

GAP_MINUTES = 30
#: Columns of a session, or of a part of one.
PART_COLUMNS = ["user_id", "started_at", "ended_at", "n_events", "n_app"]


def session_parts(events: DataFrame, app: Column, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions within each (user, hour), which :func:`join_sessions` joins; ``app`` tells which rows count as app events.

    A very active user is so spread over many tasks, and leaves a few rows for each hour, however many events it had.
    """
    at, gap = F.unix_micros("created_at"), gap_minutes * 60_000_000
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "created_at", at.alias("at"), app.cast("long").alias("app"), F.floor(at / 3_600_000_000).alias("hour")
    )
    hour = Window.partitionBy("user_id", "hour").orderBy("at")
    starts = F.coalesce((F.col("at") - F.lag("at").over(hour) >= gap).cast("int"), F.lit(0))
    part = rows.withColumn("starts", starts).withColumn("part", F.sum("starts").over(hour))
    parts = part.groupBy("user_id", "hour", "part").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("n_events"), F.sum("app").alias("n_app")
    )
    return parts.select(*PART_COLUMNS)


def join_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join a user's parts of sessions that overlap or lie less than ``gap_minutes`` apart."""
    user = Window.partitionBy("user_id").orderBy("started_at")
    last = F.max("ended_at").over(user.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(last) >= gap_minutes * 60_000_000
    joined = parts.withColumn("starts", F.coalesce(apart.cast("int"), F.lit(0)))
    joined = joined.withColumn("session", F.sum("starts").over(user.rowsBetween(Window.unboundedPreceding, 0)))
    found = joined.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events"), F.sum("n_app").alias("n_app")
    )
    return found.select(*PART_COLUMNS, (F.col("n_events") - F.col("n_app")).alias("n_web"))


def sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Runs of each identified user's events with less than ``gap_minutes`` between neighbours."""
    return join_sessions(session_parts(events, is_app(), gap_minutes), gap_minutes)


def steps(events: DataFrame) -> DataFrame:
    """``user_id``, ``created_at``, ``id`` and ``step``: the app event or the web page that a row stands for."""
    rows = events.where(F.col("user_id").isNotNull()).withColumn("meta", F.when(is_web(), json_object_map("metadata")))
    named = lambda kind, name: F.concat(F.lit(kind), F.coalesce(name, F.lit("")))
    step = F.when(is_app(), named("app:", F.col("event_type"))).otherwise(named("web:", string_member("page_path")))
    return rows.select("user_id", "created_at", "id", step.alias("step"))


def paths(steps: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How often users take three steps one after another within a session, and how many users do.

    A step repeated at once counts as one. Each row is linked with its neighbours in the user's chain, which no task holds
    whole: once to drop the repeats, and again to read the steps before and after each one that is left.
    """
    order = ["created_at", "id", "step"]
    linked = link_chain(steps.withColumn("mark", F.struct("created_at", "step")), "user_id", order, "mark")
    before = F.col("previous_id")
    idle = F.unix_micros("created_at") - F.unix_micros(before["created_at"])
    starts = F.coalesce(idle >= gap_minutes * 60_000_000, F.lit(True))
    moves = linked.withColumn("starts", starts).where(F.col("starts") | (F.col("step") != before["step"]))
    linked = link_chain(moves.select("user_id", *order, F.struct("step", "starts").alias("mark")), "user_id", order, "mark")
    middle = linked.where(~F.col("mark.starts") & ~F.col("next_id.starts"))
    path = [F.col("previous_id.step").alias("step_1"), F.col("step").alias("step_2"), F.col("next_id.step").alias("step_3")]
    per_user = middle.groupBy(*path, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("step_1", "step_2", "step_3").agg(F.sum("n").alias("n_paths"), F.count(F.lit(1)).alias("n_users"))


def retention(events: DataFrame) -> DataFrame:
    """Users of each first week who are active in that and in each later week (weeks start on Monday, UTC)."""
    day = utc_date("created_at")
    active = events.where(F.col("user_id").isNotNull()).select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    weeks = active.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return weeks.withColumn("cohort_size", size).select("cohort_week", later, "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def conversion(firsts: DataFrame, events: DataFrame) -> DataFrame:
    """Per source and medium, first-touch users and those with an app event after their first tagged visit."""
    last_app = events.where((event_kind() == "app") & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("created_at").alias("last_app"))
    converted = F.count_if(F.col("last_app") > F.col("visited_at"))
    groups = firsts.join(last_app, "user_id", "left").groupBy("utm_source", "utm_medium").agg(F.count(F.lit(1)).alias("n_users"), converted.alias("n_converted"))
    return groups.withColumn("conversion_rate", F.col("n_converted") / F.col("n_users"))


# ---------------------------------------------------------------- jobs


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of identified users over the stored events, with their app and web counts."""
    return sessions(read_table(spark, root, "event_store"))


def session_paths(spark: SparkSession, root: str) -> DataFrame:
    """The three steps that users take one after another within a session, across app and web, with their counts."""
    return paths(steps(read_table(spark, root, "event_store")))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the users first seen in a week who come back in each later week."""
    return retention(read_table(spark, root, "event_store"))


def campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of first-touch users per campaign source and medium who later produce an app event."""
    return conversion(first_touch_attribution_full(spark, root), read_table(spark, root, "event_store"))
