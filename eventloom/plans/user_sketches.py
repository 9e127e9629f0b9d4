"""Distinct users of any range of dates, estimated from one small stored summary per date.

A summary holds two theta sketches: the users with an app event on that date and those with a web event. Sketches of several
dates merge without counting a user twice, and the common users of two sketches can be estimated too, so the events
themselves are read once, however many ranges are asked for later.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import is_app, utc_date
from eventloom.plans.storage import scratch_root
from eventloom.sources import read_table

#: A sketch keeps up to 2^14 hashes (128 KB): counts up to that are exact, larger ones have a standard error of 0.8%.
LOG_ENTRIES = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """``date``, ``app_users`` and ``web_users`` (sketches) for every date with an event of an identified user."""
    # Sketches skip empty strings, but an empty user_id is a user: so they get its hash.
    user = F.xxhash64("user_id")
    rows = events.where(F.col("user_id").isNotNull()).select(utc_date("created_at").alias("date"), user.alias("user"), is_app().alias("app"))
    sketch = lambda chosen: F.theta_sketch_agg(F.when(chosen, F.col("user")), LOG_ENTRIES)
    return rows.groupBy("date").agg(sketch(F.col("app")).alias("app_users"), sketch(~F.col("app")).alias("web_users"))


def store_daily_sketches(events: DataFrame, path: str) -> None:
    """Write the summaries of all dates in ``events`` to ``path``; those of other dates stay as they are.

    ``events`` must hold all events of each of its dates.
    """
    daily_sketches(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def _merged() -> list[Column]:
    return [F.theta_union_agg(name, LOG_ENTRIES).alias(name) for name in ("app_users", "web_users")]


def _estimates() -> list[Column]:
    found = {
        "app": F.col("app_users"),
        "web": F.col("web_users"),
        "both": F.theta_intersection("app_users", "web_users"),
        "all": F.theta_union("app_users", "web_users", LOG_ENTRIES),
    }
    return [F.theta_sketch_estimate(sketch).cast("double").alias(f"est_{name}_users") for name, sketch in found.items()]


def users_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: estimated distinct users from ``first`` to ``last``, on app, on web, on both and overall."""
    return sketches.where(F.col("date").between(first, last)).agg(*_merged()).select(*_estimates())


def rolling_users(sketches: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """The same estimates for each stored date and window, which ends with that date and is ``window_days`` long."""
    windows = sketches.withColumn("window_days", F.explode(F.array(*[F.lit(n) for n in window_days])))
    days = windows.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
    merged = days.groupBy(F.date_add("date", F.col("later")).alias("date"), "window_days").agg(*_merged(), F.min("later").alias("nearest"))
    return merged.where(F.col("nearest") == 0).select("date", "window_days", *_estimates())


def approx_rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated weekly and monthly active users of every date, from stored daily summaries."""
    path = scratch_root(spark, "user-sketches")
    store_daily_sketches(read_table(spark, root, "event_store"), path)
    return rolling_users(spark.read.parquet(path))
