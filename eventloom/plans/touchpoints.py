"""Credit for every campaign visit before a conversion, not only for the first.

A touch is a tagged web visit of an identified user. A user converts with their earliest app event after their first touch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import is_app, is_web
from eventloom.operators import link_chain
from eventloom.plans.attribution import tagged_visits
from eventloom.schemas import TAG_COLUMNS
from eventloom.sources import read_table

#: Bounds of the matrix of moves between sources, which one process solves.
MAX_SOURCES, MAX_MOVES = 3_000, 1_000_000


def touches(events: DataFrame, tags=TAG_COLUMNS) -> DataFrame:
    """``user_id``, ``created_at``, ``id`` and the tag columns of every touch, repeated rows included."""
    visits = tagged_visits(events.where(is_web()), tags)
    # Not a filter on the tags: Catalyst would evaluate it below the parsing and parse twice.
    touch = F.explode_outer(F.when(F.col("tagged"), F.array(F.struct("created_at", "id", *tags))))
    return visits.select("user_id", touch.alias("touch")).where(F.col("touch").isNotNull()).select("user_id", "touch.*")


def touches_until_conversion(events: DataFrame, tags=TAG_COLUMNS) -> DataFrame:
    """Every touch before its user's conversion with ``converted_at``, which is null for users who don't convert.

    Touches and app events meet within (user, hour), so a busy user is spread over many tasks; what meets per user is one short
    row for each hour. In the hour of the first touch only app events after it count, in later hours the first one does.
    """
    app = events.where(is_app() & F.col("user_id").isNotNull()).select("user_id", F.col("created_at").alias("app_at"))
    rows = touches(events, tags).unionByName(app, allowMissingColumns=True)
    at = F.coalesce("created_at", "app_at")
    hour = Window.partitionBy("user_id", "hour")
    rows = rows.withColumn("hour", F.floor(F.unix_micros(at) / 3_600_000_000)).withColumn("first_touch", F.min("created_at").over(hour))
    hours = rows.groupBy("user_id", "hour").agg(
        F.min("first_touch").alias("first_touch"),
        F.min("app_at").alias("app_at"),
        F.min(F.when(F.col("app_at") > F.col("first_touch"), F.col("app_at"))).alias("app_after"),
    )
    user = Window.partitionBy("user_id")
    begin = F.min(F.when(F.col("first_touch").isNotNull(), F.col("hour"))).over(user)
    later = F.when(F.col("hour") > F.col("begin"), F.col("app_at")).when(F.col("hour") == F.col("begin"), F.col("app_after"))
    converted = hours.withColumn("begin", begin).withColumn("converted_at", F.min(later).over(user)).select("user_id", "hour", "converted_at")
    found = rows.where(F.col("created_at").isNotNull()).join(converted, ["user_id", "hour"])
    before = F.col("converted_at").isNull() | (F.col("created_at") < F.col("converted_at"))
    return found.where(before).select("user_id", "created_at", "id", *tags, "converted_at")


def converting_touches(events: DataFrame, tags=TAG_COLUMNS) -> DataFrame:
    """The touches of converted users before their conversion, with ``converted_at``."""
    return touches_until_conversion(events, tags).where(F.col("converted_at").isNotNull())


def shared_credit(converting: DataFrame, by=("utm_source", "utm_medium", "utm_campaign")) -> DataFrame:
    """Per campaign its touches, their users and its credit; each converted user's credit of 1 is split equally over all touches."""
    per_user = converting.groupBy("user_id", *by).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))
    return per_user.withColumn("share", share).groupBy(*by).agg(
        F.sum("n").alias("n_touches"), F.count(F.lit(1)).alias("n_users"), F.sum("share").alias("credit")
    )


def source_moves(touches: DataFrame) -> DataFrame:
    """How often users came to a source from another one: ``previous``, ``utm_source``, ``n`` and ``n_converted``.

    ``previous`` is a struct with the source of the touch before, null for a first touch. ``n_converted`` counts the touches
    that were their user's last before a conversion.
    """
    marked = touches.withColumn("source", F.struct("utm_source"))
    linked = link_chain(marked, "user_id", ["created_at", "id", "utm_source"], "source")
    converted = F.count_if(F.col("next_id").isNull() & F.col("converted_at").isNotNull())
    return linked.groupBy(F.col("previous_id").alias("previous"), "utm_source").agg(F.count(F.lit(1)).alias("n"), converted.alias("n_converted"))


def removal_effects(moves: DataFrame) -> DataFrame:
    """The share of conversions that would be lost without each source, and its credit in proportion to that.

    Users are taken to move at random from source to source, as often as they did (``moves`` comes from :func:`source_moves`). A
    source's effect is the chance to come to it and convert from there, as a share of the chance to convert at all. The counted
    moves into a source balance those out of it, so one matrix inverse gives the effects of all sources. Only these counts reach
    the driver; the job fails beyond ``MAX_SOURCES`` sources or ``MAX_MOVES`` pairs, since merging rare sources would change results.
    Without a conversion there are no rows.
    """
    counted = moves.limit(MAX_MOVES + 1).collect()
    place = {source: k for k, source in enumerate(dict.fromkeys(m.utm_source for m in counted))}
    if len(counted) > MAX_MOVES or len(place) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources or {MAX_MOVES} pairs of them: group the sources first")
    n, converted, onward = np.zeros(len(place)), np.zeros(len(place)), np.zeros((len(place), len(place)))
    for m in counted:
        to = place[m.utm_source]
        n[to] += m.n
        converted[to] += m.n_converted
        if m.previous is not None:
            onward[place[m.previous.utm_source], to] += m.n
    rows = []
    if converted.any():
        visits = np.linalg.inv(np.eye(len(place)) - onward / n[:, None])
        effect = n * (visits @ (converted / n)) / (np.diag(visits) * converted.sum())
        credit = converted.sum() * effect / effect.sum()
        rows = [(source, int(n[k]), float(effect[k]), float(credit[k])) for source, k in place.items()]
    return moves.sparkSession.createDataFrame(rows, "utm_source string, n_touches long, removal_effect double, credit double")


def source_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """How far conversion would fall without each campaign source, over the stored events."""
    return removal_effects(source_moves(touches_until_conversion(read_table(spark, root, "event_store"), ["utm_source"])))


def multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit per campaign, where each user's conversion is shared among all their tagged visits before it."""
    campaign = ("utm_source", "utm_medium", "utm_campaign")
    return shared_credit(converting_touches(read_table(spark, root, "event_store"), campaign), campaign)
