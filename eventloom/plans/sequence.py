"""Per-user event sequences: previous and next event of the same user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import event_kind, in_day
from eventloom.operators import link_chain
from eventloom.plans.events import DEFAULT_DAY, replace_day, union_staged
from eventloom.sources import read_table

ORDER = ["created_at", "id"]


def sequence(events: DataFrame) -> DataFrame:
    """``id, user_id, previous_id, next_id`` along created_at, then id, per identified user.

    Only the three needed columns are read. App and web events form one chain
    per user; repeated rows stay separate chain members.
    """
    ev = events.select("id", "user_id", "created_at")
    return link_chain(ev, "user_id", ORDER, "id").select("id", "user_id", "previous_id", "next_id")


def positions(events: DataFrame) -> DataFrame:
    """``id, user_id, position, chain_length`` for every identified event."""
    ev = events.select("id", "user_id", "created_at")
    return link_chain(ev, "user_id", ORDER, "id", positions=True).select("id", "user_id", "position", "chain_length")


def transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive (kind, next kind) pairs along user chains, with distinct users."""
    ev = events.select("user_id", "created_at", "id", F.struct("id", event_kind().alias("kind")).alias("node"))
    linked = link_chain(ev, "user_id", ORDER, "node")
    pairs = linked.where(F.col("next_id").isNotNull()).select(
        "user_id", F.col("node.kind").alias("from_kind"), F.col("next_id.kind").alias("to_kind")
    )
    per_user = pairs.groupBy("from_kind", "to_kind", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("from_kind", "to_kind").agg(
        F.sum("_n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_users")
    )


def link_within_days(events: DataFrame) -> DataFrame:
    """``id, user_id, previous_id, next_id, day``: links between a user's events of the same UTC ``day``."""
    ev = events.where(F.col("user_id").isNotNull()).select("id", "user_id", "created_at", "day", F.struct("user_id", "day").alias("user_day"))
    return link_chain(ev, "user_day", ORDER, "id").select("id", "user_id", "previous_id", "next_id", "day")


def join_days(links: DataFrame) -> DataFrame:
    """The sequence over all days from the links within days.

    A user's days are chained by a window over one short row for each of them.
    """
    first, last = F.col("previous_id").isNull(), F.col("next_id").isNull()
    days = links.where(first | last).groupBy("user_id", "day").agg(F.max(F.when(first, F.col("id"))).alias("first"), F.max(F.when(last, F.col("id"))).alias("last"))
    along = Window.partitionBy("user_id").orderBy("day")
    ends = days.select("user_id", "day", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    return links.join(ends, ["user_id", "day"]).select(
        "id", "user_id", F.coalesce("previous_id", "before").alias("previous_id"), F.coalesce("next_id", "after").alias("next_id")
    )


def affected_users(old_events: DataFrame, staged: DataFrame, day: dt.date) -> DataFrame:
    """Users with rows removed from or added to the event table by loading ``day``."""
    removed = old_events.where(in_day("created_at", day)).select("user_id")
    added = staged.where(F.col("day") == F.lit(day)).select("user_id")
    return removed.unionByName(added).where(F.col("user_id").isNotNull()).distinct()


def refresh_sequence(old_sequence: DataFrame, new_events: DataFrame, affected: DataFrame) -> DataFrame:
    """Sequence table after a load: affected users' chains rebuilt, all other rows kept as they are."""
    kept = old_sequence.join(affected, "user_id", "left_anti")
    rebuilt = sequence(new_events.join(affected, "user_id", "left_semi"))
    return kept.select("id", "user_id", "previous_id", "next_id").unionByName(rebuilt)


# ---------------------------------------------------------------- jobs


def rebuild_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next event links over the whole stored event table."""
    return sequence(read_table(spark, root, "event_store"))


def event_chain_positions(spark: SparkSession, root: str) -> DataFrame:
    """Place of each identified event in its user's chain, and the chain length."""
    return positions(read_table(spark, root, "event_store"))


def cross_source_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How users move between app and web from one event to their next."""
    return transitions(read_table(spark, root, "event_store"))


def update_event_sequence_incremental(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Sequence table after loading ``day``, rewriting only the chains of affected users."""
    store = read_table(spark, root, "event_store")
    staged = union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"))
    old_sequence = sequence(store)
    new_events = replace_day(store, staged, day)
    return refresh_sequence(old_sequence, new_events, affected_users(store, staged, day))
