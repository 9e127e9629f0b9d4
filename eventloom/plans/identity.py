"""Who was behind an anonymous event: the one user known on its device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.sources import read_table


def device_users(events: DataFrame) -> DataFrame:
    """``device_id``, ``hour`` and the device's only user, for the hours in which such a device has anonymous events.

    A device that several users are known on, or none, has no row. The first aggregate runs per (device, hour), so a busy
    device costs one short row for each hour where its users are compared.
    """
    hours = events.groupBy("device_id", _hour().alias("hour")).agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last"), F.bool_or(F.col("user_id").isNull()).alias("anonymous")
    )
    device = Window.partitionBy("device_id")
    known = hours.select("device_id", "hour", "anonymous", F.min("first").over(device).alias("first"), F.max("last").over(device).alias("last"))
    return known.where(F.col("anonymous") & (F.col("first") == F.col("last"))).select("device_id", "hour", F.col("first").alias("device_user"))


def _hour():
    return F.floor(F.unix_micros("created_at") / 3_600_000_000)


def stitch(events: DataFrame) -> DataFrame:
    """Every event with its user, or for an anonymous one the only user known on its device; ``stitched`` tells which.

    Anonymous events are joined by device and hour, so that those of one busy device are spread over many tasks. Identified
    events aren't shuffled.
    """
    rows = events.select("id", "created_at", "device_id", "user_id")
    known = rows.where(F.col("user_id").isNotNull()).withColumn("stitched", F.lit(False))
    anonymous = rows.where(F.col("user_id").isNull()).drop("user_id").withColumn("hour", _hour())
    found = anonymous.join(device_users(rows), ["device_id", "hour"], "left")
    return known.unionByName(found.select("id", "created_at", "device_id", F.col("device_user").alias("user_id"), F.col("device_user").isNotNull().alias("stitched")))


def stitch_anonymous_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored events, where anonymous ones count for the only user known on the same device."""
    return stitch(read_table(spark, root, "event_store"))
