"""User sessions kept up to date while staged batches arrive day by day.

Each micro-batch joins its rows with the sessions that are still open. A row can't lie before the start of its own day, so
once every source has reached a day, sessions that ended long enough before that day can't grow any more: they are written
out and leave the state. The state therefore holds about a day of sessions, not the whole history.

All folders of a micro-batch carry its number, so a batch that runs again after a crash replaces what it had written:

* ``closed/batch_id=<n>``: sessions that ended for good.
* ``open/batch_id=<n>``: the sessions that the next batch may still extend.
* ``late/batch_id=<n>``: whole rows that came too late for their session, to be loaded again with their own day.
* ``seen/batch_id=<n>``: the latest day of each source. It is written last, so a batch counts once it is there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions import day_start
from eventloom.plans.journeys import GAP_MINUTES, PART_COLUMNS, join_sessions, session_parts
from eventloom.plans.storage import scratch_root
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.tables import read_or_empty
from eventloom.streaming.jobs import run_to_end, stream_table

SOURCES = ("app", "web")
SESSION_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType())]
    + [T.StructField(name, T.LongType()) for name in ("n_events", "n_app", "n_web")]
)
SEEN_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("day", T.DateType())])
_NUMBER = T.StructField("batch_id", T.LongType())


def reached_day(seen: DataFrame) -> dt.date | None:
    """The day that every source has reached; null while one has sent nothing."""
    return seen.agg(F.when(F.count(F.lit(1)) == len(SOURCES), F.min("day"))).first()[0]


def session_writer(work: str, gap_minutes: int = GAP_MINUTES):
    """A ``foreachBatch`` function for rows with ``source`` ('app' or 'web') and ``day`` besides the event columns."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = lambda part, number=batch_id: f"{work}/{part}/batch_id={number}"
        seen = read_or_empty(spark, folder("seen", batch_id - 1), SEEN_SCHEMA)
        reached = reached_day(seen)
        late = F.col("created_at") < day_start("day")
        if reached:  # only if days come out of order: the sessions of that time may be closed
            late = late | (F.col("created_at") < day_start(reached))
        batch.where(late).write.mode("overwrite").parquet(folder("late"))

        seen = seen.unionByName(batch.select("source", "day")).groupBy("source").agg(F.max("day").alias("day")).coalesce(1).cache()
        reached = reached_day(seen)
        before = read_or_empty(spark, folder("open", batch_id - 1), SESSION_SCHEMA)
        parts = session_parts(batch.where(~late), F.col("source") == "app", gap_minutes)
        found = join_sessions(before.select(*PART_COLUMNS).unionByName(parts), gap_minutes).cache()
        ended = F.col("ended_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES") <= day_start(reached) if reached else F.lit(False)
        found.where(ended).write.mode("overwrite").parquet(folder("closed"))
        found.where(~ended).write.mode("overwrite").parquet(folder("open"))
        seen.write.mode("overwrite").parquet(folder("seen"))
        found.unpersist()
        seen.unpersist()

    return write


def _finished(spark: SparkSession, work: str, part: str, schema: T.StructType) -> tuple[DataFrame, int]:
    """The rows of ``part`` with their batch numbers, and the number of the last finished batch (-1 if none)."""
    last = read_or_empty(spark, f"{work}/seen", T.StructType([*SEEN_SCHEMA, _NUMBER])).agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    return read_or_empty(spark, f"{work}/{part}", T.StructType([*schema, _NUMBER])).where(F.col("batch_id") <= last), last


def current_sessions(spark: SparkSession, work: str) -> DataFrame:
    """All sessions up to the last finished batch, the open ones included."""
    closed, _ = _finished(spark, work, "closed", SESSION_SCHEMA)
    still_open, last = _finished(spark, work, "open", SESSION_SCHEMA)
    return closed.unionByName(still_open.where(F.col("batch_id") == last)).drop("batch_id")


def late_rows(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    """The rows set aside for a reload; ``schema`` is that of the stream."""
    return _finished(spark, work, "late", schema)[0].drop("batch_id")


def staged_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Both staged tables as one stream with a ``source`` column."""
    app, web = (
        stream_table(spark, root, f"{source}_staged", files_per_batch=files_per_batch).select(*EVENT_COLUMNS, "day", F.lit(source).alias("source"))
        for source in SOURCES
    )
    return app.unionByName(web)


def stream_user_sessions(spark: SparkSession, root: str, *, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Sessions of identified users from staged app and web batches read as a stream, without late rows."""
    work = work or scratch_root(spark, "stream-sessions")
    rows = staged_stream(spark, root, files_per_batch)
    query = rows.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(session_writer(work)).trigger(availableNow=True).start()
    run_to_end(query)
    return current_sessions(spark, work)
