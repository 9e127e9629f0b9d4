"""Stored tables of the daily pipeline under one root folder.

Layout (all Parquet):

* ``staged/day=<batch day>/source=<slug>``: staged batches.
* ``quarantine/day=<batch day>/source=<slug>``: records that broke a load rule.
* ``validation/day=<batch day>/source=<slug>``: the quality report of each batch.
* ``web_parsed/day=<batch day>``: web events with metadata and tag maps.

A daily run replaces the whole ``day=D`` folder of each of these, so a
rerun that finds fewer rows (or none) leaves nothing stale behind.
* ``event/load=<id>/day=<UTC date of created_at>/load_day=<batch day>``: the event table.
* ``event_current/version=<n>``: which of these folders the event table consists of; the highest version counts.
* ``attribution/visit_day=<UTC date of visited_at>/load_day=<batch day>``.
* ``event_metrics/date=<date>``: one row per date.
* ``event_sequence/day=<UTC date of created_at>``: links between a user's events of one day.
* ``_runs/day=<day>``: one row per completed daily run.

A load never changes stored events. It writes its rows to a folder of its own, then one small file names the folders that
count from now on: without those of day D and of late rows of earlier loads for D, and with the new ones. So the delete and
the insert take effect together or, after a crash in between, not at all; a reader sees the old day or the new one. One load
runs at a time. Folders that no longer count are left for the storage's own clean-up rules.

Links are stored day by day, and the ends of a user's days are joined when the sequence is read. Loading a day therefore
rewrites only the links of the days it has rows for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions import utc_date
from eventloom.plans import sequence
from eventloom.schemas import ATTRIBUTION_COLUMNS, ATTRIBUTION_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, METRICS_SCHEMA, SEQUENCE_SCHEMA
from eventloom.sources import read_or_empty



def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *fields])


EVENT_TABLE_SCHEMA = _with(EVENT_SCHEMA, T.StructField("day", T.DateType()), T.StructField("load_day", T.DateType()))
ATTRIBUTION_TABLE_SCHEMA = _with(
    ATTRIBUTION_SCHEMA, T.StructField("visit_day", T.DateType()), T.StructField("load_day", T.DateType())
)
STAGED_TABLE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("source", T.StringType())])
SEQUENCE_TABLE_SCHEMA = _with(SEQUENCE_SCHEMA, T.StructField("day", T.DateType()))
CURRENT_SCHEMA = T.StructType(
    [T.StructField("load", T.StringType()), T.StructField("day", T.DateType()), T.StructField("load_day", T.DateType()), T.StructField("version", T.LongType())]
)
RUNS_SCHEMA = T.StructType([T.StructField("finished_at", T.TimestampType()), T.StructField("day", T.DateType())])


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by the cluster.

    A session without one gets a local temporary folder only when it runs in
    local mode (one machine, as in tests); on a cluster the setting is
    required.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs that write keep their files there")
        import tempfile

        base = tempfile.mkdtemp(prefix="eventloom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the session's checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _dynamic(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _static(df: DataFrame, path: str, *cols: str) -> None:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)


def _date_dir(d: dt.date | None) -> str:
    return d.isoformat() if d else "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The pipeline's tables under ``root``; every method is one or two Spark jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Intermediate results are checkpointed before a table is overwritten.
        checkpoint_base(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------ reads

    def events(self) -> DataFrame:
        """The current event table with ``day`` and ``load_day``."""
        folders = [self._folder(*f) for f in self._current()[1]]
        if not folders:
            return self.spark.createDataFrame([], EVENT_TABLE_SCHEMA)
        reader = self.spark.read.schema(EVENT_TABLE_SCHEMA).option("basePath", self.path("event"))
        return reader.parquet(*folders).select(*EVENT_TABLE_SCHEMA.names)

    def _folder(self, load: str, day: dt.date | None, load_day: dt.date | None) -> str:
        return f"{self.path('event')}/load={load}/day={_date_dir(day)}/load_day={_date_dir(load_day)}"

    def _current(self) -> tuple[int, list[tuple[str, dt.date, dt.date]]]:
        """The latest version and its folders as (load, day, load_day): a few for each stored day."""
        versions = read_or_empty(self.spark, self.path("event_current"), CURRENT_SCHEMA)
        latest = versions.agg(F.max("version")).first()[0]
        if latest is None:
            return 0, []
        return latest, [(r.load, r.day, r.load_day) for r in versions.where(F.col("version") == latest).collect() if r.load]

    def attribution(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("attribution"), ATTRIBUTION_TABLE_SCHEMA)

    def metrics(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("event_metrics"), METRICS_SCHEMA)

    def sequence(self) -> DataFrame:
        """Previous and next event of every identified event, across days."""
        return sequence.join_days(read_or_empty(self.spark, self.path("event_sequence"), SEQUENCE_TABLE_SCHEMA))

    def staged(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("staged"), STAGED_TABLE_SCHEMA)

    def web_parsed(self) -> DataFrame:
        return self.spark.read.parquet(self.path("web_parsed"))

    def done_days(self) -> set[dt.date]:
        runs = read_or_empty(self.spark, self.path("_runs"), RUNS_SCHEMA)
        return {r.day for r in runs.select("day").distinct().collect()}

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the four tables to ``spark.sql`` as temporary views; returns their names."""
        views = {
            "event": self.events().drop("day", "load_day"),
            "event_sequence": self.sequence(),
            "event_metrics": self.metrics(),
            "attribution": self.attribution().drop("visit_day", "load_day"),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in views]

    # ------------------------------------------------------------ writes

    def import_tables(self, events: DataFrame, attribution: DataFrame, metrics: DataFrame) -> None:
        """Seed the warehouse with existing event, attribution and metrics tables."""
        self.import_events(events)
        v = utc_date("visited_at")
        _static(
            attribution.select(*ATTRIBUTION_COLUMNS, v.alias("visit_day"), v.alias("load_day")),
            self.path("attribution"),
            "visit_day",
            "load_day",
        )
        _static(metrics.select("nb_app_events", "nb_web_events", "date"), self.path("event_metrics"), "date")

    def import_events(self, events: DataFrame) -> None:
        """Make these rows the event table."""
        d = utc_date("created_at")
        self._switch(self._write_events(events.select(*EVENT_COLUMNS, d.alias("day"), d.alias("load_day"))), [])

    def write_staged(self, staged: DataFrame) -> None:
        """Replace the (day, source) partitions present in ``staged`` (several days at once)."""
        _dynamic(staged.select(*EVENT_COLUMNS, "day", "source"), self.path("staged"), "day", "source")

    def replace_staged_day(self, staged: DataFrame, day: dt.date) -> None:
        """Replace the staged batches of ``day`` (all sources) by the rows of ``staged``."""
        self.replace_day_folder("staged", staged.select(*EVENT_COLUMNS, "source"), day, "source")

    def replace_day_folder(self, table: str, df: DataFrame, day: dt.date, *cols: str) -> None:
        """Replace the folder ``<table>/day=<day>`` by ``df`` (without its day column)."""
        _static(df.drop("day"), f"{self.path(table)}/day={_date_dir(day)}", *cols)

    def _write_events(self, rows: DataFrame) -> list[tuple[str, dt.date, dt.date]]:
        """Write rows with ``day`` and ``load_day`` to a new folder, about one file for each day, and name what was written."""
        load = uuid.uuid4().hex
        path = f"{self.path('event')}/load={load}"
        rows.hint("rebalance", "day", "load_day").write.partitionBy("day", "load_day").parquet(path)
        written = read_or_empty(self.spark, path, EVENT_TABLE_SCHEMA).select("day", "load_day").distinct().collect()
        return [(load, r.day, r.load_day) for r in written]

    def _switch(self, new: list[tuple[str, dt.date, dt.date]], kept: list[tuple[str, dt.date, dt.date]]) -> None:
        """Make these folders the event table, by one new file."""
        rows = self.spark.createDataFrame([*kept, *new, (None, None, None)], T.StructType(CURRENT_SCHEMA.fields[:3]))
        rows.coalesce(1).write.parquet(f"{self.path('event_current')}/version={self._current()[0] + 1}")

    def replace_event_day(self, batch: DataFrame, day: dt.date, *, stop: Callable[[str], None] | None = None) -> list[dt.date]:
        """Delete ``[day, day + 1)`` from the event table and insert the batch, as one unit.

        Late rows that an earlier load for ``day`` brought are deleted too. Returns the UTC dates that the load touched. ``stop`` is
        called between the writing of the rows and the switch to them.
        """
        new = self._write_events(batch.select(*EVENT_COLUMNS, utc_date("created_at").alias("day")).withColumn("load_day", F.lit(day)))
        if stop:
            stop("written")
        current = self._current()[1]
        gone = [f for f in current if day in f[1:]]
        self._switch(new, [f for f in current if day not in f[1:]])
        return sorted({day} | {f[1] for f in [*gone, *new] if f[1]})

    def replace_attribution_day(self, new_rows: DataFrame, day: dt.date) -> None:
        """Delete rows visited on ``day`` and append the day's new rows."""
        rows = new_rows.select(*ATTRIBUTION_COLUMNS, utc_date("visited_at").alias("visit_day")).withColumn(
            "load_day", F.lit(day)
        )
        rows = rows.checkpoint()
        _static(
            rows.where(F.col("visit_day") == F.lit(day)).drop("visit_day"),
            f"{self.path('attribution')}/visit_day={_date_dir(day)}",
            "load_day",
        )
        _dynamic(rows.where(F.col("visit_day") != F.lit(day)), self.path("attribution"), "visit_day", "load_day")

    def replace_metrics(self, fresh: DataFrame, dates: list[dt.date]) -> None:
        """Replace the metrics of ``dates`` by the rows of ``fresh``; a date without a row there has none afterwards."""
        rows = fresh.select("nb_app_events", "nb_web_events", "date").checkpoint()
        _dynamic(rows, self.path("event_metrics"), "date")
        for date in set(dates) - {r.date for r in rows.select("date").collect()}:
            _static(rows.where("false").drop("date"), f"{self.path('event_metrics')}/date={_date_dir(date)}")

    def repair_events(self) -> None:
        """Rewrite the event table with one row per event id."""
        self._switch(self._write_events(self.events().dropDuplicates(["id"])), [])

    def repair_attribution(self) -> None:
        """Rewrite the attribution table with one row per user, the earliest."""
        from eventloom.plans.attribution import earliest_per_user

        load = F.min_by("load_day", "visited_at").alias("load_day")
        loads = self.attribution().groupBy("user_id").agg(load)
        rows = earliest_per_user(self.attribution()).select(*ATTRIBUTION_COLUMNS).join(loads, "user_id")
        rows = rows.select(*ATTRIBUTION_COLUMNS, utc_date("visited_at").alias("visit_day"), "load_day").checkpoint()
        _static(rows, self.path("attribution"), "visit_day", "load_day")

    def link_days(self, days: list[dt.date] | None = None) -> None:
        """Store the links of these days' events, or of all days."""
        events = self.events()
        if days is None:
            _static(sequence.link_within_days(events).hint("rebalance", "day"), self.path("event_sequence"), "day")
            return
        links = sequence.link_within_days(events.where(F.col("day").isin([F.lit(d) for d in days]))).checkpoint()
        for day in days:
            self.replace_day_folder("event_sequence", links.where(F.col("day") == F.lit(day)), day)

    def mark_done(self, day: dt.date) -> None:
        row = self.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), day)], RUNS_SCHEMA)
        _dynamic(row, self.path("_runs"), "day")
