"""The daily run and backfills over a :class:`~eventloom.plans.storage.Warehouse`.

A daily run for day D: stage both sources (from saved pages, quarantining
records that break a load rule, or from already staged batches), check the
batches, parse web events, replace D in the event table, upsert the metrics
of every touched date, add D's new attributions, refresh the sequence table,
and finally record D as completed. A backfill runs the days in ascending
order and skips days already recorded, so a stopped backfill restarted with
the same arguments finishes with the same tables as an uninterrupted one: a
half-finished day is simply run again, and every step replaces exactly the
partitions it owns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import slugify
from eventloom.plans import attribution as attr
from eventloom.plans import ingest, metrics, quality, web
from eventloom.plans.events import union_staged
from eventloom.plans.storage import Warehouse, scratch_root
from eventloom.schemas import APP_SLUG, EVENT_COLUMNS, WEB_SLUG
from eventloom.sources import read_table, unwrap_pages


class BatchCheckFailed(RuntimeError):
    """A staged batch failed a blocking quality check."""


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run (used to exercise restarts)."""


def stage_from_pages(
    wh: Warehouse,
    pages: DataFrame,
    day: dt.date,
    *,
    allow_empty: bool = False,
    lenient: bool = True,
    source_columns: DataFrame | None = None,
) -> DataFrame:
    """Stage the saved pages of ``day``; broken records go to the quarantine table.

    With ``source_columns`` (source_table, column_name, not_null) the raw
    records are first checked for expected fields: the report goes to
    ``required_columns/day=D`` and a required field that no record of a
    source carries stops the run. Without ``allow_empty`` a source table with
    no record that day stops it too, and so does a page that another one names
    as the next but that isn't saved; a day may have been fetched several
    times. A record that breaks a load rule, invalid JSON among them,
    is quarantined with its reasons and isn't staged; when ``lenient`` is
    false, invalid JSON stops the run before anything is staged.
    """
    missing = ingest.missing_pages(pages.where(F.col("request_day") == F.lit(day))).select("source_table").distinct().collect()
    if missing:
        raise BatchCheckFailed(f"pages missing on {day}: {sorted(r.source_table for r in missing)}")
    records = ingest.load_rule_breaks(unwrap_pages(pages.where(F.col("request_day") == F.lit(day)))).checkpoint()
    if source_columns is not None:
        report = ingest.missing_fields(records, source_columns).withColumn("source", slugify("source_table"))
        wh.replace_day_folder("required_columns", report.drop("request_day"), day, "source")
        failed = report.where("failed").select("source_table", "column_name").collect()
        if failed:
            raise BatchCheckFailed(f"required fields absent on {day}: {[tuple(r) for r in failed]}")
    bad = records.select(
        slugify("source_table").alias("source"),
        F.col("request_day").alias("day"),
        "record_id",
        F.explode_outer("reasons").alias("reason"),
    ).where(F.col("reason").isNotNull())
    wh.replace_day_folder("quarantine", bad, day, "source")
    if not lenient:
        invalid = records.where(F.array_contains("reasons", "bad_json")).count()
        if invalid:
            raise BatchCheckFailed(f"invalid JSON on {day} in {invalid} records; {wh.path('quarantine')} names them")
    clean = records.where(F.size("reasons") == 0).drop("reasons")
    staged = ingest.stage(clean, lenient=True)
    if not allow_empty:
        counts = {r.source_table: r.n_records for r in ingest.record_counts(pages.where(F.col("request_day") == F.lit(day))).collect()}
        empty = [s for s, n in counts.items() if n == 0]
        if empty:
            raise BatchCheckFailed(f"no records for {empty} on {day}")
    wh.replace_staged_day(staged, day)
    return wh.staged().where(F.col("day") == F.lit(day))


def check_batch(wh: Warehouse, staged: DataFrame, expected: DataFrame, day: dt.date, *, stop_on_failure: bool) -> None:
    """Write the quality report beside the batch; raise when a check failed and stopping is asked for."""
    report = quality.batch_report(staged, expected).checkpoint()
    wh.replace_day_folder("validation", report, day, "source")
    if stop_on_failure:
        failed = report.where("failed").select("source", "check", "column_name").collect()
        if failed:
            raise BatchCheckFailed(f"batch checks failed on {day}: {[tuple(r) for r in failed]}")


def load_pages(wh: Warehouse, pages: DataFrame, source_columns: DataFrame, *, lenient: bool = True) -> DataFrame:
    """Load every requested day of the saved pages into the event table, each as one unit; returns what became of the days.

    Missing fields are reported in ``required_columns/`` before the records are conformed, and records that break a load rule go to
    ``quarantine/`` with their reasons. A day is loaded when both sources have a row left; otherwise its stored rows stay. When
    ``lenient`` is false, invalid JSON anywhere stops the run before any load.

    The result, also written to ``loads/``, has day, loaded and reason (null for a loaded day).
    """
    records = ingest.load_rule_breaks(unwrap_pages(pages)).checkpoint()
    invalid = 0 if lenient else records.where(F.array_contains("reasons", "bad_json")).count()
    if invalid:
        raise BatchCheckFailed(f"invalid JSON in {invalid} records; nothing was loaded")
    missing = ingest.missing_fields(records, source_columns).withColumn("source", slugify("source_table")).checkpoint()
    bad = records.select("request_day", slugify("source_table").alias("source"), "record_id", F.explode_outer("reasons").alias("reason")).where(F.col("reason").isNotNull())
    staged = ingest.stage(records.where(F.size("reasons") == 0)).checkpoint()
    found = {(r.day, r.source) for r in staged.select("day", "source").distinct().collect()}
    outcomes = []
    for day in sorted(r.request_day for r in pages.select("request_day").distinct().collect()):
        of_day = F.col("request_day") == F.lit(day)
        wh.replace_day_folder("required_columns", missing.where(of_day).drop("request_day"), day, "source")
        wh.replace_day_folder("quarantine", bad.where(of_day).drop("request_day"), day, "source")
        lacking = [s for s in (APP_SLUG, WEB_SLUG) if (day, s) not in found]
        if not lacking:
            wh.replace_event_day(staged.where(F.col("day") == F.lit(day)), day)
        outcomes.append((day, not lacking, f"no loadable rows from {' and '.join(lacking)}" if lacking else None))
        report = wh.spark.createDataFrame(outcomes[-1:], "day date, loaded boolean, reason string")
        wh.replace_day_folder("loads", report, day)
    return wh.spark.createDataFrame(outcomes, "day date, loaded boolean, reason string")


def run_staged_day(
    wh: Warehouse,
    staged_day: DataFrame,
    day: dt.date,
    *,
    stop: Callable[[str], None] | None = None,
) -> None:
    """Steps of the daily run after staging: parse, load, metrics, attribution, sequence, mark done.

    ``stop`` is called after each step.
    """
    stop = stop or (lambda step: None)
    web_day = staged_day.where(F.col("source") == WEB_SLUG)
    parsed = web.enrich(web_day.select(*EVENT_COLUMNS, "day")).select(*EVENT_COLUMNS, "day", "meta", web.tag_map().alias("utm"))
    wh.replace_day_folder("web_parsed", parsed, day)
    stop("parsed")
    touched = wh.replace_event_day(staged_day.select(*EVENT_COLUMNS), day, stop=stop)
    stop("events")
    ev = wh.events().where(F.col("day").isin([F.lit(d) for d in touched]))
    wh.replace_metrics(metrics.daily_counts(ev), touched)
    stop("metrics")
    history = wh.attribution().where(F.col("visit_day") <= F.lit(day))
    new = attr.new_attributions(web_day, history, day)
    wh.replace_attribution_day(new, day)
    stop("attribution")
    wh.link_days(touched)
    wh.mark_done(day)


def backfill(
    wh: Warehouse,
    staged: DataFrame,
    days: Iterable[dt.date],
    *,
    expected: DataFrame | None = None,
    stop_on_failure: bool = True,
    stop: Callable[[str], None] | None = None,
) -> None:
    """Run already staged days in ascending order, skipping completed ones.

    With ``expected`` (see :func:`check_batch`) each batch is checked before it is loaded, and a failed check stops the run unless
    ``stop_on_failure`` is false.
    """
    done = wh.done_days()
    for day in sorted(set(days)):
        if day in done:
            continue
        batch = staged.where(F.col("day") == F.lit(day)).checkpoint()
        wh.replace_staged_day(batch, day)
        if expected is not None:
            check_batch(wh, batch, expected, day, stop_on_failure=stop_on_failure)
        run_staged_day(wh, wh.staged().where(F.col("day") == F.lit(day)), day, stop=stop)
        if stop:
            stop(f"done {day}")


def seeded_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """A new warehouse in the scratch area seeded with the stored tables under ``root``."""
    wh = Warehouse(spark, scratch_root(spark, name))
    wh.import_tables(
        read_table(spark, root, "event_store"),
        read_table(spark, root, "attribution_store"),
        read_table(spark, root, "metrics_store"),
    )
    wh.link_days()
    return wh


def staged_days(staged: DataFrame) -> list[dt.date]:
    return sorted(r.day for r in staged.select("day").distinct().collect())


def _public_attribution(wh: Warehouse) -> DataFrame:
    return wh.attribution().drop("visit_day", "load_day")


# ---------------------------------------------------------------- jobs


def staged_roundtrip(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 4, 20)) -> DataFrame:
    """Write both staged sources partitioned by source and day, then read one day back."""
    wh = Warehouse(spark, scratch_root(spark, "staged-roundtrip"))
    wh.write_staged(union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"), with_source=True))
    back = wh.staged().where(F.col("day") == F.lit(day))
    return back.select(*EVENT_COLUMNS, "day", "source")


def run_day(spark: SparkSession, root: str) -> DataFrame:
    """One daily run for the first day of the saved pages; returns row counts of the tables after it.

    The warehouse is seeded with the stored tables and their sequence; the
    day then rewrites only the links of the dates it has rows for.
    """
    pages = read_table(spark, root, "api_pages")
    day = pages.agg(F.min("request_day")).first()[0]
    wh = seeded_warehouse(spark, root, "run-day")
    staged = stage_from_pages(wh, pages, day, source_columns=read_table(spark, root, "source_columns"))
    expected = quality.expected_columns(read_table(spark, root, "source_columns"))
    check_batch(wh, staged, expected, day, stop_on_failure=True)
    run_staged_day(wh, staged, day)
    counts = [
        wh.events().select(F.lit("event").alias("table_name")),
        wh.sequence().select(F.lit("event_sequence").alias("table_name")),
        wh.metrics().select(F.lit("event_metrics").alias("table_name")),
        wh.attribution().select(F.lit("attribution").alias("table_name")),
        wh.staged().select(F.lit("staged").alias("table_name")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("day", F.lit(day))


def load_source_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored event table after loading every day of the saved pages that both sources have rows for."""
    wh = Warehouse(spark, scratch_root(spark, "load-pages"))
    wh.import_events(read_table(spark, root, "event_store"))
    load_pages(wh, read_table(spark, root, "api_pages"), read_table(spark, root, "source_columns"))
    return wh.events().select(*EVENT_COLUMNS)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def backfill_range(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The attribution table after running every day from ``start`` to ``end`` in ascending order.

    They default to the first and last staged day. A day without staged rows is run too and empties what was stored for it.
    """
    staged = union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"), with_source=True)
    wh = seeded_warehouse(spark, root, "backfill")
    known = staged_days(staged)
    if known or (start and end):
        expected = quality.expected_columns(read_table(spark, root, "source_columns"))
        backfill(wh, staged, date_range(start or known[0], end or known[-1]), expected=expected, stop_on_failure=False)
    return _public_attribution(wh)


def resume_backfill(spark: SparkSession, root: str, stop_at: str = "attribution", stop_on_call: int = 4) -> DataFrame:
    """A backfill interrupted in the middle of a day and restarted; returns the final attribution table."""
    staged = union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"), with_source=True)
    days = staged_days(staged)
    wh = seeded_warehouse(spark, root, "resume")
    calls = {"n": 0}

    def stop(step: str) -> None:
        if step == stop_at:
            calls["n"] += 1
            if calls["n"] == stop_on_call:
                raise StopRequested(step)

    try:
        backfill(wh, staged, days, stop=stop)
    except StopRequested:
        pass
    backfill(wh, staged, days)
    return _public_attribution(wh)
