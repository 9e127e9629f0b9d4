"""Ingestion of saved source pages into staged 12-column event batches.

Steps: unwrap the records of each distinct page, lower-case field names,
conform to the event columns, parse the creation time, normalise the JSON
columns, keep the requested UTC day and name the source for storage.
Nothing in this path shuffles except the page de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import in_day, is_valid_json, normalize_json, parse_instant, slugify, utc_date
from eventloom.schemas import APP_SOURCE, EVENT_COLUMNS, JSON_COLUMNS, WEB_SOURCE
from eventloom.sources import read_table, unwrap_pages
from eventloom.sources.pages import PAGE_KEY, page_summaries

# Fields a record needs to be loadable; App events also need event_type.
REQUIRED_FIELDS = ["id", "ip_address", "device_id", "uuid"]


def conform(records: DataFrame, columns=EVENT_COLUMNS) -> DataFrame:
    """Add one text column per event column from the record's fields (null when absent)."""
    return records.select("*", *[F.col("fields")[c].alias(c) for c in columns])


def stage(records: DataFrame, *, lenient: bool = True, compat: bool = False) -> DataFrame:
    """Staged event rows of the records that fall inside their requested day.

    JSON columns keep the same value in canonical form; with ``lenient`` text
    that is not valid JSON is kept unchanged, otherwise it becomes null (the
    caller is expected to have failed the batch before). ``compat`` applies
    the legacy extraction window, which excludes an event at exactly
    midnight.
    """
    conformed = conform(records)
    created = parse_instant(F.col("created_at"))
    cols = []
    for c in EVENT_COLUMNS:
        if c == "created_at":
            cols.append(created.alias(c))
        elif c in JSON_COLUMNS:
            norm = normalize_json(F.col(c))
            cols.append((F.coalesce(norm, F.col(c)) if lenient else norm).alias(c))
        else:
            cols.append(F.col(c))
    staged = conformed.select(
        slugify(F.col("source_table")).alias("source"),
        F.col("request_day").alias("day"),
        *cols,
    )
    return staged.where(in_day(F.col("created_at"), F.col("day"), strict_start=compat))


def load_rule_breaks(records: DataFrame) -> DataFrame:
    """Add ``reasons``: the load rules a record breaks (empty when it is loadable).

    * ``bad_json``: metadata or event_properties present but not valid JSON;
    * ``bad_time``: created_at null, absent or not an ISO 8601 instant;
    * ``outside_day``: created_at outside the requested UTC day;
    * ``missing_required``: id, ip_address, device_id or uuid absent or null,
      or event_type for App events.
    """
    f = F.col("fields")
    created = parse_instant(f["created_at"])
    bad_json = F.lit(False)
    for c in JSON_COLUMNS:
        bad_json = bad_json | F.coalesce(~is_valid_json(f[c]), F.lit(False))
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | f[c].isNull()
    missing = missing | ((F.col("source_table") == APP_SOURCE) & f["event_type"].isNull())
    reasons = F.array(
        F.when(bad_json, F.lit("bad_json")),
        F.when(created.isNull(), F.lit("bad_time")),
        F.when(created.isNotNull() & ~in_day(created, F.col("request_day")), F.lit("outside_day")),
        F.when(missing, F.lit("missing_required")),
    )
    return records.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def quarantine(records: DataFrame) -> DataFrame:
    """One row per record occurrence and broken load rule, with the rule as ``reason``."""
    return load_rule_breaks(records).select(
        "source_table", "request_day", "record_id", F.explode_outer("reasons").alias("reason")
    ).where(F.col("reason").isNotNull())


def cursor_report(pages: DataFrame) -> DataFrame:
    """Per (source_table, request_day): page and record counts and whether the cursor chain is complete."""
    p = page_summaries(pages).withColumnRenamed("n_records", "n_rec")
    nxt = p.select(
        "source_table",
        "request_day",
        (F.col("page_no") - 1).alias("page_no"),
        F.col("request_offset").alias("_succ_offset"),
        F.lit(True).alias("_has_succ"),
    )
    linked = p.join(nxt, ["source_table", "request_day", "page_no"], "left")
    link_ok = F.when(
        F.col("next_offset").isNull(), F.col("_has_succ").isNull()
    ).otherwise(F.coalesce(F.col("_succ_offset") == F.col("next_offset"), F.lit(False)))
    first_ok = F.when(F.col("page_no") == 1, F.col("request_offset").isNull()).otherwise(F.lit(True))
    g = linked.groupBy("source_table", "request_day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("page_no").alias("_n_numbers"),
        F.min("page_no").alias("_min_no"),
        F.max("page_no").alias("_max_no"),
        F.bool_and(link_ok & first_ok).alias("_links_ok"),
    )
    # The successor join can repeat a page when two pages share a number;
    # such a day is incomplete, and its counts are taken before the join.
    counts = p.groupBy("source_table", "request_day").agg(
        F.count(F.lit(1)).alias("n_pages_"),
        F.sum("n_rec").cast("long").alias("n_records"),
        (F.sum("n_copies") - F.count(F.lit(1))).cast("long").alias("n_refetched"),
    )
    complete = (
        F.col("_links_ok")
        & (F.col("_min_no") == 1)
        & (F.col("_max_no") == F.col("n_pages_"))
        & (F.col("_n_numbers") == F.col("n_pages_"))
        & (F.col("_rows") == F.col("n_pages_"))
    )
    return counts.join(g, ["source_table", "request_day"]).select(
        "source_table",
        "request_day",
        F.col("n_pages_").alias("n_pages"),
        "n_records",
        "n_refetched",
        complete.alias("complete"),
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not saved although a saved page names them as the next one, and first pages that are not saved.

    Every fetch of a day gets offsets of its own from the source, so a day that was fetched again has several chains of pages,
    and no page is missing when all of them go on to their ends. Returns the key columns of the missing pages.
    """
    saved = page_summaries(pages)
    named = saved.where(F.col("next_offset").isNotNull()).select(
        "source_table", "request_day", (F.col("page_no") + 1).alias("page_no"), F.col("next_offset").alias("request_offset")
    )
    first = saved.select("source_table", "request_day", F.lit(1).alias("page_no"), F.lit(None).cast("string").alias("request_offset"))
    due, found = named.unionByName(first).distinct().alias("due"), saved.alias("found")
    same = [F.col(f"due.{c}").eqNullSafe(F.col(f"found.{c}")) for c in PAGE_KEY]
    return due.join(found, same, "left_anti")


def record_counts(pages: DataFrame, sources=(APP_SOURCE, WEB_SOURCE)) -> DataFrame:
    """Record occurrences per expected (source_table, request_day), 0 for a pair without pages.

    Expected pairs are the configured sources on every requested day, plus
    any other source present.
    """
    per_pair = page_summaries(pages).groupBy("source_table", "request_day").agg(
        F.sum("n_records").cast("long").alias("n_records")
    )
    days = pages.select("request_day").distinct()
    expected = days.select(
        F.explode(F.array(*[F.lit(s) for s in sources])).alias("source_table"), "request_day"
    ).unionByName(pages.select("source_table", "request_day")).distinct()
    return expected.join(per_pair, ["source_table", "request_day"], "left").select(
        "source_table",
        "request_day",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        (F.coalesce("n_records", F.lit(0)) == 0).alias("empty"),
    )


def missing_fields(records: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected fields that some records of a (source_table, request_day) lack.

    ``expected`` has source_table, column_name and not_null. A field present
    with a JSON null counts as carried.
    """
    per_batch = records.groupBy("source_table", "request_day").agg(F.count(F.lit(1)).alias("_n"))
    carried = (
        records.select("source_table", "request_day", F.explode_outer(F.map_keys("fields")).alias("column_name"))
        .where(F.col("column_name").isNotNull())
        .groupBy("source_table", "request_day", "column_name")
        .agg(F.count(F.lit(1)).alias("_carried"))
    )
    exp = expected.select("source_table", "column_name", "not_null").distinct()
    return (
        per_batch.join(exp, "source_table")
        .join(carried, ["source_table", "request_day", "column_name"], "left")
        .select(
            "source_table",
            "request_day",
            "column_name",
            (F.col("_n") - F.coalesce("_carried", F.lit(0))).cast("long").alias("n_missing"),
            F.col("_carried").isNull().alias("absent"),
            "not_null",
        )
        .where(F.col("n_missing") > 0)
        .select("*", (F.col("absent") & F.col("not_null")).alias("failed"))
        .drop("not_null")
    )


# ---------------------------------------------------------------- jobs


def _records(spark: SparkSession, root: str) -> DataFrame:
    return unwrap_pages(read_table(spark, root, "api_pages"))


def follow_page_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Whether the saved pages of each source table and day form one complete cursor chain."""
    return cursor_report(read_table(spark, root, "api_pages"))


def unwrap_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record occurrence of the saved pages, with lower-cased field names."""
    return _records(spark, root).select("source_table", "request_day", "record_id", "fields")


def normalize_json_columns(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON text of each present metadata/event_properties field, flagging invalid text."""
    r = _records(spark, root)
    cells = r.select(
        "record_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("fields")[c].alias("original")) for c in JSON_COLUMNS])
        ).alias("c"),
    ).select("record_id", "c.*")
    return cells.where(F.col("original").isNotNull()).select(
        "record_id",
        "column_name",
        "original",
        normalize_json("original").alias("normalized"),
        is_valid_json("original").alias("valid"),
    )


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw records projected onto the 12 event columns (as delivered text), plus source and day."""
    return conform(_records(spark, root)).select("source_table", "request_day", *EVENT_COLUMNS)


def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Delivered creation time text, the UTC instant it names and its UTC day."""
    r = _records(spark, root).select("record_id", F.col("fields")["created_at"].alias("created_at_text"))
    ts = parse_instant("created_at_text")
    return r.select("record_id", "created_at_text", ts.alias("created_at")).withColumn(
        "day", utc_date("created_at")
    )


def day_window_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records whose creation time lies in their requested UTC day, midnight included."""
    r = _records(spark, root).select(
        "source_table", "request_day", "record_id", parse_instant(F.col("fields")["created_at"]).alias("created_at")
    )
    return r.where(in_day("created_at", "request_day"))


def slugify_source_names(spark: SparkSession, root: str) -> DataFrame:
    """Storage name of each source table."""
    pages = read_table(spark, root, "api_pages")
    return pages.select("source_table").distinct().select("source_table", slugify("source_table").alias("slug"))


def quarantine_invalid_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that break a load rule, one row per record occurrence and reason."""
    return quarantine(_records(spark, root))


def daily_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined record occurrences per source table, requested day and reason."""
    broken = quarantine_invalid_records(spark, root)
    return broken.groupBy("source_table", "request_day", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def ingest_source_pages(spark: SparkSession, root: str) -> DataFrame:
    """Staged 12-column batches of every source table and requested day of the saved pages."""
    return stage(_records(spark, root), lenient=True)


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Whether each expected source table and day has at least one record."""
    return record_counts(read_table(spark, root, "api_pages"))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Expected source columns missing from raw records, before conforming."""
    expected = read_table(spark, root, "source_columns")
    return missing_fields(_records(spark, root), expected)
