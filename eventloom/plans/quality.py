"""Data-quality reports over staged batches and stored tables.

Every report is one or two aggregations; only the (small) report reaches the
driver when a run decides whether to stop.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import is_web, slugify, utc_date
from eventloom.operators import null_counts, repeated_keys
from eventloom.plans.events import union_staged
from eventloom.plans.sequence import sequence
from eventloom.schemas import APP_SLUG, ATTRIBUTION_COLUMNS, EVENT_COLUMNS, EVENT_NOT_NULL, WEB_SLUG
from eventloom.sources import read_table


def not_null_report(events: DataFrame) -> DataFrame:
    """Nulls per declared not-null column; web rows may lack event_type."""
    counts = null_counts(events, EVENT_NOT_NULL, extra={"n_null_web": is_web()})
    failed = F.when(
        F.col("column_name") == "event_type", (F.col("n_null") - F.col("n_null_web")) > 0
    ).otherwise(F.col("n_null") > 0)
    return counts.select("column_name", "n_null", "n_null_web", failed.alias("failed"))


def batch_report(staged: DataFrame, expected: DataFrame, sources=(APP_SLUG, WEB_SLUG)) -> DataFrame:
    """Checks per (source, day) of staged batches.

    ``staged`` has the event columns, ``day`` and ``source`` (storage name);
    ``expected`` has source (storage name), column_name and not_null. Every
    day present is checked for every configured source. One aggregation
    counts rows and non-null values of all columns per batch (a few rows per
    day); a second finds repeated ids. Everything after those two runs on
    the small per-batch rows.
    """
    counts = staged.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in EVENT_COLUMNS]
    )
    pairs = counts.select("day").distinct().select(
        F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"), "day"
    )
    batches = pairs.join(counts, ["source", "day"], "left").select(
        "source",
        "day",
        F.coalesce("_rows", F.lit(0)).alias("_rows"),
        F.map_from_arrays(
            F.array(*[F.lit(c) for c in EVENT_COLUMNS]),
            F.array(*[F.coalesce(f"_nn_{c}", F.lit(0)) for c in EVENT_COLUMNS]),
        ).alias("_nn"),
    )
    rows_check = batches.select(
        "source",
        "day",
        F.lit("rows").alias("check"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("_rows").cast("long").alias("value"),
        (F.col("_rows") == 0).alias("failed"),
    )
    exp = expected.select("source", "column_name", "not_null").distinct()
    per_col = batches.join(exp, "source").select(
        "source", "day", "column_name", "not_null", "_rows",
        F.coalesce(F.col("_nn")[F.col("column_name")], F.lit(0)).alias("_nn"),
    )
    absent = per_col.where(F.col("_nn") == 0).select(
        "source", "day", F.lit("absent_column").alias("check"), "column_name",
        F.lit(0).cast("long").alias("value"), F.col("not_null").alias("failed"),
    )
    nulls = per_col.where(F.col("not_null") & (F.col("_rows") - F.col("_nn") > 0)).select(
        "source", "day", F.lit("null_values").alias("check"), "column_name",
        (F.col("_rows") - F.col("_nn")).cast("long").alias("value"), F.lit(True).alias("failed"),
    )
    repeated = (
        staged.where(F.col("id").isNotNull())
        .groupBy("source", "day", "id")
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .groupBy("source", "day")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(
            "source", "day", F.lit("repeated_id").alias("check"), F.lit("id").alias("column_name"),
            F.col("value").cast("long").alias("value"), F.lit(False).alias("failed"),
        )
    )
    return rows_check.unionByName(absent).unionByName(nulls).unionByName(repeated)


def expected_columns(source_columns: DataFrame) -> DataFrame:
    """Expected columns keyed by storage name of the source."""
    return source_columns.select(
        slugify("source_table").alias("source"), "column_name", "not_null", "column_pos"
    )


def key_report(events: DataFrame, attribution: DataFrame, metrics: DataFrame) -> DataFrame:
    """Key values occurring in more than one row of the three keyed tables."""
    ev = repeated_keys(events.select(*EVENT_COLUMNS), "id", EVENT_COLUMNS).select(
        F.lit("event").alias("table_name"), F.col("id").alias("key_value"), "n_rows", "n_variants"
    )
    at = repeated_keys(attribution.select(*ATTRIBUTION_COLUMNS), "user_id", ATTRIBUTION_COLUMNS).select(
        F.lit("attribution").alias("table_name"), F.col("user_id").alias("key_value"), "n_rows", "n_variants"
    )
    m = metrics.select(F.date_format("date", "yyyy-MM-dd").alias("_key"), "date", "nb_app_events", "nb_web_events")
    mt = repeated_keys(m, "_key", ["_key", "nb_app_events", "nb_web_events"]).select(
        F.lit("event_metrics").alias("table_name"), F.col("_key").alias("key_value"), "n_rows", "n_variants"
    )
    return ev.unionByName(at).unionByName(mt).withColumnRenamed("n_variants", "n_distinct_rows")


#: Columns that may not be null in each output table, and its primary key.
DECLARED = {
    "event": (["id", "created_at", "ip_address", "device_id", "uuid", "event_type"], "id"),
    "event_sequence": (["id", "user_id"], "id"),
    "event_metrics": (["date", "nb_app_events", "nb_web_events"], "date"),
    "attribution": (["user_id", "visited_at"], "user_id"),
}


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared not-null and primary-key rule of the output tables, one aggregate for each table.

    A primary key is broken by each row beyond the first of a non-null value.
    """
    reports = []
    for name, (columns, key) in DECLARED.items():
        rules = [("not_null", c, F.count_if(F.col(c).isNull())) for c in columns]
        rules.append(("primary_key", key, F.count(key) - F.count_distinct(key)))
        counts = tables[name].agg(F.count(F.lit(1)).alias("n_rows"), *[n.alias(f"n{k}") for k, (_, _, n) in enumerate(rules)])
        rows = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"n{k}").alias("n_violations")) for k, (rule, c, _) in enumerate(rules)]
        reports.append(counts.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("r"), "n_rows").select("table_name", "r.rule", "r.column_name", "n_rows", "r.n_violations"))
    return functools.reduce(DataFrame.unionByName, reports)


def key_conflicts(events: DataFrame, staged: DataFrame) -> DataFrame:
    """Ids that would stand in the event table more than once after loading only that day's batch.

    ``n_batch`` counts the id's rows in the batch, ``n_stored`` those that the load would keep, which lie outside the day.
    """
    batch = staged.where(F.col("id").isNotNull()).groupBy("day", "id").agg(F.count(F.lit(1)).alias("n_batch"))
    stored = events.groupBy("id", utc_date("created_at").alias("stored_day")).agg(F.count(F.lit(1)).alias("n"))
    kept = F.coalesce(F.sum(F.when(F.col("stored_day") != F.col("day"), F.col("n"))), F.lit(0))
    found = batch.join(stored, "id", "left").groupBy("day", "id").agg(F.first("n_batch").alias("n_batch"), kept.alias("n_stored"))
    return found.where(F.col("n_batch") + F.col("n_stored") > 1)


# ---------------------------------------------------------------- jobs


def check_declared_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the not-null and primary-key rules of the event, sequence, metrics and attribution tables."""
    events = read_table(spark, root, "event_store")
    return constraint_report(
        {
            "event": events,
            "event_sequence": sequence(events),
            "event_metrics": read_table(spark, root, "metrics_store"),
            "attribution": read_table(spark, root, "attribution_store"),
        }
    )


def preload_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that would break the event table's primary key, for each staged day loaded on its own."""
    staged = union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"))
    return key_conflicts(read_table(spark, root, "event_store"), staged)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each column the stored event table declares not null."""
    return not_null_report(read_table(spark, root, "event_store"))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values of the event, attribution and metrics tables."""
    return key_report(
        read_table(spark, root, "event_store"),
        read_table(spark, root, "attribution_store"),
        read_table(spark, root, "metrics_store"),
    )


def report_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by more than one stored row: exact repeats or conflicting variants."""
    r = repeated_keys(read_table(spark, root, "event_store").select(*EVENT_COLUMNS), "id", EVENT_COLUMNS)
    kind = F.when(F.col("n_variants") == 1, "repeat").otherwise("conflict")
    return r.select("id", "n_rows", "n_variants", kind.alias("kind"))


def validate_staged_batch(spark: SparkSession, root: str) -> DataFrame:
    """Quality report on the staged app and web batches, per source and day."""
    staged = union_staged(read_table(spark, root, "app_staged"), read_table(spark, root, "web_staged"), with_source=True)
    return batch_report(staged, expected_columns(read_table(spark, root, "source_columns")))
