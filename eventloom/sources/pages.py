"""Saved responses of the paged record source.

Each row of a pages table is one fetched page: ``source_table``,
``request_day``, ``page_no``, ``request_offset`` (null for the first page) and
the JSON ``body`` ``{"records": [{"id", "createdTime", "fields": {...}}], "offset"}``.
A page fetched twice has a new ``page_id`` but the same
``(source_table, request_day, page_no, request_offset)`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["source_table", "request_day", "page_no", "request_offset"]

BODY_SCHEMA = (
    "struct<records: array<struct<id: string, createdTime: string, "
    "fields: map<string, string>>>, offset: string>"
)

#: Repeated fetches that may be broadcast by their ids (8 bytes each).
MOST_REPEATS = 1_000_000

_ENTRIES = "array<struct<key:string,value:string>>"


def distinct_pages(pages: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The pages without repeated fetches: of each page key the row with the smallest page_id, which tells pages apart.

    Only keys and ids are shuffled to find the repeats. Up to ``most_repeats`` of them are broadcast, so page bodies stay where
    they are; more are removed by an ordinary join.
    """
    first = F.min("page_id").over(Window.partitionBy(*PAGE_KEY))
    repeats = pages.select(*PAGE_KEY, "page_id").withColumn("first", first).where("page_id > first").select("page_id")
    if repeats.limit(most_repeats + 1).count() <= most_repeats:
        repeats = F.broadcast(repeats)
    return pages.join(repeats, "page_id", "left_anti")


def page_summaries(pages: DataFrame) -> DataFrame:
    """One row per page key with ``n_copies``, ``n_records`` and ``next_offset`` (no bodies).

    Each stored copy's body is parsed where it is read, so only the small
    per-page summary is shuffled; the copy with the smallest page_id wins.
    """
    body = F.from_json("body", BODY_SCHEMA)
    per_copy = pages.select(
        *PAGE_KEY,
        "page_id",
        F.size(F.coalesce(body["records"], F.array())).alias("n_records"),
        body["offset"].alias("next_offset"),
    )
    best = F.min(F.struct("page_id", "n_records", "next_offset")).alias("_p")
    return per_copy.groupBy(*PAGE_KEY).agg(best, F.count(F.lit(1)).alias("n_copies")).select(
        *PAGE_KEY, "_p.page_id", "_p.n_records", "_p.next_offset", "n_copies"
    )


def lower_keys(fields: Column) -> Column:
    """The map with lower-cased keys; if two keys then coincide the later one wins."""
    entries = F.aggregate(
        F.map_entries(fields),
        F.array().cast(_ENTRIES),
        lambda acc, e: F.concat(
            F.filter(acc, lambda a: a["key"] != F.lower(e["key"])),
            F.array(F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))),
        ),
    )
    lowered = F.transform(F.map_keys(fields), lambda k: F.lower(k))
    distinct = F.size(F.array_distinct(lowered)) == F.size(fields)
    # The quadratic merge only runs when lower-casing makes two names equal.
    return F.when(distinct, F.transform_keys(fields, lambda k, v: F.lower(k))).otherwise(F.map_from_entries(entries))


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per record occurrence of the given pages (no de-duplication).

    Works on streams as well as on tables.
    """
    body = F.from_json("body", BODY_SCHEMA)
    # posexplode_outer plus a filter keeps Catalyst from re-parsing the body in
    # an inferred "non-empty records" filter below this projection.
    return pages.select(
        "source_table", "request_day", "page_no", F.posexplode_outer(body["records"]).alias("_i", "_r")
    ).where(F.col("_i").isNotNull()).select(
        "source_table",
        "request_day",
        "page_no",
        (F.col("_i") + 1).alias("record_pos"),
        F.col("_r.id").alias("record_id"),
        lower_keys(F.col("_r.fields")).alias("fields"),
    )


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per record occurrence of the distinct pages.

    Columns: source_table, request_day, page_no, record_pos (1-based place on
    the page), record_id (envelope id), fields (map from lower-cased field
    name to value text; JSON null stays a null value).
    """
    return explode_records(distinct_pages(pages))
