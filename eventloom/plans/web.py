"""Web events: metadata JSON and campaign (UTM) tags.

``enrich`` adds the parsed metadata map, ``page_search`` and the tag array to
each web event row in one projection: there is no shuffle and no Python in
the plan, so parsing scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import json_object_map, mentions_utm, percent_decode, query_pairs, utc_date, utm_pairs
from eventloom.schemas import EVENT_COLUMNS, TAG_COLUMNS
from eventloom.sources import read_table

_VENTRIES = "array<struct<key:string,value:variant>>"


def may_carry_tags(source: str = "metadata"):
    """Cheap, exact pre-check: can this metadata text carry a campaign tag at all?

    A tag needs the letters 'utm' in a decoded key or in page_search. JSON
    text produces letters either literally or through a \\u escape, so a text
    with neither 'utm' nor '\\u' cannot carry a tag and need not be parsed.
    """
    c = F.col(source)
    return c.contains("utm") | c.contains("\\u")


def string_member(name: str, source: str = "metadata"):
    """A member of the parsed map ``meta``, if it is a JSON string in ``source`` (the map holds numbers as text too)."""
    kind = F.schema_of_variant(F.from_json(F.col(source), f"struct<{name}: variant>")[name])
    return F.when(F.map_contains_key("meta", F.lit(name)) & (kind == "STRING"), F.col("meta")[name])


def with_meta(df: DataFrame, source: str = "metadata", *, only_if=None) -> DataFrame:
    """Add ``meta`` (top-level metadata members as a map), ``page_search`` and ``has_page_search``.

    With ``only_if`` (a boolean Column) rows where it is false get a null map
    without being parsed.
    """
    meta = json_object_map(F.col(source))
    if only_if is not None:
        meta = F.when(only_if, meta)
    has_key = F.coalesce(F.map_contains_key("meta", F.lit("page_search")), F.lit(False))
    return df.withColumn("meta", meta).select("*", string_member("page_search", source).alias("page_search"), has_key.alias("has_page_search"))


def with_tags(df: DataFrame) -> DataFrame:
    """Add ``tags``: the kept campaign tags of ``page_search`` as array<struct<pos, tag, value>>."""
    return df.withColumn("tags", utm_pairs(F.col("page_search")))


def enrich(df: DataFrame, *, only_if=None) -> DataFrame:
    """Web events with ``meta``, ``page_search`` and ``tags`` added (see :func:`with_meta`)."""
    return with_tags(with_meta(df, only_if=only_if))


def tag_map(tags: str = "tags"):
    """The tag array as ``map<tag, decoded value>``."""
    return F.map_from_entries(F.transform(F.col(tags), lambda p: F.struct(p["tag"], p["value"])))


def tags_long(enriched: DataFrame, keep=("id", "day")) -> DataFrame:
    """One row per (event row, kept tag): tag, decoded value and the piece's position.

    ``explode_outer`` plus a filter on its output is used on parsed arrays
    throughout: for a plain ``explode`` Catalyst infers a "non-empty array"
    filter and pushes it below the parsing projection, which parses every
    row twice.
    """
    return (
        enriched.select(*keep, F.explode_outer("tags").alias("t"))
        .where(F.col("t").isNotNull())
        .select(*keep, F.col("t.tag").alias("tag"), F.col("t.value").alias("value"), F.col("t.pos").alias("pos"))
    )


def tags_wide(enriched: DataFrame, keep=("id", "day", "created_at", "user_id")) -> DataFrame:
    """One row per event row with the six standard tags as columns and ``has_tag``."""
    m = enriched.select(*keep, "tags", tag_map().alias("_m"))
    return m.select(
        *keep,
        F.coalesce(F.size("tags") > 0, F.lit(False)).alias("has_tag"),
        *[F.col("_m")[c].alias(c) for c in TAG_COLUMNS],
    )


def metadata_members(df: DataFrame, keep=("id", "day")) -> DataFrame:
    """Top-level members of valid metadata objects: key, value as text and ``is_nested``."""
    parsed = F.from_json(F.col("metadata"), "map<string,variant>")
    last_wins = F.aggregate(
        F.map_entries(parsed),
        F.array().cast(_VENTRIES),
        lambda acc, e: F.concat(F.filter(acc, lambda a: a["key"] != e["key"]), F.array(e)),
    )
    distinct = F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed)
    entries = F.when(distinct, F.map_entries(parsed)).otherwise(last_wins)
    nested = lambda v: F.schema_of_variant(v).startswith("OBJECT") | F.schema_of_variant(v).startswith("ARRAY")
    member = lambda key, value, is_nested: F.struct(key.alias("key"), value.alias("value"), is_nested.alias("is_nested"))
    # Long numbers keep their digits only in the text of the members.
    texts = json_object_map("metadata")
    text = lambda e: F.when(F.schema_of_variant(e["value"]).isin("DOUBLE", "FLOAT"), texts[e["key"]]).otherwise(F.variant_get(e["value"], "$", "string"))
    typed = F.transform(entries, lambda e: member(e["key"], text(e), nested(e["value"])))
    # A name repeated inside a member makes the variants unreadable; the text of the members is still there.
    plain = F.transform(F.map_entries(texts), lambda e: member(e["key"], e["value"], F.coalesce(e["value"].rlike(r"^[\[{]"), F.lit(False))))
    members = F.when(texts.isNotNull(), F.coalesce(typed, plain))
    return df.select(*keep, F.explode_outer(members).alias("m")).where(F.col("m").isNotNull()).select(*keep, "m.key", "m.value", "m.is_nested")


def key_inventory(events: DataFrame) -> DataFrame:
    """Every top-level metadata key of valid metadata objects with row and day counts and clash flags.

    Keys are counted once per row. The first aggregate is per (key, day), so
    a key present in most rows costs one row per day and map task in the
    shuffle; clash detection runs over the distinct keys only.
    """
    keys = events.select(
        utc_date("created_at").alias("_day"),
        F.explode_outer(F.map_keys(json_object_map(F.col("metadata")))).alias("key"),
    ).where(F.col("key").isNotNull())
    per_day = keys.groupBy("key", "_day").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_day.groupBy("key").agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_days"))
    folded = per_key.groupBy(F.lower("key").alias("_lower")).agg(F.count(F.lit(1)).alias("_variants"))
    return per_key.join(folded, F.lower(per_key["key"]) == folded["_lower"]).select(
        "key",
        "n_rows",
        "n_days",
        (F.col("_variants") > 1).alias("case_clash"),
        F.lower("key").isin(EVENT_COLUMNS).alias("column_clash"),
    )


# ---------------------------------------------------------------- jobs


def _web(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_staged")


def parse_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events with their metadata map and UTM tag map."""
    web = _web(spark, root)
    e = enrich(web)
    return e.select(*EVENT_COLUMNS, "day", "meta", tag_map().alias("utm"))


def utm_tags_long(spark: SparkSession, root: str) -> DataFrame:
    """Campaign tags of staged web events, one row per event row and tag."""
    return tags_long(enrich(_web(spark, root)))


def utm_tags_wide(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events with the six standard campaign tags as columns."""
    return tags_wide(enrich(_web(spark, root)))


def utm_mask_filter(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events whose query string mentions a campaign tag assignment."""
    e = with_meta(_web(spark, root))
    # Kept rows come out of a one-element array so that the test stays above
    # the parsing (a plain filter would be pushed below it and parse twice).
    kept = F.explode_outer(F.when(mentions_utm(F.col("page_search")), F.array(F.col("page_search"))))
    return e.select("id", "day", kept.alias("page_search")).where(F.col("page_search").isNotNull())


def _pieces(spark: SparkSession, root: str) -> DataFrame:
    # A null page_search has no pieces; no separate filter, which Catalyst
    # would push below the parsing and evaluate twice.
    e = with_meta(_web(spark, root))
    return e.select("id", F.explode_outer(query_pairs(F.col("page_search"))).alias("p")).where(F.col("p").isNotNull()).select(
        "id", F.col("p.pos").alias("pos"), F.col("p.key").alias("key"), F.col("p.value").alias("value")
    )


def split_query_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every key/raw value piece of staged web query strings."""
    return _pieces(spark, root)


def percent_decode_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw query values and their percent-decoded text."""
    p = _pieces(spark, root).where(F.col("value").isNotNull())
    return p.select("id", "pos", "value", percent_decode(F.col("value")).alias("decoded"))


def extract_page_search(spark: SparkSession, root: str) -> DataFrame:
    """The page_search member of each staged web event's metadata."""
    e = with_meta(_web(spark, root))
    return e.select("id", "day", "page_search", F.col("has_page_search").alias("has_key"))


def metadata_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level metadata keys of stored events with counts and clash flags."""
    return key_inventory(read_table(spark, root, "event_store").select("created_at", "metadata"))


def flatten_metadata_long(spark: SparkSession, root: str) -> DataFrame:
    """Top-level metadata members of staged web events as key/value rows."""
    return metadata_members(_web(spark, root))


def metadata_wide_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged web events with one column per metadata key and per tag seen.

    The key set is discovered with one distributed aggregate (only distinct
    key names reach the driver).
    A metadata key whose lower-cased name equals an event column or a tag
    column, or another key's, is exposed as ``metadata_<key>`` (numbered if
    needed); metadata never renames event columns.
    """
    e = enrich(_web(spark, root)).withColumn("utm", tag_map())
    keys = (
        e.select(F.explode_outer(F.map_keys("meta")).alias("k"))
        .unionByName(e.select(F.explode_outer("tags.tag").alias("k")).withColumn("k", F.concat(F.lit("\u0000"), "k")))
        .where(F.col("k").isNotNull())
        .distinct()
        .collect()
    )
    tag_names = sorted(r.k[1:] for r in keys if r.k.startswith("\u0000"))
    meta_names = sorted(
        (r.k for r in keys if not r.k.startswith("\u0000")), key=lambda k: (k.lower(), k != k.lower(), k)
    )
    taken = {c.lower() for c in [*EVENT_COLUMNS, "day"]} | {t.lower() for t in tag_names}
    cols = [F.col(c) for c in [*EVENT_COLUMNS, "day"]]
    cols += [F.col("utm")[t].alias(t) for t in tag_names]
    for k in meta_names:
        name = k if k.lower() not in taken else f"metadata_{k}"
        n = 2
        while name.lower() in taken:
            name = f"metadata_{k}_{n}"
            n += 1
        taken.add(name.lower())
        cols.append(F.col("meta")[k].alias(name))
    return e.select(*cols)
