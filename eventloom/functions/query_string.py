"""Query strings of web page views: campaign (UTM) tag extraction.

The rules, applied to the ``page_search`` text of a web event:

* A query string is parsed only when it mentions a tag assignment: ``utm_``
  not preceded by a word character and followed by word characters and ``=``.
* One leading ``?`` is removed.
* The text is split at every ``&`` directly followed by word characters and
  ``=``; any other ``&`` stays inside a value.
* Each piece splits at its first ``=`` into key and value.
* Tags are the keys ``utm_`` + word characters (case-sensitive); for a key
  that appears twice the first piece wins. A piece without ``=`` has the
  empty string as value.
* Values are percent-decoded once: ``%XX`` runs are read as UTF-8 (invalid
  sequences become U+FFFD), ``+`` and malformed ``%`` stay as they are.

Word characters are Unicode letters, digits and the underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
# A tag assignment somewhere in the text.
UTM_ASSIGNMENT = rf"(?<!{WORD})utm_{WORD}+="
# Where the query string is cut into pieces.
PAIR_BREAK = rf"&(?={WORD}+=)"
# A kept tag key.
UTM_KEY = rf"^utm_{WORD}+\z"
# A '%' that does not start a two-digit hex escape.
MALFORMED_PERCENT = r"%(?![0-9A-Fa-f]{2})"

_PAIRS = "array<struct<pos:int,key:string,value:string>>"
_NUMBERED = "array<struct<pos:int,kv:array<string>>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_utm(page_search: Column | str) -> Column:
    """True when the text contains a tag assignment; false for null."""
    return F.coalesce(_col(page_search).rlike(UTM_ASSIGNMENT), F.lit(False))


def query_pairs(page_search: Column | str) -> Column:
    """All pieces of a query string as ``array<struct<pos, key, value>>``.

    ``pos`` is 1-based; ``value`` is null when the piece has no ``=``. Values
    are not decoded. An empty text (after removing one leading '?') has no
    pieces; a null text gives null.
    """
    rest = F.regexp_replace(_col(page_search), r"^\?", "")
    pieces = F.split(rest, PAIR_BREAK, -1)
    pairs = F.transform(
        pieces,
        lambda piece, i: F.struct(
            (i + 1).alias("pos"),
            F.get(F.split(piece, "=", 2), 0).alias("key"),
            F.get(F.split(piece, "=", 2), 1).alias("value"),
        ),
    )
    return F.when(rest == "", F.array().cast(_PAIRS)).otherwise(pairs)


def percent_decode(value: Column | str) -> Column:
    """Decode %XX escapes once, as UTF-8; '+' and malformed '%' stay unchanged."""
    v = _col(value)
    escaped = F.regexp_replace(F.regexp_replace(v, MALFORMED_PERCENT, "%25"), r"\+", "%2B")
    return F.when(v.contains("%"), F.url_decode(escaped)).otherwise(v)


def utm_pairs(page_search: Column | str) -> Column:
    """Kept campaign tags of a query string as ``array<struct<pos, tag, value>>``.

    Null when the text does not mention a tag assignment. Values are decoded.
    """
    ps = _col(page_search)
    numbered = F.transform(
        F.split(F.regexp_replace(ps, r"^\?", ""), PAIR_BREAK, -1),
        lambda piece, i: F.struct((i + 1).alias("pos"), F.split(piece, "=", 2).alias("kv")),
    )
    kept = F.filter(numbered, lambda p: F.get(p["kv"], 0).rlike(UTM_KEY))
    first = F.aggregate(
        kept,
        F.array().cast(_NUMBERED),
        lambda acc, p: F.when(
            F.exists(acc, lambda a: F.get(a["kv"], 0) == F.get(p["kv"], 0)), acc
        ).otherwise(F.concat(acc, F.array(p))),
    )
    decoded = F.transform(
        first,
        lambda p: F.struct(
            p["pos"].alias("pos"),
            F.get(p["kv"], 0).alias("tag"),
            percent_decode(F.coalesce(F.get(p["kv"], 1), F.lit(""))).alias("value"),
        ),
    )
    return F.when(mentions_utm(ps), decoded)


def utm_map(page_search: Column | str) -> Column:
    """Campaign tags of a query string as ``map<tag, decoded value>``; null when none."""
    return F.map_from_entries(
        F.transform(utm_pairs(page_search), lambda p: F.struct(p["tag"], p["value"]))
    )


def campaign_tags(utm: Column | str, meta: Column | str) -> Column:
    """Tags that qualify a visit: query-string tags plus metadata keys starting with 'utm'.

    Metadata members count only with a non-null value; on a clash the query
    string wins. Both inputs are maps (null allowed); the result is never null.
    """
    empty = F.create_map().cast("map<string,string>")
    q = F.coalesce(_col(utm), empty)
    m = F.map_filter(
        F.coalesce(_col(meta), empty),
        lambda k, v: k.startswith("utm") & v.isNotNull() & ~F.map_contains_key(q, k),
    )
    return F.map_concat(m, q)
