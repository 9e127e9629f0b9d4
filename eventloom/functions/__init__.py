"""Column-level functions: every function takes and returns Spark Columns.

They are built only from Spark's own expressions, so they run inside the JVM
and inside whole-stage code generation where Spark supports it.
"""

from eventloom.functions.events import event_kind, is_app, is_web, utc_date, day_start, in_day
from eventloom.functions.jsontext import json_object_map, json_field, normalize_json, is_valid_json
from eventloom.functions.query_string import (
    mentions_utm,
    query_pairs,
    percent_decode,
    utm_pairs,
    utm_map,
    campaign_tags,
)
from eventloom.functions.text import slugify
from eventloom.functions.timeparse import parse_instant

__all__ = [
    "event_kind",
    "is_app",
    "is_web",
    "utc_date",
    "day_start",
    "in_day",
    "json_object_map",
    "json_field",
    "normalize_json",
    "is_valid_json",
    "mentions_utm",
    "query_pairs",
    "percent_decode",
    "utm_pairs",
    "utm_map",
    "campaign_tags",
    "slugify",
    "parse_instant",
]
