"""Plain-Python statements of the tag and attribution rules, row by row.

They are slow and single-process on purpose: the tests use them as an
independent check of the Spark jobs on small tables.
"""

import json
import re
import urllib.parse

MASK = re.compile(r"(?<!\w)utm_\w+=")
BREAK = re.compile(r"&(?=\w+=)")
KEY = re.compile(r"utm_\w+")


def page_search(metadata):
    """(page_search, has_key) of a metadata JSON text."""
    if metadata is None:
        return None, False
    try:
        obj = json.loads(metadata)
    except ValueError:
        return None, False
    if not isinstance(obj, dict) or "page_search" not in obj:
        return None, False
    v = obj["page_search"]
    return (v if isinstance(v, str) else None), True


def utm_tags(ps):
    """[(pos, tag, value)] of a query string, or None when it mentions no tag assignment."""
    if ps is None or not MASK.search(ps):
        return None
    rest = re.sub(r"^\?", "", ps, count=1)
    out, seen = [], set()
    for pos, piece in enumerate(BREAK.split(rest), 1):
        key, _, value = piece.partition("=")
        if KEY.fullmatch(key) and key not in seen:
            seen.add(key)
            out.append((pos, key, urllib.parse.unquote(value)))
    return out


def meta_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def campaign_tags(metadata):
    """Tags qualifying a visit: query-string tags, plus metadata 'utm*' members (query string wins)."""
    ps, _ = page_search(metadata)
    q = {t: v for _, t, v in (utm_tags(ps) or [])}
    m = {}
    if metadata is not None:
        try:
            obj = json.loads(metadata)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            m = {k: meta_text(v) for k, v in obj.items() if k.startswith("utm") and v is not None}
    m.update(q)
    return m


def is_app(row):
    return row["device_type"] is not None or row["platform"] is not None or row["event_properties"] is not None
