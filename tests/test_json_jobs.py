"""JSON-handling jobs against Python's own JSON reading of the same tables."""

import json

import pandas as pd
import pytest

from eventloom.plans import ingest, web
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def strict_loads(text):
    """json.loads that also rejects duplicate keys and NaN/Infinity."""

    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(kv)

    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=bad_constant)


def members(text):
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_flatten_metadata_long(spark, dataset):
    folder = data_dir(dataset)
    pdf = pd.read_parquet(f"{folder}/web_staged.parquet")
    expected = []
    for r in pdf.itertuples():
        obj = members(r.metadata)
        for k, v in (obj or {}).items():
            nested = isinstance(v, (dict, list))
            text = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            expected.append((r.id, r.day, k, json.loads(text) if nested else text, nested))
    got = [
        (r.id, r.day, r.key, json.loads(r.value) if r.is_nested else r.value, r.is_nested)
        for r in web.flatten_metadata_long(spark, folder).collect()
    ]
    norm = lambda rows: [(a, b, c, json.dumps(d, sort_keys=True) if e else d, e) for a, b, c, d, e in rows]
    assert_same_rows(norm(got), norm(expected))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_normalize_json_columns(spark, dataset):
    folder = data_dir(dataset)
    rows = ingest.normalize_json_columns(spark, folder).collect()
    assert rows
    for r in rows:
        try:
            value = strict_loads(r.original)
            valid = True
        except ValueError:
            valid = False
        assert r.valid == valid, r.original
        if valid:
            assert json.loads(r.normalized) == value
        else:
            assert r.normalized is None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_ingest_keeps_values_and_window(spark, dataset):
    folder = data_dir(dataset)
    staged = ingest.ingest_source_pages(spark, folder).collect()
    conformed = ingest.conform_schema(spark, folder)
    kept = ingest.day_window_filter(spark, folder)
    assert len(staged) == kept.count()
    # The JSON columns hold the delivered value (or the delivered text when it is not JSON).
    delivered = {}
    for r in conformed.collect():
        delivered.setdefault(r.id, []).append((r.metadata, r.event_properties))
    for r in staged:
        options = delivered[r.id]
        assert any(_same_json(r.metadata, m) and _same_json(r.event_properties, e) for m, e in options), r.id


def _same_json(stored, original):
    if original is None or stored is None:
        return stored is original
    try:
        return json.loads(stored) == strict_loads(original)
    except ValueError:
        return stored == original


def test_members_keep_the_last_repeated_key(spark):
    rows = [("e1", '{"a": 1, "b": {"c": 2}, "a": "x"}'), ("e2", '{"s": "t", "n": null}'), ("e3", "[1]")]
    df = spark.createDataFrame(rows, "id string, metadata string")
    got = sorted((r.id, r.key, r.value, r.is_nested) for r in web.metadata_members(df, keep=("id",)).collect())
    assert got == [("e1", "a", "x", False), ("e1", "b", '{"c":2}', True), ("e2", "n", None, False), ("e2", "s", "t", False)]


def test_wide_view_has_a_column_per_key_and_tag(spark):
    folder = data_dir("odd")
    wide = web.metadata_wide_view(spark, folder)
    src = spark.read.parquet(f"{folder}/web_staged.parquet")
    assert wide.count() == src.count()
    cols = wide.columns
    assert cols[:13] == [*src.columns]
    keys = {r.key for r in web.flatten_metadata_long(spark, folder).select("key").distinct().collect()}
    tags = {r.tag for r in web.utm_tags_long(spark, folder).select("tag").distinct().collect()}
    assert tags <= set(cols)
    exposed = [c for c in cols[13:] if c not in tags]
    assert len(exposed) == len(keys)
    # Metadata never renames an event column; a clashing key gets a prefix.
    if "user_id" in keys:
        assert "metadata_user_id" in cols
    assert len({c.lower() for c in cols}) == len(cols)
