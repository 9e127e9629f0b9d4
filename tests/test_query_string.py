"""Campaign tag rules on hand-written query strings and on whole test tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventloom.functions import percent_decode, query_pairs, utm_map
from eventloom.plans import web
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Query strings and the tags they carry (keys shown in full).
CASES = [
    ("?utm_source=google&utm_medium=cpc", {"utm_source": "google", "utm_medium": "cpc"}),
    ("utm_source=x", {"utm_source": "x"}),
    ("?utm_campaign=spring%20sale", {"utm_campaign": "spring sale"}),
    ("?utm_source=a+b", {"utm_source": "a+b"}),
    ("?utm_content=a&b&utm_term=t", {"utm_content": "a&b", "utm_term": "t"}),
    ("?utm_source=first&utm_source=second", {"utm_source": "first"}),
    ("?utm_term=a=b", {"utm_term": "a=b"}),
    ("?utm_source=", {"utm_source": ""}),
    ("?utm_source&utm_medium=m", {"utm_source": "", "utm_medium": "m"}),
    ("?utm_source", {}),
    ("?utm_medium=m&utm_source", {"utm_medium": "m&utm_source"}),
    ("?utm_campaign=100%", {"utm_campaign": "100%"}),
    ("?utm_term=caf%C3%A9", {"utm_term": "café"}),
    ("?utm_term=%E9x", {"utm_term": "�x"}),
    ("?xutm_source=a", {}),
    ("?x-utm_source=a", {}),
    ("?UTM_SOURCE=a", {}),
    ("?utm_id=9", {"utm_id": "9"}),
    ("?utm_source=a&x-y=1", {"utm_source": "a&x-y=1"}),
    ("??utm_source=a", {}),
    ("?utm_source=a&é=1", {"utm_source": "a"}),
    ("?utm_source=a#top", {"utm_source": "a#top"}),
    ("?utm_term=a%26utm_source%3Db", {"utm_term": "a&utm_source=b"}),
    ("", {}),
    (None, {}),
]


def test_tag_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "ps string")
    got = [r.m for r in df.select(utm_map("ps").alias("m")).collect()]
    for (text, expected), m in zip(CASES, got):
        assert dict(m or {}) == expected, text


@pytest.mark.parametrize(
    "raw,decoded",
    [("caf%C3%A9", "café"), ("100%", "100%"), ("%E9t%E9", "�t�"), ("a+b", "a+b"), ("%zz%4", "%zz%4"),
     ("%F0%9F%98%80", "\U0001f600"), ("%F0%9F%98", "�"), ("%41%42", "AB"), ("", "")],
)
def test_percent_decode(spark, raw, decoded):
    out = spark.createDataFrame([(raw,)], "v string").select(percent_decode("v").alias("d")).first().d
    assert out == decoded


def test_percent_decode_matches_python(spark):
    import random
    import urllib.parse

    rnd = random.Random(7)
    alphabet = ["%", "C3", "A9", "E9", "F0", "9F", "98", "80", "ZZ", "+", "a", "é", "%2", "41", "ff", "%FF"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(percent_decode("v").alias("d")).collect()]
    assert got == [urllib.parse.unquote(v) for v in values]


def test_pairs_keep_every_piece(spark):
    df = spark.createDataFrame([("?a=1&b&c=x=y&&d=",), ("?",), ("",)], "ps string")
    rows = [r.p for r in df.select(query_pairs("ps").alias("p")).collect()]
    assert [(p.pos, p.key, p.value) for p in rows[0]] == [(1, "a", "1&b"), (2, "c", "x=y&"), (3, "d", "")]
    assert rows[1] == [] and rows[2] == []


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_utm_tags_long_matches_row_by_row_rules(spark, dataset):
    folder = data_dir(dataset)
    pdf = pd.read_parquet(f"{folder}/web_staged.parquet")
    expected = []
    for r in pdf.itertuples():
        ps, _ = brute.page_search(r.metadata)
        for pos, tag, value in brute.utm_tags(ps) or []:
            expected.append((r.id, r.day, tag, value, pos))
    actual = web.utm_tags_long(spark, folder).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_extract_page_search_matches_rules(spark, dataset):
    folder = data_dir(dataset)
    pdf = pd.read_parquet(f"{folder}/web_staged.parquet")
    expected = [(r.id, r.day, *brute.page_search(r.metadata)) for r in pdf.itertuples()]
    assert_same_rows(web.extract_page_search(spark, folder).collect(), expected)


def test_wide_has_six_tags_and_flag(spark):
    folder = data_dir("odd")
    wide = web.utm_tags_wide(spark, folder)
    long = web.utm_tags_long(spark, folder)
    assert wide.count() == spark.read.parquet(f"{folder}/web_staged.parquet").count()
    n_tagged = long.select("id", "day").distinct().count()
    assert wide.where("has_tag").select("id", "day").distinct().count() == n_tagged
    src = long.where(F.col("tag") == "utm_source").select("id", "value").distinct()
    assert src.count() == wide.where(F.col("utm_source").isNotNull()).select("id", "utm_source").distinct().count()


def test_json_object_map_last_key_wins(spark):
    from eventloom.functions import json_object_map

    rows = [('{"a": 1, "b": {"c": [1, 2]}, "a": "x", "n": null}',), ('{"k": "v"}',), ("[1]",), ("{bad",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(json_object_map("t").alias("m"))
    first = df.select(F.col("m")["a"].alias("a"), F.size(F.map_keys("m")).alias("n")).first()
    assert (first.a, first.n) == ("x", 3)
    got = [r.m for r in df.collect()]
    assert got[0] == {"a": "x", "b": '{"c":[1,2]}', "n": None}
    assert got[1] == {"k": "v"}
    assert got[2] is None and got[3] is None and got[4] is None


def test_slugify(spark):
    from eventloom.functions import slugify

    rows = spark.createDataFrame([("App events",), ("A--b é",), ("Web events",)], "n string")
    assert [r.s for r in rows.select(slugify("n").alias("s")).collect()] == ["app_events", "a__b__", "web_events"]
