"""Properties: generated query strings, chain laws, metric sums and partitioning independence."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventloom.functions import query_pairs, utm_pairs
from eventloom.plans import attribution, metrics, sequence
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Pieces that query strings are built from, including Unicode letters,
# other numbers, combining marks and malformed escapes.
TOKENS = ["utm_", "UTM_", "utm", "source", "medium", "x", "é", "²", "é", "_", "-", "1", "?", "??",
          "&", "=", "%", "%2", "%C3%A9", "%E9", "%zz", "+", "#", " ", "a", "ß", "\U0001f600", "&utm_term="]

query_strings = st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=14).map("".join), min_size=150, max_size=150)

@settings(max_examples=6, deadline=None)
@given(query_strings)
def test_generated_query_strings_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ps string")
    got = df.select(utm_pairs("ps").alias("t"), query_pairs("ps").alias("q")).collect()
    for text, row in zip(texts, got):
        expected = brute.utm_tags(text)
        actual = None if row.t is None else [(p.pos, p.tag, p.value) for p in row.t]
        assert actual == expected, text
        rest = text[1:] if text.startswith("?") else text
        pieces = [] if rest == "" else brute.BREAK.split(rest)
        want = [(i, *(p.split("=", 1) if "=" in p else (p, None))) for i, p in enumerate(pieces, 1)]
        assert [(p.pos, p.key, p.value) for p in row.q] == want, text

def test_next_and_previous_are_inverse(spark):
    ev = spark.read.parquet(f"{data_dir('sf0.01')}/event_store.parquet")
    seq = sequence.sequence(ev)
    unique = seq.groupBy("id").count().where("count = 1").select("id")
    s = seq.join(unique, "id")
    pairs = s.alias("a").join(s.alias("b"), F.col("a.next_id") == F.col("b.id"))
    assert pairs.where(F.col("b.previous_id") != F.col("a.id")).count() == 0
    assert seq.count() == ev.where("user_id is not null").count()

def test_metrics_add_up_to_rows(spark):
    ev = spark.read.parquet(f"{data_dir('odd')}/event_store.parquet")
    m = metrics.daily_counts(ev)
    total = m.agg(F.sum(F.col("nb_app_events") + F.col("nb_web_events"))).first()[0]
    assert total == ev.count()

def test_results_do_not_depend_on_partitioning(spark, tmp_path):
    folder = data_dir("odd")
    ev = spark.read.parquet(f"{folder}/event_store.parquet")
    path = str(tmp_path / "event_store.parquet")
    ev.repartition(13).write.parquet(path)
    moved = spark.read.parquet(path)
    web = lambda d: d.where("device_type is null and platform is null and event_properties is null")
    assert_same_rows(
        attribution.first_touch(attribution.tagged_visits(web(moved))).collect(),
        attribution.first_touch(attribution.tagged_visits(web(ev))).collect(),
    )
    assert_same_rows(sequence.positions(moved).collect(), sequence.positions(ev).collect())
