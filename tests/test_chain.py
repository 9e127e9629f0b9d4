"""Chains linked piece by piece equal a plain window over the key, also when one key is hot."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventloom.operators import link_chain
from tests.compare import assert_same_rows


def rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of all rows; a few rows repeat exactly.
        user = "hot" if rnd.random() < 0.34 else (None if rnd.random() < 0.1 else f"u{rnd.randint(0, 40)}")
        ts = rnd.randint(0, 500)
        out.append((f"e{rnd.randint(0, n * 2):06d}", user, ts))
        if rnd.random() < 0.03:
            out.append(out[-1])
    return out


@pytest.mark.parametrize("piece", [1, 30, 1000])
def test_links_and_positions_match_window(spark, piece):
    some = [*rows(3000, piece), ("x1", "hot", None), ("x2", "hot", None), ("x3", "u1", None), ("x4", "hot", -7)]
    df = spark.createDataFrame(some, "id string, user_id string, t int")
    got = link_chain(df, "user_id", ["t", "id"], "id", piece=piece, positions=True)
    w = Window.partitionBy("user_id").orderBy("t", "id")
    want = df.where("user_id is not null").select(
        "id", "user_id", "t",
        F.lag("id").over(w).alias("previous_id"),
        F.lead("id").over(w).alias("next_id"),
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("chain_length"),
    )
    cols = ["id", "user_id", "t", "previous_id", "next_id", "position", "chain_length"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect())


def test_building_a_chain_starts_no_job_and_splits_keys(spark):
    df = spark.createDataFrame(rows(300, 1), "id string, user_id string, t int")
    spark.sparkContext.setJobGroup("chain", "built only")
    got = link_chain(df, "user_id", ["t", "id"], "id", piece=10)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    text = got._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in text.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert exchanged and all("_piece" in line for line in exchanged if "id#" in line.split("hashpartitioning")[0])


def test_stored_events(spark):
    from tests.conftest import data_dir

    ev = spark.read.parquet(f"{data_dir('sf0.01')}/event_store.parquet").select("id", "user_id", "created_at")
    got = link_chain(ev, "user_id", ["created_at", "id"], "id", positions=True)
    w = Window.partitionBy("user_id").orderBy("created_at", "id")
    want = ev.where("user_id is not null").select(
        "id", "user_id",
        F.lag("id").over(w).alias("previous_id"),
        F.lead("id").over(w).alias("next_id"),
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("chain_length"),
    )
    cols = ["id", "user_id", "previous_id", "next_id", "position", "chain_length"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect())
