"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventloom.plans.storage import scratch_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once under the session's checkpoint folder and read from there.

    What follows reads finished files instead of computing ``df`` again, also after an executor is lost.
    """
    path = scratch_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
