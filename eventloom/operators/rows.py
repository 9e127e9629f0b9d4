"""Row-level checks: null counts, repeated keys and whole-row variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str], *, extra=None) -> DataFrame:
    """One row per column: ``column_name`` and ``n_null``; one pass over the data.

    ``extra`` may map an output column name to a boolean Column; each then
    counts the nulls among the rows where that condition holds.
    """
    extra = extra or {}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n::{c}") for c in columns]
    for name, cond in extra.items():
        aggs += [F.count_if(F.col(c).isNull() & cond).alias(f"{name}::{c}") for c in columns]
    wide = df.agg(*aggs)
    fields = ["n_null", *extra.keys()]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"`{'n' if f == 'n_null' else f}::{c}`").alias(f) for f in fields],
                )
                for c in columns
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")


def distinct_row_counts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-null key: ``n_rows`` and ``n_variants`` (distinct whole rows, nulls equal).

    Rows are told apart by which columns are null and two 64-bit hashes of the others, so long columns are read but not
    shuffled. A key repeated many times costs one short row per variant in the shuffle.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    hashes = [F.xxhash64(*columns).alias("_h1"), F.xxhash64(F.lit(1), *reversed(columns)).alias("_h2")]
    variants = (
        df.where(F.col(key).isNotNull())
        .select(F.col(key), nulls.alias("_nulls"), *hashes)
        .groupBy(key, "_nulls", "_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    return variants.groupBy(key).agg(
        F.sum("_k").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
    )


def repeated_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with ``n_rows`` and ``n_variants``."""
    return distinct_row_counts(df, key, columns).where(F.col("n_rows") > 1)
