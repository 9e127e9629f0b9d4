"""First row per key by an ordering, as a map-side-combinable aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], *, where: str | None = None
) -> DataFrame:
    """One row per non-null ``key``: the ``values`` of the row first by ``order``.

    All returned values come from one input row, so they never mix rows. The
    aggregate is partial before the shuffle, so each task sends at most one
    row per key: a key holding a large share of the rows does not overload
    the reducer. Ties on the whole ordering are broken by the values.

    With ``where`` (a boolean column name) only rows where it is true
    compete, and keys without such a row give no output. The condition is
    applied inside the aggregate rather than as a filter, so a costly
    expression behind it is evaluated once per row.
    """
    cols = [*order, *[v for v in values if v not in order]]
    row = F.struct(*[F.col(c) for c in cols])
    if where is not None:
        row = F.when(F.col(where), row)
    best = F.min(row).alias("_best")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .where(F.col("_best").isNotNull())
        .select(key, *[F.col("_best")[c].alias(c) for c in cols])
    )
