"""Previous and next links and positions within a key, also for keys with very many rows.

A plain ``lag``/``lead`` window over the key would sort all rows of a busy user in one task. Here every key is cut into
pieces of equal length in time: one window over ``(key, piece)`` links the rows of each piece, and a second one, over one
short row for each piece, links the pieces. No task holds more than one piece's rows, and nothing reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One hour in microseconds.
PIECE = 3_600_000_000


def _piece(df: DataFrame, name: str, length: int) -> Column:
    """Number of the piece that a row lies in; rows without a value come first, as they do when sorting."""
    value = F.col(name)
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(value.cast("timestamp"))
    return F.coalesce(F.floor(value / length), F.lit(-(1 << 62)))


def link_chain(
    df: DataFrame, key: str, order: Sequence[str], id_col: str, *, piece: int = PIECE, positions: bool = False
) -> DataFrame:
    """Add ``previous_id`` and ``next_id`` along ``order`` within ``key``.

    They hold ``id_col`` of the neighbouring rows of the same key (null at the ends). With ``positions`` it also adds
    ``position`` (from 1) and ``chain_length``. Rows with a null key are removed; every other row yields one row, and rows
    equal in all order columns follow each other by ``id_col``. The first order column is a timestamp or a number, and
    ``piece`` is the length of a piece in it, for timestamps in microseconds.
    """
    sort = [*order, *([] if id_col in order else [id_col])]
    rows = Window.partitionBy(key, "_piece")
    along = rows.orderBy(*sort)
    linked = df.where(F.col(key).isNotNull()).withColumn("_piece", _piece(df, order[0], piece)).select(
        "*",
        F.lag(id_col).over(along).alias("_previous"),
        F.lead(id_col).over(along).alias("_next"),
        F.row_number().over(along).alias("_place"),
        F.count(F.lit(1)).over(rows).alias("_rows"),
    )
    is_first, is_last = F.col("_place") == 1, F.col("_place") == F.col("_rows")
    pieces = linked.where(is_first | is_last).groupBy(key, "_piece").agg(
        F.max(F.when(is_first, F.col(id_col))).alias("_first"),
        F.max(F.when(is_last, F.col(id_col))).alias("_last"),
        F.max("_rows").alias("_n"),
    )
    across = Window.partitionBy(key).orderBy("_piece")
    joints = pieces.select(
        key,
        "_piece",
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
        (F.sum("_n").over(across) - F.col("_n")).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
    )
    added = [
        F.when(is_first, F.col("_before")).otherwise(F.col("_previous")).alias("previous_id"),
        F.when(is_last, F.col("_after")).otherwise(F.col("_next")).alias("next_id"),
    ]
    if positions:
        added += [(F.col("_earlier") + F.col("_place")).alias("position"), F.col("_total").alias("chain_length")]
    return linked.join(joints, [key, "_piece"]).select(*df.columns, *added)
