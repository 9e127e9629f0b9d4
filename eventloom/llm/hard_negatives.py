"""Hard negatives for contrastive training: rows of another label that score close to, but below, an anchor's positives.

Scores are exact inner products of vectors rounded to integers. All vectors are stored once as packed bit planes: one byte
holds one bit of eight dimensions. For a block of anchors, a table for each group of eight dimensions lists the sums of every
subset of an anchor's eight values, so a byte looks up its share of the score, and the planes' shares are shifted and added.
Anchors work in blocks of bounded size against all vectors; each task keeps only the best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored
from eventloom.plans.storage import scratch_root

#: Anchors scored together, rows in a packed block, and rows scored at once.
ANCHORS, ROWS, SLICE = 2048, 8192, 1024
_NONE, _NO_ID = -(2**62), np.iinfo(np.int64).max
_PACKED = "ids binary, labels binary, planes binary"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def rounded_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and values (``floor(scale * x)`` of each component), without rows that a null or non-finite value spoils."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) * scale < 2**30, F.lit(False)) & ~F.isnan(v.cast("double")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.cast("array<int>").alias("values"))


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, short ones filled with zeros."""
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def pack_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and row; numbers are held as two's complement of ``bits`` bits."""
    return np.stack([np.packbits((x >> b & 1).astype(bool), axis=1, bitorder="little").T for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sum of every subset of each anchor's values: group x 256 x anchor."""
    n, width = anchors.shape
    groups = np.zeros((-(-width // 8), 8, n), np.int64)
    groups.reshape(-1, n)[:width] = anchors.T
    tables = np.zeros((len(groups), 256, n), np.int64)
    for j in range(8):
        tables[:, 1 << j : 2 << j] = tables[:, : 1 << j] + groups[:, j, None]
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0))
    return tables.astype(np.int16 if largest < 2**15 else np.int32 if largest < 2**31 else np.int64)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all rows (packed planes) with all anchors (subset sums), row x anchor."""
    bits, groups, n = planes.shape
    total = np.zeros((n, tables.shape[2]), np.int64 if tables.dtype != np.int16 or bits > 15 else np.int32)
    part, found = np.empty((2, n, tables.shape[2]), tables.dtype)
    for b in range(bits):
        np.take(tables[0], planes[b, 0], axis=0, out=part)
        for g in range(1, groups):
            np.take(tables[g], planes[b, g], axis=0, out=found)
            part += found
        share = part.astype(total.dtype) << b
        total += -share if b == bits - 1 else share  # the highest bit of a two's complement counts negative
    return total


class Best:
    """The ``k`` rows with the highest scores for each of several lists, ties by the smaller id."""

    def __init__(self, lists: int, k: int):
        self.scores, self.ids = np.full((lists, k), _NONE), np.full((lists, k), _NO_ID)

    def add(self, found: np.ndarray, ids: np.ndarray, allowed: np.ndarray, lists: np.ndarray | None = None) -> None:
        """Offer rows, sorted by id, to some lists or all: the score for each list, where ``allowed`` (row x list)."""
        k, none = self.scores.shape[1], _NONE if found.dtype == np.int64 else np.iinfo(found.dtype).min
        lists = np.arange(len(self.scores)) if lists is None else lists
        offered = np.where(allowed, found, none)
        top = offered.max(axis=0, initial=none)
        due = np.flatnonzero((top > none) & (top >= self.scores[lists, -1]))  # most rows can't enter a full list
        offered, lists = offered[:, due].T.astype(np.int64), lists[due]
        order = np.argsort(-offered, axis=1, kind="stable")[:, :k]
        new = np.take_along_axis(offered, order, axis=1)
        merged = np.hstack([self.scores[lists], np.where(new == none, _NONE, new)])
        names = np.hstack([self.ids[lists], np.where(new == none, _NO_ID, ids[order])])
        order = np.lexsort((names, -merged), axis=1)[:, :k]
        self.scores[lists], self.ids[lists] = np.take_along_axis(merged, order, axis=1), np.take_along_axis(names, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        at, place = np.nonzero(self.scores != _NONE)
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array(self.ids[at, place]), pa.array(self.scores[at, place])], ["list", "id", "score"])


def _packed(bits: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(a, ROWS) for a in range(0, batch.num_rows, ROWS)):
                ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
                order = np.argsort(ids, kind="stable")
                planes = pack_planes(_matrix(rows.column("values"), width)[order], bits)
                blobs = [pa.array([x.tobytes()], pa.binary()) for x in (ids[order], labels[order], planes)]
                yield pa.RecordBatch.from_arrays(blobs, ["ids", "labels", "planes"])

    return run


def _scored(anchors: np.ndarray, bits: int, lists: int, k: int, offer):
    """Score all packed rows against the anchors and keep the best ``k`` of each list; ``offer`` fills the lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, best = subset_sums(anchors), Best(lists, k)
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                planes = np.frombuffer(row["planes"], np.uint8).reshape(bits, -1, len(ids))
                for a in range(0, len(ids), SLICE):
                    part = slice(a, a + SLICE)
                    offer(best, scores(tables, planes[:, :, part]), ids[part], labels[part])
        yield best.rows()

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all tasks found for each list, with their rank."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
    return found.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, *, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Negatives for every anchor and each of its positives, best first.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; ``anchor`` tells which rows are anchors. A component
    ``x`` counts as ``floor(scale * x)``. Higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    ``n_positives`` other rows of the same label; a positive's negatives are the first ``n_negatives`` rows of other labels
    that score from ``low`` to ``high`` percent of the positive. Rows with a null in any of the three columns, or a null,
    non-finite or huge component (2**30 and more after scaling), take no part. Components that a shorter vector lacks are 0, and
    a row with the anchor's own vec_id is no other row. No anchors or no fitting rows give no result.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    rows = rounded_vectors(vectors, scale)
    least, most, width = rows.agg(F.min(F.array_min("values")), F.max(F.array_max("values")), F.max(F.size("values"))).first()
    if not width:
        return spark.createDataFrame([], _RESULT)
    bits = max((~least).bit_length() if least < 0 else 0, max(most, 0).bit_length()) + 1
    width = -(-width // 8) * 8
    packed = stored(rows.mapInArrow(_packed(bits, width), _PACKED), "packed-vectors")
    chosen = rounded_vectors(vectors.filter(anchor), scale)
    blocks = -(-chosen.count() // ANCHORS)
    chosen = stored(chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))).repartition("block"), "anchors")
    path = scratch_root(spark, "hard-negatives")
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for block in range(blocks):
        taken = chosen.filter(F.col("block") == block).select("vec_id", "label", "values").toArrow().combine_chunks()
        if taken.num_rows:
            _mine(packed, taken, bits, width, n_positives, n_negatives, low, high).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path)


def _mine(packed: DataFrame, taken: pa.Table, bits: int, width: int, n_positives: int, n_negatives: int, low: int, high: int) -> DataFrame:
    """The result for one block of anchors: a pass for their positives, then one for the negatives below these."""
    own, label = taken.column("vec_id").to_numpy(), taken.column("label").to_numpy()
    anchors = _matrix(taken.column("values").chunk(0), width)

    def positives(best: Best, found: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        best.add(found, ids, (labels[:, None] == label) & (ids[:, None] != own))

    schema = "list long, id long, score long"
    first = _top(packed.mapInArrow(_scored(anchors, bits, len(own), n_positives, positives), schema), n_positives).toPandas()
    if first.empty:
        return packed.sparkSession.createDataFrame([], _RESULT)
    first = first.sort_values(["rank", "list"], ignore_index=True)
    at, score = first["list"].to_numpy(), first["score"].to_numpy()
    floor, ceiling = -(-low * score // 100), high * score // 100
    groups = [np.flatnonzero(first["rank"] == r) for r in range(1, n_positives + 1)]  # each anchor once

    def negatives(best: Best, found: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        other = labels[:, None] != label
        for lists in groups:
            mine = found[:, at[lists]]
            best.add(mine, ids, other[:, at[lists]] & (mine <= ceiling[lists]) & (mine >= floor[lists]), lists)

    found = _top(packed.mapInArrow(_scored(anchors, bits, len(at), n_negatives, negatives), schema), n_negatives)
    names = packed.sparkSession.createDataFrame(list(zip(range(len(at)), own[at].tolist(), first["id"].tolist(), score.tolist())), "list long, anchor_id long, positive_id long, positive_score long")
    joined = found.join(F.broadcast(names), "list")  # at most ANCHORS * n_positives rows or so
    return joined.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
