"""Packs tokenised documents into training sequences of fixed length with little padding.

Every document is cut into full sequences and one shorter rest. How rests share a sequence is a
cutting-stock problem over the histogram of their lengths, which has at most ``capacity`` entries
however large the corpus is. Column generation solves its linear program: a knapsack dynamic program
prices new patterns until none pays. Whole multiples of the patterns are used, what remains is packed
best-fit, and each document finds its place by its rank among the rests of its length. Lengths count in steps of eight ids,
rounded up, which keeps the program small and costs four ids of padding for each rest on average.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored
from eventloom.llm.tokens import default_tokenizer_file, encoder
from eventloom.llm.wordarrays import slices
from eventloom.sources import read_table

CAPACITY = 1024
END_ID = 0
#: Column generation ends when the patterns are proven to be within this share of the best.
GAP = 0.005
STEP = 8
_TOKEN_SLICE = 6 << 20

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, steps long, part long, place long"


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits (unbounded knapsack): its value and how often it has each item."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(lengths)
    sizes, worth = lengths[order], values[order]
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if n:
            gains = best[room - sizes[:n]] + worth[:n]
            k = int(gains.argmax())
            if gains[k] > best[room] + 1e-12:
                best[room], taken[room] = gains[k], k
    uses, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            uses[order[taken[room]]] += 1
            room -= int(sizes[taken[room]])
    return float(best[capacity]), uses


def cutting_patterns(counts: dict[int, int], capacity: int = CAPACITY, gap: float = GAP) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (how often, {length: copies}) that use up exactly ``counts`` items of each length.

    No pattern is longer than ``capacity``; lengths lie between 1 and ``capacity``.
    """
    lengths = np.array(sorted(k for k, n in counts.items() if n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    wanted = np.array([counts[int(k)] for k in lengths], float)
    columns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ wanted
    while True:
        duals = inverse.sum(axis=0)
        value, column = best_pattern(duals, lengths, capacity)
        if value <= 1 + gap:  # no plan needs less than the present total divided by this value
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, np.maximum(amounts, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratios.argmin())
        amounts = amounts - ratios[leaves] * direction
        amounts[leaves] = ratios[leaves]
        row = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, row)
        inverse[leaves] = row
        columns[:, leaves] = column
    left, patterns = {int(k): int(n) for k, n in zip(lengths, wanted)}, []
    for j, amount in enumerate(amounts):
        uses = {int(lengths[i]): int(columns[i, j]) for i in np.flatnonzero(columns[:, j])}
        times = min([int(amount + 1e-6), *(left[k] // n for k, n in uses.items())])
        if times > 0:
            patterns.append((times, uses))
            for k, n in uses.items():
                left[k] -= n * times
    return patterns + [(1, bin_) for bin_ in _best_fit(left, capacity)]


def _best_fit(counts: dict[int, int], capacity: int) -> list[dict[int, int]]:
    """The few items that rounding leaves, longest first, each into the fullest sequence that has room."""
    bins: list[Counter] = []
    rooms: list[tuple[int, int]] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect_left(rooms, (length, -1))
            room, k = rooms.pop(at) if at < len(rooms) else (capacity, len(bins))
            if k == len(bins):
                bins.append(Counter())
            bins[k][length] += 1
            insort(rooms, (room - length, k))
    return [dict(b) for b in bins]


def _cut(file: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = encoder(file), TaskContext.get().partitionId(), np.zeros(capacity // STEP + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, size=_TOKEN_SLICE):
                starts, ids = tokens.encode(rows.column("text"))
                totals = np.diff(starts) + 1
                ends = np.cumsum(totals)
                stream = np.full(int(ends[-1]), end_id, "<u4")
                own = np.ones(len(stream), bool)
                own[ends - 1] = False
                stream[own] = ids
                pieces = -(-totals // capacity)
                doc = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, totals[doc] - start)
                steps = -(-length // STEP)
                begin = (ends - totals)[doc] + start
                order = np.argsort(steps, kind="stable")
                firsts = np.searchsorted(steps[order], steps[order])
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - firsts + seen[steps[order]]
                seen += np.bincount(steps, minlength=len(seen))
                raw = stream.tobytes()
                out = {
                    "doc_id": rows.column("doc_id").take(pa.array(doc)),
                    "start": start,
                    "length": length,
                    "ids_crc32": np.array([zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin, length)], np.int64),
                    "doc_tokens": totals[doc],
                    "steps": steps,
                    "part": np.full(len(doc), part, np.int64),
                    "place": place,
                }
                if keep_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, len(stream)), pa.int32()), pa.array(stream.view("<i4")))
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in out.items()})

    return run


def _assign(patterns: list[tuple[int, dict[int, int]]], span: int):
    """Sequence and slot of each item by its rank among those of its length in steps; ``span`` exceeds every rank."""
    used: Counter = Counter()
    keys, bases, slots, sequence = [], [], [], 0
    for times, uses in patterns:
        slot = 0
        for steps, copies in uses.items():
            for _ in range(copies):
                keys.append(steps * span + used[steps])
                bases.append(sequence)
                slots.append(slot)
                used[steps] += times
                slot += 1
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    keys, bases, slots = (np.array(x, np.int64)[order] for x in (keys, bases, slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("steps").to_numpy() * span + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            names = [n for n in batch.schema.names if n not in ("steps", "rank")]
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bases[at] + key - keys[at]), pa.array(slots[at])], [*names, "sequence_id", "slot"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Token sequences of at most ``capacity`` ids that hold all documents, one row per piece of a document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A document is the ids of its text and then
    ``end_id``, so a null or empty text is that one id. Rows are packed one by one, also when ids or texts repeat; a null
    doc_id stays null. An empty table gives no rows.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset (of the piece in its sequence, without gaps from 0) and with
    ``keep_ids`` the piece's ids.
    """
    spark = docs.sparkSession
    schema = _PIECES + ", ids array<int>" * keep_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(_cut(tokenizer_file, capacity, end_id, keep_ids), schema), "pieces")
    per_task = pieces.groupBy("steps", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_task.select("steps", "part", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["steps"]: r["n"] for r in per_task.groupBy("steps").agg(F.sum("n").alias("n")).collect()}  # capacity / STEP rows at most
    patterns = cutting_patterns(counts, capacity // STEP)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    ranked = pieces.join(ranks, ["steps", "part"]).select(*columns, "steps", (F.col("before") + F.col("place")).alias("rank"))
    kept = schema.replace(", steps long, part long, place long", "")
    packed = ranked.mapInArrow(_assign(patterns, max(counts.values(), default=0) + 1), f"{kept}, sequence_id long, slot long")
    earlier = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    return packed.select(*columns[:5], "sequence_id", F.coalesce(earlier, F.lit(0)).alias("offset"), *columns[5:])


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every stored document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), default_tokenizer_file("byte_bpe_50k.json"), keep_ids=False)
