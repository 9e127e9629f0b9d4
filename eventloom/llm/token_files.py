"""Token files compressed with a Re-Pair grammar.

A file holds blocks of whole documents in ascending doc_id order, each a row of a Parquet table:

* ``doc_ids``: the documents' ids (signed 64-bit; see ``no_id`` for null ids),
* ``doc_symbols``: how many symbols of the block each document has,
* ``symbols``: the documents' symbols one after the other,
* ``rules``: for each nonterminal the two symbols it stands for,
* ``lengths``: for each nonterminal how many token ids it expands to.

All are little-endian arrays. A symbol below ``terminals`` is a token id, ``terminals + k`` is rule k. No rule
crosses documents, so a single document is decoded from its own symbols and the block's rules.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.tokens import default_tokenizer_file, encoder
from eventloom.llm.wordarrays import slices
from eventloom.plans.storage import scratch_root
from eventloom.sources import read_table

END_ID = 1
#: Token ids of a block, the pairs replaced in one pass over it, and the fewest places a rule must save.
BLOCK_IDS, PAIRS_A_PASS, LEAST_USES = 1 << 20, 4096, 24
_TOKEN_SLICE = 8 << 20

_SCHEMA = (
    "part int, block int, n_ids long, terminals long, doc_ids binary, no_id binary, doc_symbols binary, "
    "symbols binary, rules binary, lengths binary"
)


def compress(ids: np.ndarray, ends: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of neighbouring symbols by nonterminals until no pair is frequent.

    ``ends`` marks the last id of each document; no pair reaches across one. Every pass replaces the most frequent pairs
    together. Returns the symbols, their document ends, the rules (two columns) and the rules' expansion lengths.
    """
    symbols, ends = ids.astype(np.int64), ends.copy()
    rules, lengths = [np.empty((0, 2), np.int64)], np.empty(0, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slot = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        often = np.bincount(slot, minlength=1 << 20) >= LEAST_USES  # no frequent pair lies in a rare slot
        at = np.flatnonzero(often[slot] & ~ends[:-1])
        found, where, uses = np.unique(pairs[at], return_inverse=True, return_counts=True)
        chosen = np.argsort(-uses, kind="stable")[:PAIRS_A_PASS]
        chosen = np.sort(chosen[uses[chosen] >= LEAST_USES])
        if not len(chosen):
            break
        rule = np.full(len(found), -1)
        rule[chosen] = np.arange(len(chosen))
        keep = rule[where] >= 0
        at, which = at[keep], rule[where][keep]
        run = np.concatenate([[True], np.diff(at) > 1])  # in a run of overlapping pairs every second one is replaced
        first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - first) % 2 == 0
        at, which = at[keep], which[keep]
        new = np.stack([found[chosen] >> 32, found[chosen] & 0xFFFFFFFF], axis=1)
        known = sum(map(len, rules))
        size = lambda x: np.where(x < terminals, 1, lengths[np.maximum(x - terminals, 0)] if len(lengths) else 1)
        rules.append(new)
        lengths = np.concatenate([lengths, size(new[:, 0]) + size(new[:, 1])])
        symbols[at] = terminals + known + which
        ends[at] = ends[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, ends = symbols[left], ends[left]
    return symbols, ends, np.concatenate(rules), lengths


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The token ids that the symbols stand for."""
    while len(symbols) and symbols.max() >= terminals:
        pair = symbols >= terminals
        at = np.cumsum(pair + 1) - 1
        out = np.empty(int(at[-1]) + 1, np.int64)
        out[at[~pair]] = symbols[~pair]
        out[at[pair] - 1], out[at[pair]] = rules[symbols[pair] - terminals].T
        symbols = out
    return symbols


def _blocks(file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, block = encoder(file), TaskContext.get().partitionId(), 0
        terminals = max(tokens.tokenizer.get_vocab_size(), end_id + 1)
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            doc_ids, ids, ends = (np.concatenate(x) for x in zip(*held))
            symbols, ends, rules, lengths = compress(ids, ends, terminals)
            counts = np.diff(np.flatnonzero(ends), prepend=-1)
            missing = np.isnan(doc_ids.astype(float)) if doc_ids.dtype == object else np.zeros(len(doc_ids), bool)
            known = np.where(missing, 0, doc_ids).astype("<i8")
            row = {"part": part, "block": block, "n_ids": len(ids), "terminals": terminals, "doc_ids": known.tobytes(), "no_id": missing.tobytes()}
            row |= {"doc_symbols": counts.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes()}
            row |= {"rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for rows in slices(batch, size=_TOKEN_SLICE):
                starts, ids = tokens.encode(rows.column("text"))
                stops = np.cumsum(np.diff(starts) + 1)
                stream, ends = np.full(int(stops[-1]), end_id, np.uint32), np.zeros(int(stops[-1]), bool)
                ends[stops - 1] = True
                stream[~ends] = ids
                doc_ids = np.array(rows.column("doc_id").to_pylist(), object)
                cuts = np.flatnonzero(np.diff(stops // BLOCK_IDS)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(stops)]):
                    begin, stop = int(stops[a - 1]) if a else 0, int(stops[b - 1])
                    held.append((doc_ids[a:b], stream[begin:stop], ends[begin:stop]))
                    size += stop - begin
                    if size >= BLOCK_IDS:
                        yield packed()
                        held, size, block = [], 0, block + 1
        if held:
            yield packed()

    return run


_ARROW = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _SCHEMA.split(", "))])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of all documents to ``path`` in ascending doc_id order, ``end_id`` after each document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null or empty text is one ``end_id``, a
    null doc_id comes first, rows with equal ids stay separate, and an empty table gives a table without blocks.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(tokenizer_file, end_id), _SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["doc_symbols"], "<u4").astype(np.int64)
            rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
            lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            symbols = np.frombuffer(row["symbols"], "<u4").astype(np.int64)
            sizes = np.ones(len(symbols), np.int64)
            pair = symbols >= row["terminals"]
            sizes[pair] = lengths[symbols[pair] - row["terminals"]]
            ends = np.cumsum(sizes)[np.cumsum(counts) - 1]
            ids = pa.array(expand(symbols, rules, row["terminals"]).astype(np.int32))
            doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["no_id"], bool))
            texts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), ids)
            starts = row["before"] + np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), texts], ["doc_id", "start", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _documents(batches):
        ids = batch.column("ids")
        cuts, raw = ids.offsets.to_numpy().astype(np.int64) * 4, ids.values.to_numpy().astype("<u4").tobytes()
        crcs = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(cuts) // 4), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with the number of ids before each: sums over files, then within a file."""
    blocks = spark.read.parquet(path)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("part", earlier("n", Window.orderBy("part")).alias("file_start"))
    places = blocks.select("part", "block", earlier("n_ids", Window.partitionBy("part").orderBy("block")).alias("place"))
    places = places.join(files, "part").select("part", "block", (F.col("file_start") + F.col("place")).alias("before"))
    return blocks.join(places, ["part", "block"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: doc_id, start (ids of all documents before it) and ids, its end id included."""
    return _placed_blocks(spark, path).mapInArrow(_documents, "doc_id long, start long, ids array<int>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of each document as the token files hold it.

    ids_crc32 is taken over the ids as little-endian unsigned 32-bit integers.
    """
    return _placed_blocks(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write all stored documents to token files, read them back and return each document's digest."""
    path = scratch_root(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, default_tokenizer_file("word_bpe_49k.json"))
    return token_file_digests(spark, path)
