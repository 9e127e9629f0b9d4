"""A word language model of a corpus, and how probable it finds each document.

Deleted interpolation: the probability of a word after another mixes the pair's, the word's and a uniform estimate. The
weights depend on how often the word before was seen, and expectation-maximisation learns them from the training counts
with the counted place itself left out.

Counts are exact and cover all training documents. Documents work in batches: a batch asks for the counts of its distinct
words and pairs, packed by ranges of their hashes; one task per range adds up what all batches hold and answers each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored
from eventloom.llm.wordarrays import hash_words, mix, split_words
from eventloom.sources import read_table

#: Bytes of text in a batch, and the bytes that each document counts for beside its text.
BATCH_BYTES, ROW_BYTES = 8 << 20, 1000
#: Context-frequency classes (powers of two), and steps per factor of two in which the learning rounds probabilities.
CONTEXTS, GRAIN = 32, 4
_CELLS = 256
_END, _PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Bytes of a key that are kept as they are; the bits above them are counted.
_KEY_BYTES = 6


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's tokens start, the tokens' keys, and the keys of each token with the one before it.

    Every text ends with an end token, which also stands before its first word. The lowest bit tells words from pairs.
    """
    starts, words = split_words(texts)
    hashes = hash_words(words)
    starts = starts + np.arange(len(starts))
    keys = np.full(int(starts[-1]), _END)
    own = np.ones(len(keys), bool)
    own[starts[1:] - 1] = False
    keys[own] = hashes
    before = np.roll(keys, 1)
    before[starts[:-1]] = _END
    one = np.uint64(1)
    return starts, mix(keys) | one, mix(before * _PAIR + keys) & ~one


def _asked(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and where each range of hashes begins among them."""
    distinct = np.unique(keys)
    width = np.uint64(2**64 // shards + 1)
    return distinct, np.searchsorted(distinct // width, np.arange(shards + 1, dtype=np.uint64))


def _ask(table: pa.Table, shards: int) -> pa.Table:
    """What one batch asks of each range of hashes: its distinct keys, and their counts in its training documents."""
    texts = pa.concat_arrays(table.column("text").chunks)
    starts, words, pairs = _tokens(texts)
    distinct, cuts = _asked(np.concatenate([words, pairs]), shards)
    train = np.repeat(table.column("train").to_numpy(), np.diff(starts))
    counts = np.bincount(np.searchsorted(distinct, np.concatenate([words[train], pairs[train]])), minlength=len(distinct)).astype("<u4")
    rows = [(k, _pack(distinct[a:b], k, shards), _squeezed(counts[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    batch = table.column("batch")[0].as_py()
    return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()), "batch": pa.array([batch] * len(rows), pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})


def _pack(keys: np.ndarray, shard: int, shards: int) -> bytes:
    """The sorted keys of one range: how many there are for each value of their high bits, then their lowest 48 bits.

    Equal bytes of neighbouring keys lie together, which compresses them.
    """
    width = 2**64 // shards + 1
    place = keys - np.uint64(shard * width)
    high = np.bincount((place >> np.uint64(8 * _KEY_BYTES)).astype(np.int64), minlength=(width >> 8 * _KEY_BYTES) + 1)
    return high.astype("<u4").tobytes() + place.astype("<u8").view("u1").reshape(-1, 8)[:, :_KEY_BYTES].T.tobytes()


def _unpack(blob: bytes, shard: int, shards: int) -> np.ndarray:
    """The keys that :func:`_pack` packed."""
    width = 2**64 // shards + 1
    high = np.frombuffer(blob, "<u4", (width >> 8 * _KEY_BYTES) + 1)
    wide = np.zeros((int(high.sum()), 8), "u1")
    wide[:, :_KEY_BYTES] = np.frombuffer(blob, "u1", offset=high.nbytes).reshape(_KEY_BYTES, -1).T
    above = np.repeat(np.arange(len(high), dtype=np.uint64), high) << np.uint64(8 * _KEY_BYTES)
    return wide.view("<u8").ravel() + above + np.uint64(shard * width)


def _squeezed(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _restored(blob: bytes) -> bytes:
    return pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), codec="zstd", asbytes=True)


def _to_bytes(counts: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The counts from each cut to the next in 32 bits; after them the places and higher bits of the few that need more."""
    raw = counts.astype("<u4").tobytes()
    blobs = [raw[4 * a : 4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
    if counts.max(initial=0) >= 2**32:
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            high = counts[a:b] >> 32
            at = np.flatnonzero(high)
            blobs[k] += np.stack([at, high[at]], axis=1).astype("<u4").tobytes()
    return blobs


def _from_bytes(blobs: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The counts of all blobs, which hold so many each."""
    raw = b"".join(blobs)
    if len(raw) == 4 * sizes.sum():
        return np.frombuffer(raw, "<u4").astype(np.int64)
    parts = []
    for blob, n in zip(blobs, sizes):
        values = np.frombuffer(blob, "<u4").astype(np.int64)
        at, high = values[n:].reshape(-1, 2).T
        values[at] += high << 32
        parts.append(values[:n])
    return np.concatenate(parts)


def _answer(table: pa.Table, shards: int) -> pa.Table:
    """Total counts of one range of hashes for every batch that asked, and the number of known words (batch -1)."""
    shard = table.column("shard")[0].as_py()
    asked = [_unpack(blob, shard, shards) for blob in table.column("keys").to_pylist()]
    counts = [np.frombuffer(_restored(b), "<u4") for b in table.column("counts").to_pylist()]
    distinct, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts), minlength=len(distinct))
    answers = [_squeezed(b) for b in _to_bytes(totals.astype(np.int64)[at], np.cumsum([0, *map(len, asked)]))]
    known = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    return pa.table({"batch": pa.array([*table.column("batch").to_pylist(), -1 - shard], pa.int32()), "shard": pa.array([shard] * (len(answers) + 1), pa.int32()), "counts": pa.array([*answers, b""], pa.binary()), "known": pa.array([0] * len(answers) + [known], pa.int64())})


_COUNTED = pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary()), ("known", pa.int64())])


def _look_up(docs: pa.Table, answers: pa.Table, shards: int) -> pa.Table:
    """Each document with the corpus counts of its tokens and pairs, in text order."""
    if not docs.num_rows:
        return pa.Table.from_pylist([{"known": sum(answers.column("known").to_pylist())}], schema=_COUNTED)
    starts, words, pairs = _tokens(pa.concat_arrays(docs.column("text").chunks))
    distinct, cuts = _asked(np.concatenate([words, pairs]), shards)
    answers = answers.sort_by("shard")
    sizes = np.diff(cuts)
    counts = _from_bytes([_restored(b) for b in answers.column("counts").to_pylist()], sizes[sizes > 0])
    blobs = [pa.array(_to_bytes(counts[np.searchsorted(distinct, keys)], starts), pa.binary()) for keys in (words, pairs)]
    none = pa.nulls(docs.num_rows, pa.int64())
    return pa.Table.from_arrays([docs.column("doc_id"), docs.column("train"), pa.array(np.diff(starts)), *blobs, none], schema=_COUNTED)


def _counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where documents start, and for each token its count, the pair's, and that of the token before."""
    sizes = batch.column("n_tokens").to_numpy()
    words, pairs = (_from_bytes(batch.column(c).to_pylist(), sizes) for c in ("words", "pairs"))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    before = np.roll(words, 1)
    before[starts[:-1]] = words[starts[1:] - 1]  # the end token stands before the first word
    return starts, words, pairs, before


def _context(before: np.ndarray) -> np.ndarray:
    """Class of a context's count: 0 if unseen, then by powers of two."""
    return np.where(before > 0, np.minimum(np.log2(np.maximum(before, 1)).astype(int) + 1, CONTEXTS - 1), 0)


def _cell(p: np.ndarray) -> np.ndarray:
    """Probabilities in steps of a quarter of a factor of two; the last step holds zeros."""
    return np.where(p > 0, np.minimum(np.rint(-np.log2(np.maximum(p, 1e-300)) * GRAIN), _CELLS - 2), _CELLS - 1).astype(np.int64)


def _left_out(total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, words, pairs, before = _counts(batch)
            pair = _cell((pairs - 1) / np.maximum(before - 1, 1))
            word = _cell((words - 1) / max(total - 1, 1))
            cells, n = np.unique((_context(before - 1) * _CELLS + pair) * _CELLS + word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    return run


def mixture_weights(cells: np.ndarray, n: np.ndarray, floor: float, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and uniform estimates for each context class, by expectation-maximisation."""
    value = lambda c: np.where(c == _CELLS - 1, 0, 2.0 ** (-c / GRAIN))
    context = cells // _CELLS**2
    p = np.stack([np.where(context > 0, value(cells // _CELLS % _CELLS), 0), value(cells % _CELLS), np.full(len(cells), floor)], axis=1)
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[context] * p
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(context, share[:, k], minlength=CONTEXTS) for k in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _scored(total: int, known: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, words, pairs, before = _counts(batch)
            mixed = weights[_context(before)]
            p = mixed[:, 0] * pairs / np.maximum(before, 1) + mixed[:, 1] * words / max(total, 1) + mixed[:, 2] / (known + 1)
            by_text = lambda x: np.add.reduceat(x, starts[:-1])
            base = by_text(np.log10((words + 1) / (total + known + 1)))
            columns = [np.diff(starts), by_text((words > 0).astype(np.int64)), np.full(batch.num_rows, total, np.int64), base, by_text(np.log10(p))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """The log10 probability of every document under a model of those for which ``train`` is true.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored, and repeated rows count as often as they
    stand there. Tokens are the words between ASCII white space, A-Z lower-cased, and one end token, so a null or empty text
    is the end token alone. ``train`` null counts as false. Without training documents every token is unknown.

    Returns doc_id, n_tokens, n_known (tokens that the training documents have), train_tokens, base_score (words alone, with
    one added to every count) and score.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    batches = max(2, -(-size // BATCH_BYTES))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int")  # the text spreads rows with the same or no id
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    rows = rows.withColumn("batch", batch)
    asked = rows.groupBy("batch").applyInArrow(lambda table: _ask(table, batches), "shard int, batch int, keys binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(lambda table: _answer(table, batches), "batch int, shard int, counts binary, known long")
    found = rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(lambda docs, answers: _look_up(docs, answers, batches), "doc_id long, train boolean, n_tokens long, words binary, pairs binary, known long")
    counted = stored(found, "counted")
    total, known = counted.agg(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.sum("known")).first()
    total, known = total or 0, known or 0
    texts = counted.filter("known is null")
    cells = texts.filter("train").mapInArrow(_left_out(total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float), 1 / (known + 1))
    return texts.mapInArrow(_scored(total, known, weights), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every stored document by a model that has not seen the held-out ones."""
    scores = score_documents(read_table(spark, tables, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
