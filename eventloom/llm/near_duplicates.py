"""Groups of documents whose word shingles overlap almost completely.

1. Documents with equal shingle sets are one class; only its first document goes on.
2. Tensored banding: each document has ``COLLECTIONS`` small collections of ``HASHES`` minimum hashes. A table key joins
   two collections, so 48 minimum hashes give 120 tables of 6. Only collections that another document shares form keys.
3. In each bucket every document is compared with the bucket's first one on full sets; links merge into components.
4. Buckets that still hold several components are searched completely: their documents meet in blocks, on whole sets of
   shortened hashes, or on a sample of them if the sets are very large. A block names only pairs that join components it
   hasn't joined yet, so its output grows with its documents and not with their pairs. These are confirmed on full sets.

A pair at the threshold shares a bucket with probability 0.9998; more similar pairs are surer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.scratch import stored
from eventloom.llm.wordarrays import hash_words, mix, shingle_sets, slices, split_words
from eventloom.sources import read_table

COLLECTIONS, HASHES = 16, 3
#: Similarity in percent from which two documents are linked.
PERCENT = 80
#: Sets up to this size are compared whole inside a bucket; larger ones on about half as many to as many shingles.
SAMPLE = 4096
#: Sampled similarities lie within this distance of the true ones (four standard deviations).
MARGIN = 0.04
#: Bytes of a shingle's hash that documents bring to a bucket.
HASH_BYTES = 5
#: Documents of a bucket that one task compares with as many others at a time.
BLOCK = 500


def _sets(rows: pa.RecordBatch, size: int, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    starts, words = split_words(rows.column(column))
    return shingle_sets(starts, hash_words(words), size)


def _signatures(size: int):
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 1 << 63, (COLLECTIONS * HASHES, 2), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                starts, shingles = _sets(rows, size)
                counts = np.diff(starts)
                full = counts > 0
                at = starts[:-1][full]
                whole, keys = np.zeros(len(counts), np.uint64), np.zeros((len(counts), COLLECTIONS), np.uint64)
                if len(at):
                    whole[full] = mix(np.add.reduceat(mix(shingles), at))
                    for k, (add, times) in enumerate(factors):
                        low = np.minimum.reduceat((shingles ^ add) * times, at)
                        keys[full, k // HASHES] = mix(keys[full, k // HASHES] + low + np.uint64(k))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * COLLECTIONS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(counts), pa.array(whole.view(np.int64)), lists], ["doc_id", "n_shingles", "set_hash", "keys"])

    return run


def _common(starts: np.ndarray, values: np.ndarray, other_starts: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many values the k-th set of one side shares with the k-th set of the other."""
    n = len(starts) - 1
    owner = np.concatenate([np.repeat(np.arange(n), np.diff(starts)), np.repeat(np.arange(n), np.diff(other_starts))])
    both = np.concatenate([values, other])
    order = np.lexsort((both, owner))
    owner, both = owner[order], both[order]
    same = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][same], minlength=n)


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text_a"):
                (a, x), (b, y) = _sets(rows, size, "text_a"), _sets(rows, size, "text_b")
                common = _common(a, x, b, y)
                linked = pa.array(100 * common >= percent * (np.diff(a) + np.diff(b) - common))
                yield pa.RecordBatch.from_arrays([rows.column(c).filter(linked) for c in ("a", "b")], ["a", "b"])

    return run


def _links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one, two = (docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(size, percent), "a long, b long")


def _samples(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                starts, shingles = _sets(rows, size)
                counts = np.diff(starts)
                level = np.ceil(np.log2(np.maximum(counts / SAMPLE, 1))).astype(np.uint64)
                owner = np.repeat(np.arange(len(counts)), counts)
                short = shingles >> np.uint64(64 - 8 * HASH_BYTES)
                kept = short & ((np.uint64(1) << level[owner]) - np.uint64(1)) == 0
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(counts)))])
                raw = short[kept].astype("<u8").view("u1").reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                blobs = [raw[HASH_BYTES * a : HASH_BYTES * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(level.astype(np.int32)), pa.array(blobs, pa.binary())], ["doc_id", "level", "sample"])

    return run


def _unpacked(sample: bytes) -> np.ndarray:
    wide = np.zeros((len(sample) // HASH_BYTES, 8), "u1")
    wide[:, :HASH_BYTES] = np.frombuffer(sample, "u1").reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    n = len(sets)
    owner, values = np.repeat(np.arange(n), [len(s) for s in sets]), np.concatenate(sets)
    _, codes, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[codes] > 1
    owner, (_, codes) = owner[shared], np.unique(codes[shared], return_inverse=True)
    common = np.zeros((n, n), np.float32)
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        a, b = np.searchsorted(codes, [low, low + 4096])
        part = np.zeros((n, 4096), np.float32)
        part[owner[a:b], codes[a:b] - low] = 1
        common += part @ part.T
    return common


def _search(percent: int):
    """Pairs of one bucket block that would join different components."""

    def pairs(rows: dict) -> Iterator[tuple[int, int]]:
        docs, roots, levels = (np.array(rows[c]) for c in ("doc_id", "root", "level"))
        own_block = np.array(rows["own"])
        sets = [_unpacked(s) for s in rows["sample"]]
        across = rows["own"][0] != rows["other"][0]  # two blocks of a large bucket meet; pairs within each meet elsewhere
        meet = (own_block[:, None] != own_block[None, :]) | (not across)
        group = {r: r for r in roots.tolist()}

        def top(r: int) -> int:
            while group[r] != r:
                group[r] = r = group[group[r]]
            return r

        for level in np.unique(levels):
            low = np.flatnonzero(levels <= level)
            own = [sets[k] if levels[k] == level else sets[k][sets[k] & ((np.uint64(1) << np.uint64(level)) - np.uint64(1)) == 0] for k in low]
            common = _overlaps(own)
            counts = np.array([len(s) for s in own])
            union = counts[:, None] + counts[None, :] - common
            new = (roots[low][:, None] != roots[low][None, :]) & meet[np.ix_(low, low)]
            new &= (levels[low] == level)[:, None] | (levels[low] == level)[None, :]
            margin = MARGIN if level else 0
            sure = new & (common >= (percent / 100 + margin) * union - 1e-6)
            for i, j in zip(*np.nonzero(np.triu(sure, 1))):
                x, y = top(int(roots[low[i]])), top(int(roots[low[j]]))
                if x != y:
                    group[x] = y
                    yield int(docs[low[i]]), int(docs[low[j]])
            if margin:  # similarities too close to the threshold for a sample, unless sure pairs join the two anyway
                unsure = new & ~sure & (common >= (percent / 100 - margin) * union)
                for i, j in zip(*np.nonzero(np.triu(unsure, 1))):
                    if top(int(roots[low[i]])) != top(int(roots[low[j]])):
                        yield int(docs[low[i]]), int(docs[low[j]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        held: pa.Table | None = None
        for batch in _with_end(batches):
            table = held if batch is None else pa.Table.from_batches(([*held.to_batches()] if held is not None else []) + [batch])
            if table is None or not table.num_rows:
                continue
            block = table.column("block").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)] if batch is None else []]).astype(int)
            out = [p for a, b in zip(cuts, cuts[1:]) if b - a > 1 for p in pairs(table.slice(a, b - a).to_pydict())]
            held = table.slice(cuts[-1])
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], t) for k, t in enumerate(schema.types)], schema=schema)

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` needs ``doc_id`` (long, no repeats) and ``text``; other columns are ignored. A-Z are lower-cased and words lie
    between ASCII white space. Documents are linked when their sets of distinct shingles share ``percent`` of their union. A
    text with fewer words than a shingle is one shingle; a text without words is linked with nothing, also not with
    another such text. Rows without a doc_id are left out, and an empty table gives no rows.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reached by links) and kept (whether that is itself).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    signed = stored(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_hash long, keys array<long>"), "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys")), "classes")
    parts = classes.select(F.col("first").alias("doc_id"), F.posexplode("keys").alias("place", "value"))
    shared = parts.groupBy("place", "value").agg(F.count("*").alias("n")).filter("n > 1").select("place", "value")
    shared = parts.join(shared, ["place", "value"]).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("p")).filter("size(p) > 1")
    tables = F.flatten(F.transform("p", lambda x: F.transform(F.filter("p", lambda y: y["place"] > x["place"]), lambda y: F.xxhash64(x["place"], x["value"], y["place"], y["value"]))))
    keyed = stored(shared.select("doc_id", F.explode(tables).alias("key")), "keys")
    buckets = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    pairs = keyed.join(buckets, "key").filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = stored(_links(pairs, docs, shingle_words, percent), "confirmed")

    roots = components(links)
    rooted = stored(keyed.join(roots, keyed.doc_id == roots.node, "left").select("key", "doc_id", F.coalesce("root", "doc_id").alias("root")), "rooted")
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).filter("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = rooted.join(mixed.select("key", blocks.alias("blocks")), "key")
    rest = rest.withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
    rest = rest.select("doc_id", "root", "own", "other", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    sampled = docs.join(rest.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_samples(shingle_words), "doc_id long, level int, sample binary")
    found = rest.join(sampled, "doc_id").repartition("block").sortWithinPartitions("block").mapInArrow(_search(percent), "a long, b long")
    found = stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    more = _links(found, docs, shingle_words, percent)
    roots = components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(more))

    whole = classes.join(roots, classes["first"] == roots.node, "left").select("set_hash", "n_shingles", F.coalesce("root", "first").alias("root"))
    return signed.join(whole, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"), (F.coalesce("root", "doc_id") == F.col("doc_id")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all stored documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=4)
