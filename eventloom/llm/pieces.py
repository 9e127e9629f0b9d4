"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings are read here and rebuilt as a tokenizer:
white space becomes the marker U+2581, a text gets one in front if the model says so, unigram models keep their scores,
pair-merging models get the merges that their scores imply, and unknown characters fall back to bytes.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from eventloom.llm.tokens import default_tokenizer_file
from eventloom.llm.wordarrays import slices
from eventloom.sources import read_table

MARK = "▁"
#: Kinds of pieces in the model file: ordinary, unknown, control, user-defined, unused, byte.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = (8, at) if key & 7 == 1 else (4, at) if key & 7 == 5 else number(at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(file: str) -> dict:
    """Pieces as (text, score, kind) in id order, the model type (1 unigram, 2 merges) and the normaliser's settings."""
    with open(file, "rb") as f:
        data = f.read()
    model = {"pieces": [], "type": 1, "charsmap": b"", "add_prefix": True, "squeeze": True, "escape": True}
    for field, value in _fields(data):
        if field == 1:
            piece = {1: b"", 2: struct.pack("<f", 0), 3: NORMAL} | dict(_fields(value))
            model["pieces"].append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif field == 2:
            model["type"] = dict(_fields(value)).get(3, 1)
        elif field == 3:
            spec = dict(_fields(value))
            model |= {"charsmap": spec.get(2, b""), "add_prefix": bool(spec.get(3, 1)), "squeeze": bool(spec.get(4, 1)), "escape": bool(spec.get(5, 1))}
    return model


def build_tokenizer(file: str) -> Tokenizer:
    """A tokenizer that gives the same ids as the SentencePiece model in ``file``."""
    model = read_model(file)
    pieces = model["pieces"]
    bytes_too = any(kind == BYTE for _, _, kind in pieces)
    unknown = next(k for k, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    if model["type"] == 1:
        tokenizer = Tokenizer(models.Unigram([(t, s) for t, s, _ in pieces], unknown, bytes_too))
    else:
        usable = {t: (k, s) for k, (t, s, kind) in enumerate(pieces) if kind in (NORMAL, USER)}
        merges = []
        for text, (k, score) in usable.items():
            splits = [(text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in usable and text[i:] in usable]
            merges += [(-score, k, usable[a][0], usable[b][0], a, b) for a, b in splits]
        vocabulary = {t: k for k, (t, _, _) in enumerate(pieces)}
        merges = [(a, b) for *_, a, b in sorted(merges)]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=bytes_too))
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    steps += [normalizers.Replace(Regex(r"^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")] if model["squeeze"] else []
    steps += [normalizers.Prepend(MARK if model["escape"] else " ")] if model["add_prefix"] else []
    steps += [normalizers.Replace(" ", MARK)] if model["escape"] else []
    tokenizer.normalizer = normalizers.Sequence(steps)
    inner = any(MARK in t.lstrip(MARK) for t, _, kind in pieces if kind in (NORMAL, USER))
    if not inner:  # no piece goes on behind a word, so words are encoded one by one and repeated ones are remembered
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if model["add_prefix"] else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class _Decoder:
    """Joins the bytes that each id stands for, for many texts at once; the ids come from encoding valid texts."""

    def __init__(self, file: str):
        model = read_model(file)
        spelled = [bytes([int(t[3:5], 16)]) if kind == BYTE else t.replace(MARK, " ").encode() for t, _, kind in model["pieces"]]
        self.spelled, self.add_prefix = pa.array(spelled, pa.binary()), model["add_prefix"]

    def decode(self, starts: np.ndarray, ids: np.ndarray) -> pa.Array:
        parts = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), self.spelled.take(pa.array(ids)))
        texts = pc.binary_join(parts, b"").cast(pa.string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts) if self.add_prefix else texts


@functools.cache
def _tokenizer(file: str) -> tuple[Tokenizer, _Decoder]:
    return build_tokenizer(file), _Decoder(file)


def _coded(file: str, threads: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"], os.environ["RAYON_NUM_THREADS"] = str(threads > 1).lower(), str(threads)
        tokenizer, decoder = _tokenizer(file)
        for batch in batches:
            for rows in slices(batch):
                texts = pc.fill_null(rows.column("text"), "")
                parts = [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
                counts = np.array([len(x) for x in parts], np.int64)
                starts, ids = np.concatenate([[0], np.cumsum(counts)]), np.concatenate(parts)
                decoded = decoder.decode(starts, ids)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4")))
                columns = [lists, pa.array(counts), pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64()), decoded]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns, pc.equal(texts, decoded)], ["doc_id", "ids", "n_tokens", "ids_crc32", "decoded", "same"])

    return run


def encode_and_decode(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Ids of every text under a SentencePiece model, and the text that the ids decode to.

    ``docs`` needs ``doc_id`` (long) and ``text`` (null counts as empty, which has no ids); other columns are ignored and
    every row gives one. ``threads`` encode a batch at a time. Returns doc_id, ids, n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), decoded and same (whether decoded equals the text; models that normalise
    white space change some texts).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_coded(model_file, threads), "doc_id long, ids array<int>, n_tokens long, ids_crc32 long, decoded string, same boolean")


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids and round trip of every stored document under the 32,000-piece model."""
    return encode_and_decode(read_table(spark, tables, "documents"), default_tokenizer_file("piece_bpe_32k.model"))
