"""Token ids of whole text columns with a vocabulary file of the ``tokenizers`` library.

Corpora repeat their words, so each distinct piece between spaces is encoded once per slice of texts and
its ids are copied to every place where it stands. This is only done where the tokenizer treats the
pieces independently; any other text is encoded as it is, so the ids always equal a direct encoding.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The pre-tokens of the lower-casing vocabulary with word ends.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PIECES_AT_ONCE = 64
#: Bytes that a worker spends on pieces whose ids it remembers; twice as many while it adds new ones.
_KNOWN_BYTES = 48 << 20


def default_tokenizer_file(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes Arrow string arrays into one flat id array; special tokens' strings count as ordinary text."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self._forget()
        self.mark = np.zeros(max(vocabulary.values()) + 1, bool)
        pre = spec["pre_tokenizer"] or {}
        if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and not spec["normalizer"]:
            self.kind = "space"  # a space begins a new token, so tokens that begin with one mark the pieces
            self.mark[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        elif spec["model"].get("end_of_word_suffix") and _WORD_PATTERN in json.dumps(pre, ensure_ascii=False).replace("\\\\", "\\"):
            self.kind = "word"  # white space is dropped, and every pre-token ends with a marked token
            self.mark[[i for t, i in vocabulary.items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
        else:
            self.kind = "whole"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (one more entry than texts), and all ids; a null text has none."""
        texts = pc.fill_null(texts, "")
        if self.kind == "whole" or not len(texts):
            return _flat(self._direct(texts.to_pylist()))
        if self.kind == "word":
            texts = pc.ascii_lower(texts)
        lists = pc.split_pattern(texts, " ") if self.kind == "space" else pc.ascii_split_whitespace(texts)
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.concatenate([[0], np.cumsum(counts)])
        coded = lists.flatten().dictionary_encode()
        pieces, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        begins, lengths, ids = self._known(pieces)
        begins, lengths = begins[codes], lengths[codes]
        whole = np.zeros(len(texts), bool)
        if self.kind == "space":
            plain = np.array([bool(p) and not p[0].isspace() and not p[-1].isspace() for p in pieces.to_pylist()], bool)
            head = firsts[:-1]  # the first piece of a text has no space before it
            odd = np.flatnonzero(~plain[codes])
            whole[np.searchsorted(firsts, odd, side="right") - 1] = True
            own = lists.flatten().take(pa.array(head)).dictionary_encode()
            own_starts, own_ids = _flat(self._direct(own.dictionary.to_pylist()))
            own_codes = own.indices.to_numpy(zero_copy_only=False)
            lengths[head] = np.diff(own_starts)[own_codes]
            begins[head] = len(ids) + own_starts[:-1][own_codes]
            ids = np.concatenate([ids, own_ids])
        if whole.any():
            at = np.flatnonzero(whole)
            direct_starts, direct_ids = _flat(self._direct(texts.take(pa.array(at)).to_pylist()))
            for k in at:
                lengths[firsts[k] : firsts[k + 1]] = 0
            lengths[firsts[at]] = np.diff(direct_starts)
            begins[firsts[at]] = len(ids) + direct_starts[:-1]
            ids = np.concatenate([ids, direct_ids])
        ends = np.cumsum(lengths, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        kind = np.int32 if total + len(ids) < 2**31 else np.int64
        source = np.repeat((begins - (ends - lengths)).astype(kind), lengths)
        source += np.arange(total, dtype=kind)
        return np.concatenate([[0], ends])[firsts], ids[source]

    def _known(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each distinct piece begin, how many they are, and the ids.

        Pieces stay known by their 64-bit hashes, in up to ``_KNOWN_BYTES``, because the next texts repeat most.
        """
        hashes = pd.util.hash_array(pieces.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            starts, ids = self._pieces(pieces.filter(pa.array(new)))
            if 16 * (len(self.hashes) + int(new.sum())) + 4 * (len(self.ids) + len(ids)) > _KNOWN_BYTES and len(self.hashes):
                self._forget()
                if not new.all():
                    return self._known(pieces)
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes = merged[order]
            self.begins = np.concatenate([self.begins, (starts[:-1] + len(self.ids)).astype(np.uint32)])[order]
            self.lengths = np.concatenate([self.lengths, np.diff(starts).astype(np.uint32)])[order]
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return self.begins[at], self.lengths[at], self.ids

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begins, self.lengths = np.empty(0, np.uint32), np.empty(0, np.uint32)

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each distinct piece (with a space before it), many pieces to a call."""
        texts = pieces.to_pylist()
        if self.kind == "space":
            marks = np.ones(len(texts), np.int64)
        else:
            marks = pc.count_substring_regex(pieces, _WORD_PATTERN).to_numpy(zero_copy_only=False).astype(np.int64)
        spans = range(0, len(texts), _PIECES_AT_ONCE)
        joined = self._direct(["".join(" " + t for t in texts[a : a + _PIECES_AT_ONCE]) for a in spans])
        starts, parts = [np.zeros(1, np.int64)], []
        for a, ids in zip(spans, joined):
            due = marks[a : a + _PIECES_AT_ONCE]
            at = np.flatnonzero(self.mark[ids])
            if self.kind == "space":
                ok = len(at) == len(due) and not any(" " in t or not t or t[0].isspace() or t[-1].isspace() for t in texts[a : a + _PIECES_AT_ONCE])
                ends = np.append(at[1:], len(ids)) if ok else None
            else:
                ok = len(at) == due.sum()
                ends = np.concatenate([[0], at + 1])[np.cumsum(due)] if ok else None
            if not ok:  # a piece that the marks can't tell apart: each piece by itself
                lead = " " if self.kind == "space" else ""
                own, ids = _flat(self._direct([lead + t for t in texts[a : a + _PIECES_AT_ONCE]]))
                ends = own[1:]
            starts.append(ends + starts[-1][-1])
            parts.append(ids)
        return np.concatenate(starts), np.concatenate(parts) if parts else np.empty(0, np.uint32)


@functools.cache
def encoder(file: str) -> TokenEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it from task to task."""
    return TokenEncoder(file)


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return starts, np.concatenate(parts) if parts else np.empty(0, np.uint32)
