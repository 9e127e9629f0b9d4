"""Words and word shingles of Arrow text columns as flat numpy arrays.

Tasks that look at every word of a corpus work on these arrays instead of on Python strings: one
array holds the words of many texts, another the position where each text starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, so memory does not follow the batch size.
SLICE_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of whole rows, each about ``size`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: where each text's words start (one more entry than texts), and all words.

    A null text has no words. With ``lower``, A-Z become a-z; other letters stay.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    blank = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    if blank.any() and counts[blank].any():
        words = words.filter(pc.not_equal(words, ""))
        counts[blank] = 0
    return np.concatenate([[0], np.cumsum(counts)]), words


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return hashed[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(starts: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` consecutive words of each text, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    Returns where each text's shingles start (one more entry than texts) and the hashes.
    """
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - starts[:-1][owner]
    full = place <= (counts[owner] - size)
    at = np.flatnonzero(full | (place == 0))
    rolled, last = np.full(len(at), _MIX), starts[1:][owner[at]]
    for k in range(size):
        inside = at + k < last
        word = hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else hashes
        rolled = np.where(inside, mix(rolled * _STEP + word), rolled)
    owner = owner[at]
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    rolled, owner = rolled[new], owner[new]
    return np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]), rolled
