"""Column expressions on whole texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACE = r"[ \x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def window_hashes(parts: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive elements; an empty array if there are fewer."""
    count = F.size(parts) - (size - 1)
    at = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[parts[i + k] if k else parts[i] for k in range(size)]))


def count_characters(text: Column, characters: str) -> Column:
    """How many of the text's code points are one of ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
