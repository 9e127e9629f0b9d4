"""Spelling variants: words that are one edit away from a far more frequent word.

Every word gets a terminator and is rotated to each of its places. A rotation without its last character is the prefix that
all words share which differ from it by that character, and a word that lacks the character has this prefix as a whole
rotation. So rotations are grouped by such prefixes: a group names every word that is one replaced, inserted or deleted
character away, and holds at most one word for each character and one without it, however large the vocabulary is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored

#: Runs of letters: A to Z, and U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "\u0000"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in ``text``, A to Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the words with so many characters and occurrences at least; null words don't count."""
    long = words.filter(F.length("word") >= least_chars)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _rotations(counts: DataFrame) -> DataFrame:
    """Each word under the prefixes that leave one of its characters out, and under its whole rotations."""
    word, size = F.col("word"), F.length("word")
    turned = lambda skip, keep: F.concat(word.substr(skip + 1, size), F.lit(_END), word.substr(F.lit(1), keep))
    letter = lambda i: word.substr(i, F.lit(1))
    # Leaving out any letter of a run of equal ones gives the same shorter word; only the first counts for that.
    without = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(turned(i, i - 1).alias("prefix"), F.lit(False).alias("whole"), ((i == 1) | (letter(i) != letter(i - 1))).alias("first")),
    )
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, i).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    return counts.select("word", "n", F.explode(F.concat(without, whole)).alias("at")).select("at.*", F.struct((-F.col("n")).alias("less"), "word").alias("own"))


def near_words(counts: DataFrame) -> DataFrame:
    """For every word of ``counts`` (distinct ``word``, and ``n``): how many are one edit away, and the most frequent of them.

    Returns word, n, n_near, and near and near_n (null if there are none; of equally frequent words the smallest).
    """
    group = F.sort_array(F.collect_list(F.struct("own", "whole", "first")))
    groups = _rotations(counts).groupBy("prefix").agg(group.alias("all")).filter(F.size("all") > 1)
    pick = lambda condition: F.filter("all", condition)
    groups = groups.select(pick(lambda m: ~m["whole"]).alias("cut"), pick(lambda m: m["first"]).alias("first"), pick(lambda m: m["whole"]).alias("whole"))
    best = lambda members, k: F.get(members, F.lit(k))["own"]
    entry = lambda m, near, found: F.struct(m["own"].alias("own"), near.cast("long").alias("near"), found.alias("best"))

    def replaced(m):
        other = F.when(best(F.col("cut"), 0) == m["own"], best(F.col("cut"), 1)).otherwise(best(F.col("cut"), 0))
        shorter = F.when(m["first"], best(F.col("whole"), 0))
        return entry(m, F.size("cut") - 1 + F.when(m["first"], F.size("whole")).otherwise(0), F.least(other, shorter))

    members = F.concat(F.transform("cut", replaced), F.transform("whole", lambda m: entry(m, F.size("first"), best(F.col("first"), 0))))
    found = groups.select(F.explode(members).alias("m")).select("m.own.word", (-F.col("m.own.less")).alias("n"), "m.near", "m.best")
    alone = counts.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    words = found.unionByName(alone).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return words.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def variant_forms(words: DataFrame, factor: int = 5, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """Each frequent word with the form that it is probably a variant of, and the root that its forms lead to.

    ``words`` has one row for each occurrence in ``word``; other columns are ignored, null and short words don't count. A word's
    form is the most frequent word one edit away, if that is at least ``factor`` (2 or more) times as frequent. Without
    words there are no rows.

    Returns word, form, root (the word itself without a form), n, n_near and form_n.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead in a circle")
    counts = stored(word_counts(words, least_chars, least_count), "word-counts")
    is_form = F.col("near_n") >= factor * F.col("n")
    found = near_words(counts).select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n"))
    found = stored(found, "word-forms")
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    longest = math.log(max(most / least_count, 1), factor)  # every step multiplies the count
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
