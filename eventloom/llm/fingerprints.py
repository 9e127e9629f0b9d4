"""Short fingerprints of texts whose agreement estimates how many word shingles two texts share.

One-permutation MinHash: every shingle of five words is hashed once, the hash's top bits name one of 128 bins and each bin
keeps its smallest hash. An empty bin borrows from the filled bin that comes first in an order of its own, which is the
same for all texts (optimal densification). Only four low bits of each bin are stored, as one hexadecimal digit, and the
likeness of two fingerprints corrects for digits that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.textcolumns import let, window_hashes, words
from eventloom.sources import read_table

BINS, SHINGLE_WORDS = 128, 5
_DIGITS = "0123456789abcdef"


def _borrow_orders() -> Column:
    """For each bin, all bins in the order in which it looks for a filled one."""
    draw = random.Random(8)
    return F.lit([draw.sample(range(BINS), BINS) for _ in range(BINS)])


def fingerprint(text: Column) -> Column:
    """The text's fingerprint of 128 hexadecimal digits; an empty string for a text without words.

    A text with fewer words than a shingle is one shingle. Equal word sequences have equal fingerprints.
    """
    top = lambda h: F.shiftright(h, 57) + BINS // 2
    orders = _borrow_orders()

    def digits(smallest: Column) -> Column:
        held = F.transform(smallest, lambda h: top(h).cast("int"))
        value = F.concat_ws("", F.transform(smallest, lambda h: F.substring(F.lit(_DIGITS), (h.bitwiseAND(15) + 1).cast("int"), F.lit(1))))

        def filled(bins: Column) -> Column:
            own = lambda i: F.array_position(bins, i).cast("int")
            lent = lambda i: own(F.array_intersect(F.get(orders, i), bins)[0])  # in the order of the first array
            place = lambda i: let(own(i), lambda p: F.when(p > 0, p).otherwise(lent(i)))
            return let(value, lambda v: F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(v, place(i), F.lit(1)))))

        return let(held, filled)

    def binned(hashes: Column) -> Column:
        return let(F.sort_array(hashes), lambda s: let(F.filter(s, lambda h, i: (i == 0) | (F.shiftright(h, 57) != F.shiftright(F.get(s, i - 1), 57))), digits))

    whole = lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(w))).otherwise(window_hashes(w, SHINGLE_WORDS))
    return let(words(text), lambda w: F.when(F.size(w) == 0, F.lit("")).otherwise(let(whole(w), binned)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1; two texts without words are alike, one without words is like no other."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1))))
    corrected = F.greatest(F.lit(0.0), (same / BINS - 1 / 16) / (1 - 1 / 16))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(corrected)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row with the next smaller doc_id; after the smallest comes the largest.

    Rows meet in ranges of doc_id of about equal size, four to a shuffle partition. The row at a range's end also goes to
    the neighbouring range, so no task sees more than its own range.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / ranges for k in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges), F.max("doc_id")).first()
    cuts = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])})
    if not cuts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = F.lit(cuts)
    own = F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))
    lent = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(F.struct(own.alias("range"), F.lit(0).alias("lent")), F.struct(F.pmod(own + 1, F.lit(len(cuts))).alias("range"), F.lit(1).alias("lent"))))
    placed = docs.withColumn("at", F.explode(F.coalesce(lent, F.array(F.struct(own.alias("range"), F.lit(0).alias("lent"))))))
    order = Window.partitionBy("at.range").orderBy("at.lent", F.desc("doc_id"))
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).filter("at.lent = 0").drop("at")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text that ends like the next document begins.

    ``docs`` needs ``doc_id`` (long, no repeats) and ``text`` (null counts as empty); other columns are ignored and rows
    without a doc_id are left out. The edited text has the last half of the code points replaced by as many first ones of
    the next document in descending doc_id, or by all of it if it is shorter.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness of the
    fingerprint to those of the edited text and of the next document).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).filter("doc_id is not null")
    rows = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    near = lambda other: likeness(F.col("fingerprint"), F.col(other))
    return rows.select("*", near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next")).drop("next_fingerprint")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited texts."""
    return fingerprint_report(read_table(spark, tables, "documents"))
