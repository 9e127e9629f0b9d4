"""Quality rules for documents, tried in the order that rejects most for the least work.

Each rule is one condition on a document's text. A sample of the documents shows how long each rule takes and how much
it rejects; the cascade then tries the rules by rejections per second, and a document that fails one is not tested by
the next. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.scratch import stored
from eventloom.llm.textcolumns import count_characters, let, window_hashes, words
from eventloom.sources import read_table

SYMBOLS = "#*$%&|<>"
#: Share of the documents whose rules are timed.
SAMPLE = 0.01


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_characters(text: Column) -> Column:
    """Code points that belong to words."""
    return F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))


def word_count(text: Column) -> Column:
    return F.size(words(text))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(text: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words which the text has twice or more, the first one included.

    The windows' hashes are sorted together with their places (in the low bits), so equal windows are neighbours.
    """

    def covered(hashes: Column) -> Column:
        span = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes) + F.lit(1)))).cast("long")
        placed = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, span) + i))

        def places(found: Column) -> Column:
            same = lambda i, j: (i >= 0) & (j < F.size(found)) & (F.get(hashes, F.pmod(F.get(found, i), span).cast("int")) == F.get(hashes, F.pmod(F.get(found, j), span).cast("int")))
            again = F.filter(found, lambda x, i: F.coalesce(same(i - 1, i), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
            return F.sort_array(F.transform(again, lambda x: F.pmod(x, span)))

        steps = lambda at: F.transform(at, lambda x, i: F.least(F.lit(size).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(size).cast("long"))))
        return let(placed, lambda found: let(places(found), lambda at: F.aggregate(steps(at), F.lit(0).cast("long"), lambda a, b: a + b)))

    return let(words(text), lambda w: let(window_hashes(w, size), covered))


#: Rules by name: true where the measured text fails. n_words and the like are columns of ``measures``.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 6 * m["n_lines"],
}


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at."""
    return {
        "n_words": word_count(text).cast("long"),
        "word_chars": word_characters(text).cast("long"),
        "n_symbols": count_characters(text, SYMBOLS).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(text).cast("long"),
        "n_lines": (count_characters(text, "\n") + 1).cast("long"),
    }


def rule_order(docs: DataFrame, share: float = SAMPLE, seed: int = 7) -> list[str]:
    """Rule names by rejected documents per second, both measured on a sample of the documents."""
    sample = stored(docs.select(_text().alias("text")).sample(share, seed=seed), "sample")
    sample.agg(F.sum(F.length("text"))).first()
    gain = {}
    for name, rule in RULES.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(measures(F.col("text"))))).first()[0]
        gain[name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(RULES, key=gain.get, reverse=True)


def first_failure(of: dict[str, Column], order: list[str]) -> Column:
    """The name of the first rule in ``order`` that fails; null if none does. Later rules are not evaluated."""
    return F.coalesce(*[F.when(RULES[name](of), F.lit(name)) for name in order])


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with their columns.

    A null or empty text has no words and is rejected; other columns may be null, repeat or have any name.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return docs.filter(first_failure(measures(text), rule_order(docs)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measures, base_failed, kept and failed_rule (the first that rejected it).

    Only ``doc_id`` and ``text`` are used. A null or empty text measures 0 everywhere and fails. base_failed covers the
    rules on few words and on repeated windows alone.
    """
    order = rule_order(docs)
    of = measures(F.col("text"))
    measured = docs.select("doc_id", _text().alias("text")).select("doc_id", *[c.alias(n) for n, c in of.items()])
    of = {n: F.col(n) for n in of}
    failed = first_failure(of, order)
    base = RULES["few_words"](of) | RULES["repeated_windows"](of)
    return measured.select("doc_id", *[n for n in of if n != "n_lines"], base.alias("base_failed"), failed.isNull().alias("kept"), failed.alias("failed_rule"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every stored document, without the rule that came first, which depends on measured times."""
    return quality_report(read_table(spark, tables, "documents")).drop("failed_rule")
