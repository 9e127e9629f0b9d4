"""Spelling variants against a comparison of all words. All words here are made up for the tests."""

import random
from collections import Counter

import pytest

from eventloom.llm.spelling import text_words, variant_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words, factor=5, chars=6, count=5):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= chars and k >= count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= factor * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = [None, "", "short"] * 9 + ["aaaaaa"] * 300 + ["aaaaaaa"] * 40 + ["aaabaaa"] * 5 + ["çaaaaa"] * 60 + ["çaaaaÿ"] * 6
    letters = "abcé"
    for _ in range(250):
        word = "".join(rng.choices(letters, k=rng.randint(5, 8)))
        words += [word] * rng.choice([1, 5, 6, 25, 30, 31, 150, 800])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = [tuple(r) for r in variant_forms(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(words)
    assert variant_forms(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        variant_forms(rows, factor=1)


def test_words_of_texts(spark):
    texts = [(1, "Über ÄPFEL, don't 3x×y"), (2, None), (3, ""), (4, "١٢ 日本")]
    rows = text_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, w) for w in ["Über", "Äpfel", "don", "t", "x×y"]]
