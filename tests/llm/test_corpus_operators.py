"""Corpus operators against plain Python statements of their results. All texts here are made up for the tests."""

import itertools
import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm import fingerprints, language_model, licenses, near_duplicates, packing, pages, pieces, quality_rules, token_files, toxicity
from eventloom.llm.textcolumns import window_hashes, words
from eventloom.llm.tokens import TokenEncoder, default_tokenizer_file

WORDS = [a + b for a, b in itertools.product(["ka", "lo", "mi", "ru", "Te", "vé"], ["do", "na", "shi", "x", "12", "."])]
ODD = [None, "", " ", "\n \t", "one", "a  b\n c", "word " * 3000, "日本 語 é́ \U0001f600", "one", "it's 3,5 <|endoftext|>  x"]


def made_up(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, 150))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_up(60)
    rows = [(i, t, None, "steps") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, ids string").repartition(3)


def encoded(file, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_direct_encoding(file):
    texts = ODD + made_up(20)
    encoder = TokenEncoder(default_tokenizer_file(file))
    for _ in range(2):
        starts, ids = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == encoded(file, texts)


def test_packing_holds_every_id_once(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = {k: ids + [0] for k, ids in zip(texts, encoded("byte_bpe_50k.json", texts.values()))}
    rows = packing.pack_documents(docs, default_tokenizer_file("byte_bpe_50k.json")).collect()
    got = {k: [] for k in want}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(got[r.doc_id]) and r.length == len(r.ids) and r.ids_crc32 == crc(r.ids)
        got[r.doc_id] += r.ids
    assert got == want
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert packing.pack_documents(docs.limit(0), default_tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_cutting_patterns_use_every_item():
    rng = random.Random(3)
    counts = {k: rng.randint(1, 400) for k in range(1, 129)}
    patterns, used = packing.cutting_patterns(counts, 128), Counter()
    for times, uses in patterns:
        assert sum(k * n for k, n in uses.items()) <= 128
        used.update({k: n * times for k, n in uses.items()})
    assert used == counts
    assert sum(t for t, _ in patterns) <= 1.03 * sum(k * n for k, n in counts.items()) / 128


def test_token_files_round_trip(spark, docs, scratch):
    file = default_tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, scratch + "/ids", file)
    rows = sorted(token_files.read_token_files(spark, scratch + "/ids").collect(), key=lambda r: r.doc_id)
    texts = [r.text for r in sorted(docs.collect(), key=lambda r: r.doc_id)]
    assert [r.ids for r in rows] == [ids + [1] for ids in encoded("word_bpe_49k.json", texts)]
    assert [r.start for r in rows] == [0, *itertools.accumulate(len(r.ids) for r in rows)][:-1]
    digests = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_digests(spark, scratch + "/ids").collect()}
    assert digests == {r.doc_id: (r.start, len(r.ids), crc(r.ids)) for r in rows}


def test_grammar_shrinks_repeats_and_expands_again():
    rng = np.random.default_rng(5)
    ids = np.tile(rng.integers(0, 50, 40), 200)
    ends = np.zeros(len(ids), bool)
    ends[99::100] = True
    symbols, _, rules, lengths = token_files.compress(ids, ends, 50)
    assert len(symbols) < len(ids) / 4 and (token_files.expand(symbols, rules, 50) == ids).all()
    assert all(len(token_files.expand(np.array([50 + k]), rules, 50)) == n for k, n in enumerate(lengths))


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(6)
    ids = rng.integers(10, 5000, 20000)
    for at in range(0, 20000, 500):
        ids[at : at + 8] = range(8)
    symbols, _, rules, _ = token_files.compress(ids, np.zeros(len(ids), bool), 5000)
    assert max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values()) < token_files.LEAST_USES
    assert (token_files.expand(symbols, rules, 5000) == ids).all()


def brute_groups(texts, size, percent=80):
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # small blocks, so that large buckets are split here too
    rng = random.Random(9)
    base = [rng.choices(WORDS, k=120) for _ in range(4)]
    copies = []
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(["zz", "yy", "qq"])
            copies.append(" ".join(copy))
    texts = ODD[:6] + copies + copies[:5] + made_up(10)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(brute_groups(texts, 4)))
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)


def test_licences_by_sentence_order(spark):
    wrapped = "x.\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software.\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND."
    texts = ["Text.\nReleased under the MIT License.\nMore", wrapped, "\n\n".join(reversed(wrapped.split("\n\n"))), None, "", "A licence to write."]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in rows} == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: []}


def test_standard_notices_of_every_licence(spark):
    warranty = "\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details."
    gpl = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version." + warranty
    bsd = "Copyright 2020 A. Person\n\nRedistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution."
    names = "\n\n3. Neither the name of the copyright holder nor the names of its contributors\n   may be used to endorse or promote products derived from this software without\n   specific prior written permission."
    mit = "MIT License\n\nCopyright (c) 2020 A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED."
    apache = "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n"
    notices = [
        (gpl.format(":", ",", 3), ["GPL"]),
        (gpl.format(";", ";", 2), ["GPL"]),
        (bsd, ["BSD-2-Clause"]),
        (bsd + names, ["BSD-3-Clause"]),
        (mit, ["MIT"]),
        ("Copyright 2020 A. Person\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\n" + apache, ["Apache-2.0"]),
        (apache.capitalize(), ["Apache-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("The code is released under the Apache License 2.0.", ["Apache-2.0"]),
        ("This project is licensed under the GNU General Public License v3.0 - see LICENSE.", ["GPL-3.0"]),
        ("It is licensed under the GNU General Public License, version 2 or later.", ["GPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms may apply.", ["CC-BY-SA"]),
        ("This work is licensed under CC BY-NC 4.0. To view a copy, visit the site.", ["CC-BY-NC"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", []),
        ("Copyright 2020 A. Person. All rights reserved.", ["Proprietary"]),
        ("This project is not licensed under the MIT License.", []),
        ("If your code is licensed under the MIT License, add a notice.", []),
        ("Nothing here is licensed under the MIT License.", []),
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note)", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause OR Unknown-1.0 */", ["BSD-3-Clause", "GPL-2.0"]),
        ("MIT License\n\nMore text.", ["MIT"]),
        ("The MIT License (MIT)\n", ["MIT"]),
        ("Name: x\nLicense: Apache-2.0\nVersion: 1", ["Apache-2.0"]),
        ("License: to be decided", []),
        ("Driving license or mit", []),
        ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at the site.", ["MPL-2.0"]),
        (gpl.format(";", ";", 2).replace("GNU General", "GNU Lesser General"), ["LGPL"]),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(notices)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in rows} == {i: names for i, (_, names) in enumerate(notices)}
    assert {name for name, _ in licenses.RULES} == {name for _, names in notices for name in names}


def test_language_model_counts_and_prefers_seen_text(spark):
    texts = made_up(200) + [None, "unseen words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [None] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
    held = [r for i, r in rows.items() if i % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - 0.02 * sum(r.n_tokens for r in held)


def test_language_model_equals_a_plain_statement(spark):
    texts = made_up(150, seed=8) + [None, "unseen ka words", "ka"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = ["".join(c.lower() if c.isascii() else c for c in t or "").split() + [None] for t in texts]
    pairs_of = lambda ws: list(zip([None, *ws[:-1]], ws))
    train = [ws for i, ws in enumerate(tokens) if i % 4]
    word, pair = Counter(w for ws in train for w in ws), Counter(p for ws in train for p in pairs_of(ws))
    total, known = sum(word.values()), len(word)
    kind = lambda n: int(math.log2(n)) + 1 if n else 0
    estimates = lambda p, own: ((pair[p] - own) / max(word[p[0]] - own, 1), (word[p[1]] - own) / (total - own), 1 / (known + 1))
    rounded = lambda p: 2 ** (-round(-4 * math.log2(p)) / 4) if p else 0  # learning rounds to quarters of a factor of two
    places = [(kind(word[p[0]] - 1), estimates(p, 1)) for ws in train for p in pairs_of(ws)]
    places = [(k, (rounded(pair), rounded(one), floor)) for k, (pair, one, floor) in places]
    weights = {k: (1 / 3, 1 / 3, 1 / 3) for k in range(32)}
    for _ in range(50):
        sums = {k: [1e-3] * 3 for k in weights}
        for k, ps in places:
            shares = [w * p for w, p in zip(weights[k], ps if k else (0, *ps[1:]))]
            for j, share in enumerate(shares):
                sums[k][j] += share / sum(shares)
        weights = {k: [s / sum(row) for s in row] for k, row in sums.items()}
    weights[0] = [0, *(w / sum(weights[0][1:]) for w in weights[0][1:])]
    for i, ws in enumerate(tokens):
        want = sum(math.log10(sum(w * q for w, q in zip(weights[kind(word[p[0]])], estimates(p, 0)))) for p in pairs_of(ws))
        assert got[i] == pytest.approx(want, rel=1e-6)


def test_packed_keys_stay_apart():
    """Keys that differ only in their lowest, middle or highest bits."""
    for shards in (2, 3, 1000, 1 << 20):
        width = 2**64 // shards + 1
        for shard in (0, shards - 1):
            top = min(width, 2**64 - shard * width) - 1
            keys = np.unique(np.array([shard * width + d for d in (0, 1, 2, 3, 1 << 20, (1 << 20) + 1, top // 2, top - 2, top - 1, top)], np.uint64))
            assert language_model._unpack(language_model._pack(keys, shard, shards), shard, shards).tolist() == keys.tolist()


def test_language_model_counts_beyond_32_bits():
    docs = pa.table({"doc_id": [1, 2], "text": ["a b a", ""], "train": [True, True], "batch": pa.array([0, 0], pa.int32())})
    asked = language_model._ask(docs, 3)
    many = [language_model._squeezed(np.full(len(language_model._restored(c)) // 4, 3_000_000_000, "<u4").tobytes()) for c in asked.column("counts").to_pylist()]
    asked = asked.set_column(3, "counts", pa.array(many, pa.binary()))
    answers = []
    for k in range(asked.num_rows):
        one = asked.slice(k, 1)
        answers.append(language_model._answer(pa.concat_tables([one, one, one] if k else [one]), 3).slice(0, 1))
    found = language_model._look_up(docs, pa.concat_tables(answers), 3)
    _, words, pairs, _ = language_model._counts(found.combine_chunks().to_batches()[0])
    assert len(words) == len(pairs) == 5 and set(words) | set(pairs) == {3_000_000_000, 9_000_000_000}
    assert words[0] == words[2] and words[3] == words[4]


def test_pieces_equal_the_sentencepiece_library(docs):
    import sentencepiece

    file = default_tokenizer_file("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.encode_and_decode(docs, file).collect():
        assert r.ids == own.encode(texts[r.doc_id]) and r.decoded == own.decode(r.ids)


def learned(spark, texts, toxic):
    """A toxicity model from texts and their labels."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return toxicity.train_toxicity(docs, spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, toxic int"))


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = random.Random(4)
    texts, labels = made_up(600, seed=6), []
    for k in range(len(texts)):
        labels.append(k % 4 == 0)
        if labels[-1]:
            words = texts[k].split()
            for _ in range(3):
                words.insert(rng.randrange(len(words) + 1), rng.choice(["grumbly", "snarfed", "blorked"]))
            texts[k] = " ".join(words)
    model = learned(spark, texts[:400], labels[:400])
    scores = toxicity._judged(model, pa.array(texts[400:] + ODD))[0]
    assert ((scores[:200] >= 0.5) == np.array(labels[400:])).mean() > 0.98
    assert (scores[200:] < 0.5).all()


def test_marginals_equal_a_sum_over_all_states():
    """Sentences short enough to list every sequence of states."""
    rng = np.random.default_rng(2)
    lengths, change = np.array([1, 4, 6]), rng.normal(size=(2, 2))
    scores, starts = rng.normal(size=lengths.sum()), np.cumsum(lengths) - lengths
    got, moved = toxicity._Chains(starts, lengths).marginals(scores, change)
    want, pairs = np.zeros(len(scores)), np.zeros((2, 2))
    for a, n in zip(starts, lengths):
        ways = list(itertools.product([0, 1], repeat=int(n)))
        weight = np.array([math.exp(sum(scores[a + i] for i in range(n) if w[i]) + sum(change[x, y] for x, y in zip(w, w[1:]))) for w in ways])
        for w, share in zip(ways, weight / weight.sum()):
            want[a : a + n] += share * np.array(w)
            for x, y in zip(w, w[1:]):
                pairs[x, y] += share
    assert got == pytest.approx(want) and moved == pytest.approx(pairs)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_without_labels_of_both_classes_nothing_is_toxic(spark, label):
    docs = spark.createDataFrame(list(enumerate(made_up(20) + [None])), "doc_id long, text string")
    labels = spark.createDataFrame([(k, label) for k in range(10)], "doc_id long, toxic int")
    assert toxicity.clean_documents(docs, toxicity.train_toxicity(docs, labels)).count() == 21


def test_toxicity_learns_from_texts_without_full_stops(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([w.strip(".") for w in WORDS], k=rng.randint(61, 200))) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [t + " grumbly ka lo" if bad else t for t, bad in zip(texts, toxic)]
    model = learned(spark, texts, toxic)
    assert model.emission[0][-1] > 1 and model.change.any()
    assert ((toxicity._judged(model, pa.array(texts))[0] >= 0.5) == toxic).all()


def test_main_text_of_unseen_pages():
    long = "The bridge was closed for repairs and will open again in spring, said the mayor. " * 3
    page = (
        f"<html><head><title>T</title></head><body><div class='navbar'><a href=/>Home</a></div><main><h1>Bridge &amp; road</h1><p>{long}<p>Short  one.<script>if (a<b) x('</p>')</script>"
        f"<ul><li>first<li>second</ul></main><div id='reader-comments'><p>{long}</p></div><footer>Imprint</footer>"
    )
    expected = f"Bridge & road\n{long.strip()}\nShort one.\nfirst\nsecond"
    assert pages.main_texts([page, "", "<"], *pages.trained()) == [expected, "", "<"]  # a lone "<" is text


def test_plain_pages_and_linked_lists_keep_their_text():
    long = "The bridge was closed for repairs and will open again in spring, said the mayor. " * 3
    page = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Bridge</h1><p>{long}</p><ul><li><a href=/a>First report</a><li><a href=/b>Second report</a></ul></article></body>"
    plain = {
        "<html><body><h1>Bridge</h1><p>It is closed.</p><p>It opens in spring.</p></body></html>": "Bridge\nIt is closed.\nIt opens in spring.",
        "It is <b>closed</b>.": "It is closed.",
        "<body>It is closed.</body>": "It is closed.",
        "<p>It is closed.</p>": "It is closed.",
        page: f"Bridge\n{long.strip()}\nFirst report\nSecond report",
    }
    assert pages.main_texts(list(plain), *pages.trained()) == list(plain.values())


@pytest.mark.parametrize("bad", ["<a ", "<a '", "<a \"x'", "<div></section></p>", "</section>", "<blockquote>"])
def test_page_time_grows_with_its_length(bad):
    def seconds(n):
        page = "<div>" * (n // 20) + bad * n
        start = time.process_time()
        pages.Tree(page)
        return time.process_time() - start

    seconds(2000)
    assert seconds(32_000) < 40 * max(seconds(4000), 0.01)  # eight times the length


@pytest.mark.parametrize(
    "between, text",
    [
        ("<svg class='i'/>", ""),
        ("<svg><title/><path d='M0'/></svg>", ""),
        ("<svg><text>drawn</text></svg>", ""),
        ("<video src=a.mp4>", ""),
        ("<div><video src=a.mp4></div>", ""),
        ("<video src=a.mp4><p>No video here.</p></video>", ""),
        ("<object data='a.pdf' />", ""),
        ("<template><template>a</template>b</template>", ""),
        ("<button-row></button-row>", ""),
        ("<select><option>a<option>b</select>", ""),
        ("<h2><button>Why?</button></h2>", "Why?\n"),
        ("<p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> <svg><path/></svg>holds.</p>", "So x=2 holds.\n"),
    ],
)
def test_main_text_goes_on_after_embedded_elements(between, text):
    long = "The bridge was closed for repairs and will open again in spring, said the mayor. " * 3
    page = f"<body><article><p>{long}</p>{between}<p>{long}</p></article>"
    assert pages.main_texts([page], *pages.trained()) == [f"{long.strip()}\n{text}{long.strip()}"]


def test_empty_bins_borrow_in_their_own_order(spark):
    text = F.lit("one two three four five six seven eight")
    found, hashes, orders = spark.range(1).select(fingerprints.fingerprint(text), window_hashes(words(text), fingerprints.SHINGLE_WORDS), fingerprints._borrow_orders()).first()
    bins = {(h >> 57) + 64: h & 15 for h in sorted(hashes, reverse=True)}
    assert len(hashes) == 4 and found == "".join(f"{bins[i if i in bins else next(j for j in orders[i] if j in bins)]:x}" for i in range(128))


def test_fingerprints_estimate_common_shingles(spark):
    texts = ODD + made_up(60, seed=2) + [t + " " + t[:200] for t in made_up(5)]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id // 3: r for r in fingerprints.fingerprint_report(docs).collect()}
    errors = []
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        a, b = ({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (text.split(), edited.split()))
        assert rows[i].n_chars == len(text) and len(rows[i].fingerprint) == (128 if text.split() else 0)
        if len(a) > 20:
            errors.append(rows[i].near_edited - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1
    assert rows[4].fingerprint == rows[8].fingerprint


def test_quality_measures(spark):
    texts = ODD + made_up(30) + ["a b c a b c a", "x\nx\n\n\ny\nx", "### $$ a|b <c>", "same line here\n" * 40]
    rows = {r.doc_id: r for r in quality_rules.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)
