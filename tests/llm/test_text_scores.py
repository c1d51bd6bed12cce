"""Language, toxicity, repetition and licences: held-out accuracy and brute force."""

from __future__ import annotations

import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from tabletrek.llm import jobs, language_id, licenses, repetition, toxicity


def test_codewords_split_every_column_and_stay_apart():
    for n in (2, 3, 4, 5, 9, 30):
        code = language_id.codewords(n)
        assert code.shape[0] == n and (np.abs(code.sum(axis=0)) < n).all()
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (1 if n < 4 else 4)


def test_language_of_held_out_documents(spark, small_tables):
    truth = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang")
    held_out = jobs.document_languages(spark, small_tables).filter("held_out").join(truth, "doc_id").collect()
    assert len(held_out) > 100
    assert sum(r.lang == r.lang_pred for r in held_out) / len(held_out) > 0.97


def test_language_of_odd_documents(spark, odd_docs, small_tables):
    model = language_id.fit(spark.read.parquet(f"{small_tables}/documents.parquet"))
    found = {r.doc_id: r.p for r in odd_docs.select("doc_id", language_id.predict(F.col("text"), model).alias("p")).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 7))
    assert found[8].lang_pred == "de"
    one = language_id.fit(odd_docs)
    assert one.languages == ["en"]
    nothing = language_id.fit(odd_docs.limit(0))
    for model, want in ((one, "en"), (nothing, "und")):
        assert odd_docs.filter("doc_id = 8").select(language_id.predict(F.col("text"), model).alias("p")).first().p.lang_pred == want


def test_toxicity_of_held_out_documents(spark, small_tables):
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = jobs.document_toxicity(spark, small_tables).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_block_bounds_never_lose_a_neighbour():
    random = np.random.default_rng(2)
    vectors = random.random((900, 12)) * (random.random((900, 12)) < 0.3)
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    names = {bytes([97 + i]): i for i in range(12)}
    index = toxicity.ExampleIndex(names, np.ones(12), np.arange(900), np.zeros(900, dtype=bool), [(np.flatnonzero(v), v[v > 0]) for v in vectors], 0.1)
    for query in vectors[:50]:
        at = np.flatnonzero(query)
        got = [c for c, _ in index.nearest(at, query[at], 10)]
        want = np.sort(vectors @ query)[::-1][:10]
        assert np.allclose(got, want[want > 1e-9][: len(got)], atol=1e-5) and len(got) == (want > 1e-9).sum()


def test_frequent_and_rare_terms_find_the_same_neighbours_as_brute_force():
    random = np.random.default_rng(5)
    often = np.r_[np.full(5, 0.5), np.full(200, 0.02)]
    vectors = random.random((700, 205)) * (random.random((700, 205)) < often)
    vectors[300:310] = vectors[0]
    vectors[5] = 0
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    sparse = [(np.flatnonzero(v), v[v > 0]) for v in vectors]
    index = toxicity.ExampleIndex({b"%d" % i: i for i in range(205)}, np.ones(205), np.arange(700), np.zeros(700, dtype=bool), list(sparse), 0.1)
    assert len(index.frequent) == 5 and len(index.posting_example) > 1000
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    for near, cosine in zip(index.nearest_of_all(sparse, 10, themselves=True), cosines, strict=True):
        want = np.sort(cosine)[::-1][:10]
        assert np.allclose([c for c, _ in near], want[want > 1e-9], atol=1e-5)
        assert np.allclose([cosine[i] for _, i in near], [c for c, _ in near], atol=1e-5)


def test_toxicity_without_examples(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (99, 0), (None, 1)], "doc_id long, toxic int")
    for few in (labels, labels.limit(0)):
        index = toxicity.fit(odd_docs, few)
        rows = odd_docs.select(toxicity.toxicity(F.col("text"), index).alias("t")).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.t.score <= 1 and r.t.evidence == [] for r in rows)


def by_hand(text, least):
    """Repeated words found by comparing every two places of a text."""
    w = text.split()
    n = len(w)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and w[i + k] == w[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    covered = {i + d for i, k in enumerate(longest) if k >= least for d in range(k)}
    triples = {i + d for i, k in enumerate(longest) if k >= 3 for d in range(3)}
    return [n, len(triples), len(covered), max([k for k in longest if k >= least], default=0)]


def test_repeats_match_brute_force():
    random.seed(4)
    texts = [" ".join(random.choices("abcde"[: random.randint(1, 5)], k=random.randint(0, 40))) for _ in range(200)]
    for least in (1, 3, 5):
        for text, row in zip(texts, repetition.measure(texts, least)):
            assert [row[0], row[4], row[5], row[6]] == by_hand(text, least)


def test_quality_measures_of_odd_texts(odd_docs):
    rows = {r.doc_id: r.m for r in odd_docs.select("doc_id", repetition.repetition(F.col("text")).alias("m")).collect()}
    assert all(tuple(rows[i]) == (0,) * 7 for i in (0, 1, 2))
    assert (rows[6].n_words, rows[6].n_covered_words, rows[6].longest_repeat) == (30_000, 30_000, 29_999)
    assert (rows[7].n_symbols, rows[7].word_chars) == (3, 9)
    lines = repetition.measure(["é é\n\né é\n \nx"], 5)[0]
    assert (lines[1], lines[3]) == (5, 1)


def test_licences_by_sentence_sequences():
    scanner = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    names = lambda text: [n for n, _ in scanner.licences(text)]
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert names("Some text.\nReleased under the MIT License.\nMore") == ["MIT"]
    assert names("\n".join(bsd)) == ["BSD-3-Clause"]
    assert names(" ".join(bsd[:3]).replace(" in ", "\nin ")) == ["BSD-2-Clause"]
    assert names("\n".join(bsd[1::-1])) == []
    assert names("He has a driving license.") == names("") == names(None) == []


GPL3_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def in_comment(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in textwrap.fill(text, 70).split("\n"))


def test_licences_in_notices_and_comment_headers():
    """The holders are made up."""
    scanner = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    names = lambda text: [n for n, _ in scanner.licences(text)]
    assert names("<one line to give the program's name>\n\n" + GPL3_NOTICE) == ["GPL-3.0"]
    assert names("".join(f"# {line}\n" for line in GPL3_NOTICE.split("\n"))) == ["GPL-3.0"]
    for mark in ("*", "#", "//"):
        grant, notice = (in_comment(licenses.SENTENCES[k], f" {mark}") for k in ("mit-grant", "mit-notice"))
        for gap in ("\n", f"\n {mark}\n"):
            assert names(f"/*\n {mark} Copyright 2020 Name{gap}{grant}{gap}{notice}\n */\nint x;") == ["MIT"]
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert names("\n".join(bsd).replace("the copyright holder nor", "Name Inc. nor")) == ["BSD-3-Clause"]
    assert names("It is not released under the MIT License.") == []


def test_common_licences_and_their_versions():
    scanner = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    assert scanner.hints is licenses.HINTS
    gnu = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": [gnu.format("General Public License", 2), "// SPDX-License-Identifier: GPL-2.0-only\n#include <x.h>", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright"],
        "LGPL-2.1": [gnu.format("Lesser General Public License", "2.1")], "LGPL-3.0": ["Licensed under the GNU LGPL v3."], "AGPL-3.0": [gnu.format("Affero General Public License", 3).replace(";", ",", 1).replace("software,", "software:")],
        "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"],
        "ISC": ["Copyright 2020 Name\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."],
        "Unlicense": ["This is free and unencumbered software released into the public domain.\n\nAnyone is free"], "CC0-1.0": ["Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n", "Released under CC0."],
        "CC-BY-SA-3.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."],
    }
    assert {k: [[n for n, _ in scanner.licences(t)] for t in v] for k, v in texts.items()} == {k: [[k]] * len(v) for k, v in texts.items()}


def test_announcements_in_whole_sentences():
    """The projects and holders are made up."""
    scanner = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    names = lambda text: [n for n, _ in scanner.licences(text)]
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This file is licensed under the MIT License.": ["MIT"],
        "Foo is licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "All code of Foo and Bar 2 is released under the GPL v3.": ["GPL-3.0"],
        "None of this is licensed under the MIT License.": [],
        "It is not released under the MIT License.": [],
        "Foo is not licensed under the MIT License.": [],
        "Ask whether it is licensed under the MIT License.": [],
    }
    assert {t: names(t) for t in texts} == texts
    bsd = "\n".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    assert names(bsd.replace("the copyright holder nor", "Some Very Long Name, " * 50 + "Inc. nor")) == ["BSD-3-Clause"]


def test_licences_of_odd_documents(spark, odd_docs):
    rows = odd_docs.select("doc_id", licenses.licences(F.col("text")).alias("found")).collect()
    assert len(rows) == odd_docs.count() and all(r.found == [] for r in rows)
    assert odd_docs.limit(0).select(licenses.licences(F.col("text"))).count() == 0
