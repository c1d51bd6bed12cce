"""Phrase mining against counting everything. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabletrek.llm import phrases


def expected(rows, least, top):
    times, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            times.update((lang, tuple(found[i:i + k])) for k in range(1, 6) for i in range(len(found) - k + 1))
    many = {key: a for key, a in times.items() if a >= least and len(key[1]) > 1}
    rows = []
    for (lang, p), a in many.items():
        longer = [b for (other, q), b in many.items() if other == lang and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if max(longer, default=0) < a:
            score, k = min((1000 * a * words[lang] // (times[lang, p[:k]] * times[lang, p[k:]]), k) for k in range(1, len(p)))
            rows.append((lang, -score, -a, " ".join(p).encode(), times[lang, p[:k]], times[lang, p[k:]]))
    ranked, rank = [], Counter()
    for lang, score, a, p, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], p.decode(), -a, left, right, words[lang], -score))
    return ranked


@pytest.mark.parametrize("block", [8_000_000, 300, 20])
def test_the_same_phrases_as_by_counting_all(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    dice = random.Random(5)
    words = ["der", "Rote", "fuchs", "é", "a-b", " x", "lief", "ein"]
    text = lambda: "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(dice.randrange(60)))
    rows = [(dice.choice(["de", "en", None]), text()) for _ in range(150)] + [("de", None), ("de", ""), (None, " .,")] + [("en", "one two three four five six")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = [tuple(r) for r in phrases.collocations(docs, least=5, top=40).collect()]
    assert sorted(got) == sorted(expected(rows, 5, 40))


def test_an_unhelpful_sample_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE", 1e-9)
    rows = [("en", "to be or not to be")] * 3 + [("en", "not to be outdone")]
    got = [tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=3, top=9).collect()]
    assert sorted(got) == sorted(expected(rows, 3, 9))


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
