"""Repeated passages against comparing all strings. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tabletrek.llm import repeated_passages
from tabletrek.llm.repeated_passages import LENGTH


@pytest.mark.parametrize("text", ["banana", "aaaaaaa", "mississippi" * 40, "z", "ab" * 500 + "c", "".join(random.Random(3).choices("abc", k=3000))])
def test_suffixes_are_sorted(text):
    order = repeated_passages.suffix_array(np.frombuffer(text.encode(), np.uint8)).tolist()
    # Suffixes that agree in LENGTH bytes may come in any order.
    assert sorted(order) == list(range(len(text)))
    keys = [text[i:i + LENGTH] for i in order]
    assert keys == sorted(keys)


def expected(texts):
    strings = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if strings[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        yield bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("together", [500, 1])
def test_what_is_left_is_what_occurs_once(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    dice = random.Random(8)
    write = lambda n: "".join(dice.choices("abcdeé ", k=n))
    passage, near = write(700), write(2500)
    texts = [write(dice.randrange(900)) + passage[dice.randrange(300):dice.randrange(400, 700)] + write(dice.randrange(900)) for _ in range(25)]
    texts += [near[:at] + "X" + near[at:] for at in range(0, 2500, 250)]
    texts += [passage] * 3 + [None, "", "a" * 399, "b" * 400, "c" * 401, " " * 3000, write(400), "over" * 400, "over" * 400]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    got = {r["doc_id"]: r for r in repeated_passages.without_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, kept in enumerate(expected(raw)):
        assert bytes(got[i]["kept"]) == kept
        assert got[i]["n_removed"] == len(raw[i]) - len(kept) == sum(r["end"] - r["start"] for r in got[i]["removed"])


def test_long_texts_are_filed_in_slices(spark, monkeypatch):
    rest = "".join(random.Random(2).choices("abcdefgh", k=1_500_000))
    docs = spark.createDataFrame([(1, rest + "!" + rest[-900:-200])], "doc_id int, text string")
    row = repeated_passages.without_repeats(docs).first()
    assert [tuple(r) for r in row["removed"]] == [(1_499_100, 1_499_800), (1_500_001, 1_500_701)]


def test_no_documents(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id int, text string")).isEmpty()
