from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and long texts, a null id and columns whose names operators use too."""
    texts = [None, "", " \n\t ", "one two three four five six", "one two three four five six", "ONE two  three four\nfive six", "x " * 30_000, "!!! ### 123", "Größe und Straße der Stadt", "a\x00b \U0001f600 é"]
    rows = [(i, t, "en", 0, 0.5, [i]) for i, t in enumerate(texts)] + [(None, "a row without an id", None, None, None, None), (3, texts[3], "en", 0, 0.5, [3])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fp int, score double, words array<int>")
