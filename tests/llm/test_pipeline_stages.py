"""Stages of the corpus pipeline on odd documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: repeated ones, two texts under one id, and copies without an id."""
    a, b, c, d = ("one two three four five six", "red green blue black white grey", "a row without an id", "another text that has no id either")
    rows = [(1, a)] * 5 + [(2, a), (None, a), (3, b), (3, "quite another text under this id"), (4, b)] + [(None, c)] * 3 + [(None, d), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n int")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(i for i, _ in found if i) == [1, 3, 5]
    assert sorted(t for i, t in found if i is None) == sorted([c, d])


def test_documents_stay_without_language_labels(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [3, 3, 4, 5, 6, 8, 9, None]))
