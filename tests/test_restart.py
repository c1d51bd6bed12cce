"""Moves that are stopped, share a ledger or meet a bad table. All tables and dump texts are made up here."""

from __future__ import annotations

import tempfile

import pytest


class Stopped(BaseException):
    """Ends a run as a kill would: nothing in the library handles it."""


def _stop(*args, **kwargs):
    raise Stopped


def test_names_with_a_trailing_line_feed_are_other_names(spark):
    from tabletrek.functions.names import name_like
    df = spark.createDataFrame([("abc",), ("abc\n",)], "t string")
    assert [r[0] for r in df.filter(name_like("t", ["abc"])).collect()] == ["abc"]
