"""Scalar helpers: durations, exact ratios, display formats, LIKE patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabletrek import schemas
from tabletrek.functions import names, timefmt
from tabletrek.operators import reports


def test_sec_to_time_published_totals(spark):
    df = spark.createDataFrame([(339,), (16105,), (3944,), (3_600_000,), (None,)], "s long")
    got = [r[0] for r in df.select(timefmt.sec_to_time("s")).collect()]
    assert got == ["00:05:39", "04:28:25", "01:05:44", "1000:00:00", None]


def test_elapsed_seconds_truncates_the_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 900000),
                                 dt.datetime(2024, 1, 1, 10, 0, 2, 100000))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(timefmt.elapsed_seconds("a", "b").alias("s"),
                    timefmt.micros_to_time(timefmt.elapsed_micros("a", "b")).alias("t")).first()
    assert (row["s"], row["t"]) == (1, "00:00:01.200000")


def test_exact_rounding_half_up(spark):
    df = spark.createDataFrame([(5, 2), (1, 3), (2, 3), (10, 0), (12221311, 12101)], "n long, d long")
    got = [r[0] for r in df.select(timefmt.ratio_scaled("n", "d", 2)).collect()]
    assert got == [250, 33, 67, None, 100994]


def test_grouped_numbers(spark):
    df = spark.createDataFrame([(1034458,), (0,), (None,)], "x long")
    got = [r[0] for r in df.select(timefmt.format_grouped("x")).collect()]
    assert got == ["1,034,458", "0", None]


def _eta(spark, imported_tables, rows_imported, seconds, remaining_rows):
    """Imports whose sums match a published progress snapshot, one table left."""
    base = dt.datetime(2017, 11, 14, 13, 0, 0)
    pairs, rows = [], []
    per_rows = rows_imported // imported_tables
    per_secs = seconds // imported_tables
    for i in range(imported_tables):
        last = i == imported_tables - 1
        r = rows_imported - per_rows * (imported_tables - 1) if last else per_rows
        s = seconds - per_secs * (imported_tables - 1) if last else per_secs
        pairs.append(("next", f"t{i}", "IMPORT_DATA", base, base + dt.timedelta(seconds=s), s, None))
        rows.append((i + 1, "next", f"t{i}", *["N", "Y", "N", "Y", "N", "Y", "N", "Y", "N"], r))
    rows.append((imported_tables + 1, "next", "rest", *["N"] * 9, remaining_rows))
    durations = spark.createDataFrame(pairs, schemas.DURATIONS)
    status = spark.createDataFrame(rows, schemas.STATUS)
    return reports.eta_by_rows(durations, status).first().asDict()


def test_row_based_eta_matches_published_snapshots(spark):
    mid = _eta(spark, 405, 12_221_311, 12_101, 1_034_458)
    assert (mid["seconds_remaining"], mid["time_remaining"], mid["imported_time"],
            mid["imported_avg_seconds_per_table"], mid["imported_avg_rows_per_second"]) == (
        "1,024", "00:17:04.2744", "03:21:41", "29.88", "1,009.94")
    late = _eta(spark, 503, 12_790_433, 14_925, 465_336)
    assert (late["seconds_remaining"], late["time_remaining"], late["imported_time"],
            late["imported_avg_seconds_per_table"], late["imported_avg_rows_per_second"]) == (
        "543", "00:09:02.9949", "04:08:45", "29.67", "856.98")


def test_like_patterns_are_case_sensitive_with_literal_backslash(spark):
    df = spark.createDataFrame([("image_body",), ("imageXbody",), ("Image_body",), ("a\\b",),
                                ("tmp_import_%",), ("line\nbreak",)], "t string")

    def match(*patterns):
        return sorted(r[0] for r in df.filter(names.name_like("t", patterns)).collect())

    assert match("image_body") == ["imageXbody", "image_body"]
    assert match("a\\b") == ["a\\b"]
    assert match("%\\%") == ["a\\b"]
    assert match("tmp%") == ["tmp_import_%"]
    assert match("line%") == ["line\nbreak"]
    assert match() == []
    assert names.like_to_regex("a.b") == "(?s)^a\\.b\\z"
    assert df.filter(F.col("t").rlike(names.like_to_regex("ä_"))).count() == 0
