"""Tables read in ranges of one column. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from tabletrek.sources import jdbc, ranges

DICE = random.Random(1)
NUMBERS = [DICE.randrange(90) for _ in range(300)] + [7] * 200
TEXTS = [f"{'aB é'[n % 4]}{n // 9}'\\" for n in NUMBERS]
DATES = [dt.datetime(2024, 1, 1) + dt.timedelta(days=n, microseconds=n) for n in NUMBERS]


@pytest.mark.parametrize("values, kind", [(NUMBERS, "int"), (TEXTS, "string"), (DATES, "timestamp_ntz"), ([], "date"), (["one"], "string")])
def test_ranges_hold_every_row_once(spark, tmp_path, values, kind):
    rows = [(v, i) for i, v in enumerate([*values, None, None])]
    source = spark.createDataFrame(rows, f"v {kind}, rows int")
    found = ranges.copy_in_ranges(source, "v", str(tmp_path / "copy")).collect()
    copies = [tuple(r) for i in range(len(list((tmp_path / "copy").iterdir()))) for r in spark.read.parquet(str(tmp_path / "copy" / str(i))).collect()]
    assert sorted(copies, key=lambda r: r[1]) == rows
    assert [r["rows"] for r in found if r["low"] is None] == [2]
    parts = ranges.value_ranges(source, "v")
    assert len(parts) <= 8 and all(a[1] < b[0] for a, b in zip(parts, parts[1:]))
    most = max((values.count(v) for v in values), default=0)
    assert all(r["rows"] - most <= len(values) / 4 for r in found if r["low"] is not None)


def test_conditions_for_a_database_pick_every_row_once():
    """Runs the generated SQL on rows held by this process."""
    rows = [(v,) for v in [*NUMBERS, None]]
    table = "(VALUES " + ",".join(f"({'NULL' if v is None else v})" for v, in rows) + ") AS t(v)"
    found = duckdb.sql(jdbc.ranges_query(table, "v", 8)).fetchall()
    counts = [duckdb.sql(f"SELECT count(*) FROM {table} WHERE {c}").fetchall()[0][0] for c in jdbc.range_conditions("v", found)]
    assert sum(counts) == len(rows) and counts[-1] == 1 and 3 < len(counts) <= 9
    assert jdbc.range_conditions("`d`", [(dt.date(2024, 1, 2), "it's")]) == ["`d` BETWEEN '2024-01-02' AND 'it''s'", "`d` IS NULL"]
