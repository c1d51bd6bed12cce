"""Helpers that compare a DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


LEDGER = ("event_log", "table_status", "status_patches", "dump_manifests", "dump_lines",
          "staged_files", "target_tables", "source_catalog")


def duckdb_rows(folder: str, sql: str, tables=LEDGER):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str):
    """The DataFrame equals the DuckDB statement's result as a multiset."""
    cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    g, e = as_multiset(got), as_multiset(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
