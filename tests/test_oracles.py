"""Every report that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledger_oracle import scale_dir
from tabletrek import jobs


def test_percentiles_are_rank_accurate(spark):
    """Each reported percentile is a real value whose rank is within 1% of q x n."""
    d = scale_dir("sf0.01")
    got = {r["category"]: r for r in jobs.duration_percentiles(spark, d).collect()}
    secs = {}
    for r in jobs.table_durations(spark, d).select("category", "seconds_taken").collect():
        secs.setdefault(r["category"], []).append(r["seconds_taken"])
    assert set(got) == set(secs)
    for cat, values in secs.items():
        values.sort()
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, col, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (cat, col, v)
