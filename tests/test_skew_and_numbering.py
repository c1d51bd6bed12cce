"""The hot-key path of START/END pairing and the distributed dense numbering."""

from __future__ import annotations

import datetime as dt
import random

from tabletrek import schemas
from tabletrek.operators import durations as dur


def _generated_log(spark, seed: int = 7):
    """A made-up log: one table re-transferred in 400 chunks, 50 ordinary tables,
    ENDs logged before the first START, exact repeats and a blank-name run event."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows, i = [], 0

    def add(schema, table, cat, action, secs, micros=0):
        nonlocal i
        i += 1
        rows.append((i, base + dt.timedelta(seconds=secs, microseconds=micros), schema, table, cat,
                     action, None))

    for k in range(400):
        add("legacy_core", "audit_trail", "UPLOAD_DATA", "START", 1000 + 10 * k)
        add("legacy_core", "audit_trail", "UPLOAD_DATA", "END", 1000 + 10 * k + rnd.randint(0, 9),
            rnd.randint(0, 999_999))
    add("legacy_core", "audit_trail", "UPLOAD_DATA", "END", 500)  # before any START
    for t in range(50):
        start = rnd.randint(0, 5000)
        add("shop", f"t{t}", "IMPORT_DATA", "START", start, rnd.randint(0, 999_999))
        if t % 7:
            add("shop", f"t{t}", "IMPORT_DATA", "END", start + rnd.randint(0, 100),
                rnd.randint(0, 999_999))
    add("shop", "  ", "IMPORT", "START", 0)
    rows.extend(rows[:30])  # repeated rows
    return spark.createDataFrame(rows, schemas.EVENT_LOG), rows


def _brute_force(rows):
    keys = {}
    for _, created, schema, table, cat, action, _ in rows:
        if table.strip() == "":
            continue
        keys.setdefault((schema, table, cat), []).append((action, created))
    out = {}
    for key, events in keys.items():
        starts = [c for a, c in events if a == "START"]
        if not starts:
            continue
        s = min(starts)
        ends = [c for a, c in events if a == "END" and c >= s]
        if ends:
            e = min(ends)
            out[key] = (s, e, int((e - s).total_seconds() // 1) if e >= s else None)
    return out


def test_salted_pairing_matches_brute_force(spark):
    log, rows = _generated_log(spark)
    want = _brute_force(rows)
    for buckets in (1, 3, 32):
        got = {(r["schema_name"], r["table_name"], r["category"]):
               (r["start_time"], r["end_time"], r["seconds_taken"])
               for r in dur.table_durations(log.repartition(6), salt_buckets=buckets).collect()}
        assert got == want, buckets
