"""Import forecasts and table synchronisation against plain versions. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from tabletrek import schemas
from tabletrek.operators import forecast


def second_by_second(imports, lanes):
    """Seconds from the first ready time to the last end, by looking at every second in turn."""
    waiting, running, last = list(imports), [], 0
    now = first = min(i[0] for i in imports)
    while waiting or running:
        while True:
            running = [end for end in running if end > now]
            ready = [i for i in waiting if i[0] <= now]
            if not ready or len(running) >= lanes:
                break
            chosen = min(ready, key=lambda i: i[1:3])
            waiting.remove(chosen)
            running.append(now + chosen[3])
            last = max(last, now + chosen[3])
        now += 1
    return last - first


def test_forecast_matches_a_clock(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    at = lambda s: start + dt.timedelta(seconds=s)
    by_schema, steps, status = {}, [], []
    for schema in ("a", "b", "c"):
        imports = [(draw.randrange(40), draw.randrange(5), i, draw.choice((0, 1, 7, 20))) for i in range(30)]
        by_schema[schema] = imports
        for ready, rows, i, took in imports:
            steps += [(schema, f"t{i}", "UPLOAD_DATA", at(-5), at(ready)), (schema, f"t{i}", "IMPORT_DATA", at(100), at(100 + took))]
            status += [(i, schema, f"t{i}", *["Y"] * 9, rows), (i + 1000, schema, f"t{i}", *["N"] * 9, 0)]
    steps += [("a", "not_imported", "UPLOAD_DATA", at(-90), at(-80)), ("a", "no_status", "IMPORT_DATA", at(0), at(9))]
    durations = spark.createDataFrame(steps, "schema_name string, table_name string, category string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = forecast.parallel_import_forecast(durations, spark.createDataFrame(status, schemas.STATUS), (1, 2, 4))
    want = {(s, n, 30, second_by_second(imports, n)) for s, imports in by_schema.items() for n in (1, 2, 4)}
    assert {tuple(r) for r in got.collect()} == want
    assert forecast.parallel_import_forecast(durations.limit(0), spark.createDataFrame(status, schemas.STATUS)).count() == 0
