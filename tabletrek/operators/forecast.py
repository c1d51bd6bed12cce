"""How long imports would take if a target allowed several at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush, heapreplace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.functions.timefmt import elapsed_micros

KEY = ["schema_name", "table_name"]


def replay(imports: Iterable[tuple[int, int, int, int]], lanes: int) -> tuple[int, int]:
    """Number of imports, and microseconds from the first ready time to the last end.

    ``imports`` holds (ready, rows, id, duration), earliest ready first, times in
    microseconds. Whenever a lane is free, the waiting import with the fewest
    rows starts. Only those waiting are held.
    """
    waiting: list[tuple[int, int, int]] = []
    free: list[int] = []
    first = now = end = None
    n = 0

    def start_before(limit: float) -> None:
        nonlocal now, end
        while waiting and (at := max(now, free[0])) < limit:
            now = at
            heapreplace(free, done := now + heappop(waiting)[2])
            end = max(end, done)

    for ready, rows, number, duration in imports:
        if first is None:
            first = now = end = ready
            free = [ready] * lanes
        start_before(ready)
        now = max(now, ready)
        heappush(waiting, (rows, number, duration))
        n += 1
    start_before(float("inf"))
    return n, end - first


def parallel_import_forecast(durations: DataFrame, status: DataFrame, lanes: Sequence[int] = (1, 2, 4, 8)) -> DataFrame:
    """Per schema and number of ``lanes``: its imports and the seconds that they would have taken.

    A table counts if its upload and its import are finished and it has a status
    row. It is ready when its upload ends, and its import takes as long as it did.
    A replay goes through a schema's imports in the order they became ready, so
    each runs in one task, which reads them one by one.
    """
    step = lambda name: durations.filter(F.col("category") == name)
    imports = (step("UPLOAD_DATA").select(*KEY, F.unix_micros(F.col("end_time").cast("timestamp")).alias("ready"))
               .join(step("IMPORT_DATA").select(*KEY, elapsed_micros("start_time", "end_time").cast("long").alias("duration")), KEY)
               .join(status.groupBy(*KEY).agg(F.min("id").alias("id"), F.min_by("rows", "id").alias("rows")), KEY))
    ordered = (imports.select("schema_name", F.explode(F.array(*map(F.lit, lanes))).alias("lanes"), "ready", "rows", "id", "duration")
               .repartition("schema_name", "lanes").sortWithinPartitions("schema_name", "lanes", "ready"))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (schema, count), group in groupby(rows, key=lambda row: row[:2]):
            n, micros = replay((row[2:] for row in group), count)
            yield pa.RecordBatch.from_pylist([{"schema_name": schema, "lanes": count, "imports": n, "seconds": micros // 1_000_000}], schema=FORECAST)

    return ordered.mapInArrow(forecast, "schema_name string, lanes int, imports long, seconds long")


FORECAST = pa.schema([("schema_name", pa.string()), ("lanes", pa.int32()), ("imports", pa.int64()), ("seconds", pa.int64())])
