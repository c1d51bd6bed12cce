"""Time-line views of the move: concurrency per minute and idle gaps.

Concurrency is a sweep line: each step adds +1 at its first active minute and
-1 after its last, the deltas are summed per (stage, minute) map-side, and a
running sum over the distinct minutes gives the number of active steps. The
window runs over distinct minutes, a table bounded by the length of the run
(7,200 rows for five days), however many steps there are. Long steps are not
expanded minute by minute; only the output minutes are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrek.functions.names import is_blank
from tabletrek.functions.timefmt import elapsed_micros

STAGES = ("DUMP_DATA", "UPLOAD_DATA", "IMPORT_DATA")


def _one_minute():
    return F.expr("INTERVAL 1 MINUTE")


def stage_concurrency_timeline(durations: DataFrame) -> DataFrame:
    """Per whole minute and stage: number of steps active in [m, m + 60 s).

    A step is active in a minute when it starts before the minute ends and
    ends at or after the minute starts, i.e. in every minute from the one
    holding its start to the one holding its end.
    """
    steps = durations.filter(F.col("category").isin(*STAGES)).select(
        "category",
        F.date_trunc("minute", "start_time").cast("timestamp_ntz").alias("_first"),
        F.date_trunc("minute", "end_time").cast("timestamp_ntz").alias("_last"))
    deltas = steps.select("category", F.col("_first").alias("minute"), F.lit(1).alias("d")) \
        .unionByName(steps.select("category", (F.col("_last") + _one_minute()).alias("minute"),
                                  F.lit(-1).alias("d")))
    per_minute = deltas.groupBy("category", "minute").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("category").orderBy("minute")
    levels = per_minute.select(
        "category", "minute",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active"),
        F.lead("minute").over(w).alias("_next"))
    runs = levels.filter((F.col("active") > 0) & F.col("_next").isNotNull())
    minutes = F.sequence(F.col("minute"), F.col("_next") - _one_minute(), _one_minute())
    return runs.select(F.explode(minutes).alias("minute_start"), "category",
                       F.col("active").cast("long").alias("active"))


def idle_gaps(durations: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Per schema, idle periods longer than ``min_gap_seconds`` between imports.

    An import opens a gap when it starts more than the threshold after the
    latest end of all other imports of the schema that started no later.
    Imports are grouped by start time first; two imports with the same start
    see each other's end, so only a start shared by no other import can open
    a gap, and then only the imports that started strictly earlier count.
    """
    imports = durations.filter(F.col("category") == "IMPORT_DATA")
    starts = imports.groupBy("schema_name", "start_time").agg(
        F.count(F.lit(1)).alias("_n"), F.max("end_time").alias("_max_end"))
    w = Window.partitionBy("schema_name").orderBy("start_time") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = starts.withColumn("gap_start", F.max("_max_end").over(w))
    gap_us = elapsed_micros("gap_start", "start_time")
    return (prior.filter((F.col("_n") == 1) & F.col("gap_start").isNotNull()
                         & (gap_us > F.lit(min_gap_seconds * 1_000_000)))
            .select("schema_name", "gap_start", F.col("start_time").alias("gap_end"),
                    (gap_us / F.lit(1_000_000)).cast("long").alias("gap_seconds")))


def stage_backlog(log: DataFrame) -> DataFrame:
    """Per schema and minute: tables dumped but not yet uploading, and uploaded but not yet importing.

    A table waits from the end of one stage until the next one starts, at or
    after it. Each minute shows how things stand at its end, up to the log's last
    minute; minutes in which nothing waits have no row. Events become one row per
    table and minute first, then changes per schema and minute, so the windows
    run over minutes, however many events or tables there are.
    """
    minute = F.date_trunc("minute", "created").cast("timestamp_ntz")
    last = log.agg(F.max(minute)).scalar()
    latest = lambda category, action: F.max(F.when((F.col("category") == category) & (F.col("action") == action), F.col("created")))
    per_minute = log.filter(~is_blank("table_name") & F.col("created").isNotNull()).groupBy("schema_name", "table_name", minute.alias("minute")).agg(
        latest("DUMP_DATA", "END").alias("dumped"), latest("UPLOAD_DATA", "START").alias("uploading"),
        latest("UPLOAD_DATA", "END").alias("uploaded"), latest("IMPORT_DATA", "START").alias("importing"))
    of_table = Window.partitionBy("schema_name", "table_name").orderBy("minute")
    so_far = lambda c: F.max(c).over(of_table.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    waits = lambda done, begun: (so_far(done).isNotNull() & F.coalesce(so_far(begun) < so_far(done), F.lit(True))).cast("long")
    states = per_minute.select("schema_name", "table_name", "minute", waits("dumped", "uploading").alias("upload"), waits("uploaded", "importing").alias("import"))
    change = lambda c: F.col(c) - F.lag(c, 1, 0).over(of_table)
    changes = states.select("schema_name", "minute", change("upload").alias("upload"), change("import").alias("import"))
    of_schema = Window.partitionBy("schema_name").orderBy("minute")
    total = lambda c: F.sum(c).over(of_schema.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = changes.groupBy("schema_name", "minute").agg(F.sum("upload").alias("upload"), F.sum("import").alias("import")).select(
        "schema_name", "minute", total("upload").alias("waiting_upload"), total("import").alias("waiting_import"),
        F.coalesce(F.lead("minute").over(of_schema) - _one_minute(), last).alias("until"))
    return levels.filter("waiting_upload > 0 or waiting_import > 0").select(
        "schema_name", F.explode(F.sequence("minute", "until", _one_minute())).alias("minute_start"), "waiting_upload", "waiting_import")


# DuckDB statements (brute force) over the event_log view.
STAGE_BACKLOG_SQL = """
WITH g AS (SELECT unnest(generate_series(min(date_trunc('minute', created)), max(date_trunc('minute', created)),
                                         INTERVAL 1 MINUTE)) AS minute_start FROM event_log),
s AS (SELECT minute_start, schema_name, table_name,
        max(created) FILTER (category = 'DUMP_DATA' AND action = 'END') AS de,
        max(created) FILTER (category = 'UPLOAD_DATA' AND action = 'START') AS us,
        max(created) FILTER (category = 'UPLOAD_DATA' AND action = 'END') AS ue,
        max(created) FILTER (category = 'IMPORT_DATA' AND action = 'START') AS ist
      FROM g JOIN event_log ON created < minute_start + INTERVAL 1 MINUTE
      WHERE trim(table_name, ' ') <> '' GROUP BY ALL)
SELECT schema_name, minute_start,
       count(*) FILTER (de IS NOT NULL AND (us IS NULL OR us < de)) AS waiting_upload,
       count(*) FILTER (ue IS NOT NULL AND (ist IS NULL OR ist < ue)) AS waiting_import
FROM s GROUP BY ALL HAVING waiting_upload > 0 OR waiting_import > 0
"""


def _with_durations(body: str) -> str:
    from tabletrek.operators.durations import TABLE_DURATIONS_SQL
    return f"WITH d AS ({TABLE_DURATIONS_SQL})\n{body}"


STAGE_CONCURRENCY_TIMELINE_SQL = _with_durations("""
SELECT m AS minute_start, category, count(*) AS active
FROM (SELECT category, unnest(generate_series(date_trunc('minute', start_time),
                                               date_trunc('minute', end_time),
                                               INTERVAL 1 MINUTE)) AS m
      FROM d WHERE category IN ('DUMP_DATA', 'UPLOAD_DATA', 'IMPORT_DATA'))
GROUP BY ALL
""")

IDLE_GAPS_SQL = _with_durations("""
, i AS (SELECT * FROM d WHERE category = 'IMPORT_DATA'),
g AS (SELECT a.schema_name, a.start_time,
        (SELECT max(b.end_time) FROM i b WHERE b.schema_name = a.schema_name
           AND b.start_time <= a.start_time AND b.table_name <> a.table_name) AS m
      FROM i a)
SELECT schema_name, m AS gap_start, start_time AS gap_end,
       CAST(trunc((epoch_us(start_time) - epoch_us(m)) / 1000000) AS BIGINT) AS gap_seconds
FROM g WHERE m IS NOT NULL AND epoch_us(start_time) - epoch_us(m) > 300000000
""")
