"""Pair START and END events of the event log into step durations.

For each key the step starts at the earliest START and ends at the earliest
END at or after that start; a key without such an END is unfinished and gives
no row. Repeated events change nothing because only minima are taken.

Plan: one aggregation gives each key's start (combined map-side, so skew-safe).
ENDs are then joined to their key's start. A key may have very many ENDs (a
table re-transferred in chunks), so each key's are spread over several tasks
(see :mod:`tabletrek.operators.skew`). After the range filter, a second
aggregation keeps the earliest END per key, again combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.functions.names import is_blank
from tabletrek.functions.timefmt import elapsed_micros, micros_to_time, sec_to_time
from tabletrek.operators.skew import SALT_BUCKETS, salt_large_side, salt_small_side

EVENT_KEY = ["schema_name", "table_name", "category"]


def pair_events(log: DataFrame, run_level: bool = False,
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Durations of table steps, or of run-level steps when ``run_level``.

    Run-level events are those with a blank table name; all blank spellings
    form one key whose output ``table_name`` is ``''``.
    """
    events = log.select("schema_name", "table_name", "category", "action",
                        "created", "id")
    if run_level:
        events = events.filter(is_blank("table_name")).withColumn("table_name", F.lit(""))
    else:
        events = events.filter(~is_blank("table_name"))
    events = events.filter(F.col("action").isin("START", "END"))

    is_start = F.col("action") == "START"
    is_end = F.col("action") == "END"
    starts = events.filter(is_start).groupBy(*EVENT_KEY).agg(F.min("created").alias("start_time"))
    starts = salt_small_side(starts, salt_buckets)
    ends = salt_large_side(
        events.filter(is_end).select(*EVENT_KEY, F.col("created").alias("_end"), "id"),
        ["id", "_end"], salt_buckets)

    paired = (starts.join(ends, EVENT_KEY + ["_salt"])
              .filter(F.col("_end") >= F.col("start_time"))
              .groupBy(*EVENT_KEY)
              .agg(F.min("start_time").alias("start_time"),
                   F.min("_end").alias("end_time")))
    return with_duration_columns(paired)


def with_duration_columns(pairs: DataFrame) -> DataFrame:
    """Add ``seconds_taken`` (truncated) and ``time_taken`` (exact) to pairs."""
    micros = elapsed_micros("start_time", "end_time")
    return pairs.select(
        *EVENT_KEY, "start_time", "end_time",
        (micros / F.lit(1_000_000)).cast("long").alias("seconds_taken"),
        micros_to_time(micros).alias("time_taken"))


def table_durations(log: DataFrame, **kw) -> DataFrame:
    """Per (schema, table, step): start, end, whole seconds and exact time."""
    return pair_events(log, run_level=False, **kw)


def run_durations(log: DataFrame, **kw) -> DataFrame:
    """Per (schema, run-level stage): start, end, whole seconds and exact time."""
    return pair_events(log, run_level=True, **kw)


def time_by_category(durations: DataFrame) -> DataFrame:
    """Finished steps and total time per schema and stage: the headline report."""
    return (durations.groupBy("schema_name", "category")
            .agg(F.count(F.lit(1)).alias("table_count"),
                 F.sum("seconds_taken").cast("long").alias("total_seconds"))
            .withColumn("total_time", sec_to_time("total_seconds")))


# DuckDB statement of the same pairing, used to check the Spark plan.
TABLE_DURATIONS_SQL = """
WITH ev AS (
  SELECT schema_name, table_name, category, action, created
  FROM event_log WHERE trim(table_name) <> '' AND action IN ('START', 'END')
), s AS (
  SELECT schema_name, table_name, category, min(created) AS start_time
  FROM ev WHERE action = 'START' GROUP BY ALL
), p AS (
  SELECT s.schema_name, s.table_name, s.category, s.start_time, min(e.created) AS end_time
  FROM s JOIN ev e ON e.action = 'END' AND e.schema_name = s.schema_name
   AND e.table_name = s.table_name AND e.category = s.category AND e.created >= s.start_time
  GROUP BY ALL
), d AS (
  SELECT *, epoch_us(end_time) - epoch_us(start_time) AS us FROM p
)
SELECT schema_name, table_name, category, start_time, end_time,
       CAST(us // 1000000 AS BIGINT) AS seconds_taken,
       printf('%02d:%02d:%02d.%06d', us // 3600000000, (us // 60000000) % 60,
              (us // 1000000) % 60, us % 1000000) AS time_taken
FROM d
"""

RUN_DURATIONS_SQL = TABLE_DURATIONS_SQL.replace(
    "WHERE trim(table_name) <> ''", "WHERE trim(table_name) = ''").replace(
    "SELECT schema_name, table_name, category, action, created\n  FROM event_log",
    "SELECT schema_name, '' AS table_name, category, action, created\n  FROM event_log")

TIME_BY_CATEGORY_SQL = f"""
WITH d AS ({TABLE_DURATIONS_SQL})
SELECT schema_name, category, count(*) AS table_count,
       CAST(sum(seconds_taken) AS BIGINT) AS total_seconds,
       printf('%02d:%02d:%02d', sum(seconds_taken) // 3600,
              (sum(seconds_taken) // 60) % 60, sum(seconds_taken) % 60) AS total_time
FROM d GROUP BY schema_name, category
"""
