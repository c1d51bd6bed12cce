"""Structured Streaming over the event log: dedup, step durations, headline report.

The log arrives as Parquet files (for example the journal a ledger writer
appends to). Every query here writes to a file sink with a checkpoint, so a
restart resumes from the last committed micro-batch and no row is written
twice.

The log is cut into parts of ``PART_IDS`` ids, and the steps of a part are spread over a
fixed number of groups. Each group has one streaming state: the events that still
count for its steps' durations. Those are a step's earliest START, the earliest END at
or after it, and the ENDs before that START (they only matter if a late, earlier START
arrives; in a sane log there are none). A pandas function takes in a group's new events
all at once, since a call for every step takes far longer than its few events. A batch
reads and writes only the states of its own parts, so it takes no longer when the log
has become long.

Every time a step's pair appears or improves, the query appends it. A START without an
END, or an END without a START, is appended as half a pair: the other half, or a better
one, may be in another part. Reading pairs what was appended, by the rules for a whole
log, so late rows replace a pair instead of duplicating it. The headline report is read
from the same pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabletrek import schemas
from tabletrek.functions.names import is_blank
from tabletrek.operators.durations import EVENT_KEY, table_durations, time_by_category

#: Groups of steps with a state each, in every part of the log. A stream keeps the number that its checkpoint began with.
STEP_GROUPS = 64
#: Ids in a part of the log: as many events at most, since the log's ids rise from event to event. Kept like the number of groups.
PART_IDS = 1 << 18

EVENT = [*EVENT_KEY, "action", "created"]
EVENTS_HELD = "schema_name array<string>, table_name array<string>, category array<string>, action array<string>, created array<long>"
PAIRS = "schema_name string, table_name string, category string, start_us long, end_us long, seconds_taken long"


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The event log files under ``source`` as a stream, oldest files first."""
    return (spark.readStream.schema(schemas.EVENT_LOG)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --- dedup ----------------------------------------------------------------------------------

def stream_log_dedup(log_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Write each distinct log id once, however late its repeat arrives.

    The set of ids seen is kept in the state store, sharded by id, so it
    spreads over all tasks; no watermark, because a repeat may come at any time.
    """
    dedup = log_stream.dropDuplicates(["id"])
    _run(dedup.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def read_dedup_log(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(schemas.EVENT_LOG).parquet(sink).select(*schemas.EVENT_LOG_COLUMNS)


# --- pairing state ----------------------------------------------------------------------------

def _pair(events: set[tuple[str, int]]) -> tuple[int, int] | None:
    """A step's earliest START and the earliest END at or after it, if it has both."""
    start = min((at for action, at in events if action == "START"), default=None)
    end = min((at for action, at in events if action == "END" and start is not None and at >= start), default=None)
    return None if end is None else (start, end)


def _still_counting(events: set[tuple[str, int]]) -> set[tuple[str, int]]:
    """The events of a step that its pair, or a later one, depends on."""
    start = min((at for action, at in events if action == "START"), default=None)
    needed = {(action, at) for action, at in events if action == "END" and (start is None or at < start)}
    return needed | set(zip(("START", "END"), _pair(events) or ([] if start is None else [start])))


def _news(before: set[tuple[str, int]], now: set[tuple[str, int]]) -> Iterator[tuple[int | None, int | None, int | None]]:
    """Start, end and seconds of a step's pair if it is new, and the new events that have no partner."""
    pair = _pair(now)
    if pair and pair != _pair(before):
        yield *pair, (pair[1] - pair[0]) // 1_000_000
    for action, at in sorted(now - before - set(zip(("START", "END"), pair or ()))):
        yield (at, None, None) if action == "START" else (None, at, None)


def _new_pairs(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a group's new events; give the pairs that appeared or improved, and new halves of pairs."""
    new: dict[tuple, set] = {}
    for pdf in pdfs:
        times = pdf["created"].astype("datetime64[us]").astype("int64")
        for *step, action, at in zip(*(pdf[c].tolist() for c in EVENT[:-1]), times.tolist()):
            new.setdefault(tuple(step), set()).add((action, at))
    held, earlier = [], {step: set() for step in new}
    for event in zip(*state.get) if state.exists else ():
        if event[:3] in earlier:
            earlier[event[:3]].add(event[3:])
        else:
            held.append(event)
    news = []
    for step, events in new.items():
        counting = _still_counting(events | earlier[step])
        held += [(*step, *event) for event in sorted(counting)]
        news += [(*step, *pair) for pair in _news(earlier[step], counting)]
    state.update(tuple(map(list, zip(*held))))
    if news:
        yield pd.DataFrame(news, columns=[*EVENT_KEY, "start_us", "end_us", "seconds_taken"], dtype=object)


def ntz_from_micros(us) -> F.Column:
    """A zone-less timestamp from microseconds since 1970-01-01 00:00:00 (no time zone)."""
    secs = (us.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)


def _write_pairs(log_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the pairs of table steps; all events of a step in one part of the log share a state."""
    events = log_stream.filter(~is_blank("table_name") & F.col("action").isin("START", "END")).select(
        *EVENT, F.floor(F.col("id") / PART_IDS).alias("log_part"), F.pmod(F.xxhash64(*EVENT_KEY), F.lit(STEP_GROUPS)).alias("step_group"))
    pairs = events.groupBy("log_part", "step_group").applyInPandasWithState(
        _new_pairs, PAIRS, EVENTS_HELD, "append", GroupStateTimeout.NoTimeout)
    _run(pairs.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def stream_table_durations(log_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a step's pair each time it appears or improves."""
    _write_pairs(log_stream, sink, checkpoint)


def read_durations(spark: SparkSession, sink: str) -> DataFrame:
    """Current durations, from the pairs and halves of pairs of all parts of the log."""
    halves = F.array(*(F.struct(F.lit(action).alias("action"), F.col(at).alias("id")) for action, at in (("START", "start_us"), ("END", "end_us"))))
    events = spark.read.schema(PAIRS).parquet(sink).select(*EVENT_KEY, F.inline(halves)).filter("id IS NOT NULL")
    # States keep one END after a step's START, so few are left to spread over tasks.
    return table_durations(events.withColumn("created", ntz_from_micros(F.col("id"))), salt_buckets=1)


def stream_time_by_category(log_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the pairs that the headline report counts, as they appear or improve."""
    _write_pairs(log_stream, sink, checkpoint)


def read_time_by_category(spark: SparkSession, sink: str) -> DataFrame:
    """The headline report: current durations counted and summed per (schema, stage)."""
    return time_by_category(read_durations(spark, sink))
