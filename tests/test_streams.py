"""Streams stopped part-way and restarted from their checkpoint end where a batch run would."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import handmade
from tabletrek import schemas
from tabletrek.operators import durations as dur
from tabletrek.operators import ledger as ops
from tabletrek.streaming import log_streams, status_stream


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def log_rows(spark):
    log = handmade.log(spark)
    late_start = spark.createDataFrame(  # a START that arrives late but happened early; made up
        [(21, dt.datetime(2024, 1, 1, 10, 2, 5), "shop", "d_retry", "IMPORT_DATA", "START", None)],
        schemas.EVENT_LOG)
    return log, late_start


def _two_waves(spark, log, late_start, landing):
    _land(log.filter("id <= 10"), landing)
    yield
    _land(log.filter("id > 10").unionByName(log.filter("id = 3")).unionByName(late_start), landing)
    yield


@pytest.mark.parametrize("kind", ["durations", "report", "dedup"])
def test_restart_gives_batch_result(spark, log_rows, kind):
    log, late_start = log_rows
    root = tempfile.mkdtemp(prefix="tabletrek-stream-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    run = {"durations": log_streams.stream_table_durations,
           "report": log_streams.stream_time_by_category,
           "dedup": log_streams.stream_log_dedup}[kind]
    for _ in _two_waves(spark, log, late_start, landing):
        # Each wave is a separate run of the query from the same checkpoint.
        run(log_streams.read_log_stream(spark, landing), sink, ckpt)
    everything = log.unionByName(late_start)
    if kind == "durations":
        got = log_streams.read_durations(spark, sink)
        want = dur.table_durations(everything)
    elif kind == "report":
        got = log_streams.read_time_by_category(spark, sink)
        want = dur.time_by_category(dur.table_durations(everything))
    else:
        got = log_streams.read_dedup_log(spark, sink)
        want = everything.dropDuplicates(["id"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


@pytest.mark.parametrize("kind", ["durations", "report"])
def test_many_steps_share_few_states(spark, kind):
    """A state for each step would take a call for each, so time would go with the number of steps."""
    root = tempfile.mkdtemp(prefix="tabletrek-states-")
    # Made-up steps: each has an early END, a START, two later ENDs and then an earlier START.
    log = spark.range(5 * 5 * log_streams.STEP_GROUPS).selectExpr(
        "id", "timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(0, 0, element_at(array(2, 3, 5, 4, 1), int(id % 5) + 1), id % 7) AS created", "'shop' AS schema_name",
        "concat('t', id div 5) AS table_name", "'IMPORT_DATA' AS category", "if(id % 5 IN (1, 4), 'START', 'END') AS action", "string(null) AS message")
    for last in (2, 3, 4):
        _land(log.filter(f"id % 5 {'<=' if last == 2 else '='} {last}"), f"{root}/landing")
    run, read, want = {
        "durations": (log_streams.stream_table_durations, log_streams.read_durations, dur.table_durations(log)),
        "report": (log_streams.stream_time_by_category, log_streams.read_time_by_category, dur.time_by_category(dur.table_durations(log))),
    }[kind]
    run(log_streams.read_log_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/ckpt")
    got = read(spark, f"{root}/sink")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert spark.read.format("statestore").load(f"{root}/ckpt").count() <= log_streams.STEP_GROUPS


@pytest.mark.parametrize("kind", ["durations", "report"])
def test_states_stay_small_in_a_long_log(spark, kind, monkeypatch):
    """A batch reads and writes whole states, so these may not grow with the log; steps may begin in one part and end in another."""
    steps = 200
    monkeypatch.setattr(log_streams, "PART_IDS", 2 * steps)
    root = tempfile.mkdtemp(prefix="tabletrek-parts-")
    # Made-up steps: early END, START, later END, earlier START, END between them, repeated START; every other step lacks the first START.
    log = spark.range(6 * steps).selectExpr(
        "id", "timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(0, 0, element_at(array(1, 5, 9, 3, 7, 8), int(id div 200) + 1), id % 7) AS created",
        "'shop' AS schema_name", "concat('t', id % 200) AS table_name", "'IMPORT_DATA' AS category",
        "if(id div 200 IN (1, 3, 5), 'START', 'END') AS action", "string(null) AS message").filter("id div 200 != 1 OR id % 2 = 0")
    for part in range(3):
        _land(log.filter(f"id div 400 = {part}"), f"{root}/landing")
    run, read, want = {
        "durations": (log_streams.stream_table_durations, log_streams.read_durations, dur.table_durations(log)),
        "report": (log_streams.stream_time_by_category, log_streams.read_time_by_category, dur.time_by_category(dur.table_durations(log))),
    }[kind]
    run(log_streams.read_log_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/ckpt")
    got = read(spark, f"{root}/sink")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    states = spark.read.format("statestore").load(f"{root}/ckpt").selectExpr("key.log_part", "size(value.groupState.created) AS events")
    held = dict(map(tuple, states.groupBy("log_part").sum("events").collect()))
    assert sorted(held) == [0, 1, 2] and max(held.values()) <= log_streams.PART_IDS


def test_status_fold_replays_apply_nothing_twice(spark):
    status = handmade.status(spark)
    patches = spark.createDataFrame([  # made-up patches, one repeated
        (1, dt.datetime(2024, 1, 2), "shop", "f_ready", None, None, None, None, None, None, "Y",
         None, None, None),
        (1, dt.datetime(2024, 1, 2), "shop", "f_ready", None, None, None, None, None, None, "Y",
         None, None, None),
        (2, dt.datetime(2024, 1, 3), "shop", "f_ready", None, None, None, None, None, None, "N",
         "Y", None, 41),
        (3, dt.datetime(2024, 1, 3), "nowhere", "x", None, None, None, None, None, None, None,
         None, "Y", None)], schemas.STATUS_PATCHES)
    root = tempfile.mkdtemp(prefix="tabletrek-fold-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    _land(patches.filter("seq = 1"), landing)
    status_stream.stream_status_fold(status_stream.read_patch_stream(spark, landing), sink, ckpt)
    _land(patches.filter("seq >= 1"), landing)
    status_stream.stream_status_fold(status_stream.read_patch_stream(spark, landing), sink, ckpt)
    got = status_stream.current_status(spark, status, sink)
    want = ops.apply_patches(status, patches)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    row = got.filter("table_name = 'f_ready'").first()
    assert (row["importing"], row["imported"], row["rows"]) == ("N", "Y", 41)
