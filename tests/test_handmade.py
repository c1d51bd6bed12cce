"""Reports on the hand-made ledger, against values worked out by hand."""

from __future__ import annotations

import pytest

import handmade
from tabletrek.operators import durations as dur
from tabletrek.operators import reports, status_views as sv


@pytest.fixture(scope="module")
def ledger(spark):
    status = handmade.status(spark)
    log = handmade.log(spark)
    return status, log, dur.table_durations(log)


def names(df, col="table_name"):
    return sorted((r["schema_name"], r[col]) for r in df.collect())


def test_work_lists(ledger):
    status, _, _ = ledger
    assert names(sv.pending_dumps(status)) == [("hr", "a_small"), ("shop", "j_new")]
    assert names(sv.ready_uploads(status)) == [("shop", "i_dumped")]
    assert names(sv.ready_imports(status)) == [("shop", "f_ready"), ("shop", "g_tie")]


def test_pairing_takes_earliest_start_and_first_end_after_it(ledger):
    _, _, durations = ledger
    secs = {(r["schema_name"], r["table_name"]): r["seconds_taken"]
            for r in durations.filter("category = 'IMPORT_DATA'").collect()}
    assert secs == {("shop", "a_small"): 4, ("shop", "b_big"): 90, ("shop", "c_zero"): 0,
                    ("shop", "d_retry"): 16, ("crm", "a_small"): 1}


def test_run_level_pairs(ledger):
    _, log, _ = ledger
    rows = dur.run_durations(log).collect()
    assert [(r["schema_name"], r["table_name"], r["category"], r["seconds_taken"], r["time_taken"])
            for r in rows] == [("shop", "", "DUMP", 97200, "27:00:00.000000")]


def test_hot_key_salting_gives_the_same_pairs(ledger):
    _, log, durations = ledger
    salted = dur.table_durations(log, salt_buckets=4)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, durations.collect()))


def test_throughput_and_summary(ledger):
    status, _, durations = ledger
    rate = {r["table_name"]: r["rows_per_second"]
            for r in reports.import_throughput(durations, status).collect()
            if r["schema_name"] == "shop"}
    assert rate["c_zero"] is None
    assert rate["b_big"] == 13333.3333
    summary = {r["schema_name"]: r for r in reports.import_summary(durations, status).collect()}
    shop = summary["shop"]
    assert (shop["rows_imported"], shop["imported_seconds"], shop["imported_avg_seconds"],
            shop["imported_avg_rows_per_second"]) == (1200510, 110, 27.5, 10913.7273)
    imported = {r["schema_name"]: r["imported_rows"]
                for r in reports.imported_rows(durations, status).collect()}
    assert imported == {"shop": 1200510, "crm": 90}


def test_counts(ledger):
    status, log, durations = ledger
    flight = {r["schema_name"]: (r["uploading"], r["importing"])
              for r in sv.in_flight_counts(status).collect()}
    assert flight["shop"] == (0, 1)
    left = {r["schema_name"]: (r["to_upload"], r["to_import"])
            for r in sv.remaining_counts(status).collect()}
    assert left["shop"] == (3, 6)
    totals = {r["schema_name"]: r["total_rows"] for r in sv.total_rows(status).collect()}
    assert totals == {"shop": 1205602, "crm": 90, "hr": 1}
    orphans = [r["id"] for r in sv.orphan_log_rows(log, status).collect()]
    assert orphans == [20]


def test_headline_report(ledger):
    _, _, durations = ledger
    got = {(r["schema_name"], r["category"]): (r["table_count"], r["total_seconds"], r["total_time"])
           for r in dur.time_by_category(durations).collect()}
    assert got == {("shop", "IMPORT_DATA"): (4, 110, "00:01:50"),
                   ("shop", "DUMP_DATA"): (1, 2, "00:00:02"),
                   ("crm", "IMPORT_DATA"): (1, 1, "00:00:01")}


def test_eta_reports(ledger):
    status, _, durations = ledger
    by_tables = [r.asDict() for r in reports.eta_by_tables(durations, status).collect()]
    assert by_tables == [{
        "schema_name": "shop", "remaining_tables": 6, "remaining_rows": "5,092",
        "imported_rows": "1,200,510", "seconds_remaining": "165",
        "time_remaining": "00:02:45.0000", "imported_time": "00:01:50",
        "imported_avg_seconds_per_table": "27.50", "imported_avg_rows_per_second": "10,913.73",
        "currently_importing": "e_running"}]
    by_rows = [r.asDict() for r in reports.eta_by_rows(durations, status).collect()]
    assert [(r["schema_name"], r["seconds_remaining"], r["time_remaining"]) for r in by_rows] == [
        ("shop", "0", "00:00:00.4666")]


def test_next_table_and_gate(ledger):
    status, _, _ = ledger
    got = {(r["schema_name"], r["stage"]): (r["table_name"], r["blocked"])
           for r in sv.next_table(status).collect()}
    assert got == {("shop", "UPLOAD"): ("i_dumped", False), ("shop", "IMPORT"): ("f_ready", True)}
