"""Ready-to-run jobs over a ledger folder.

Each job takes ``(spark, folder)`` where ``folder`` holds the ledger exports
and payload tables as Parquet (``<folder>/<table>.parquet``), and returns a
DataFrame. Jobs that must write (dumps, staged copies, stored ledgers, stream
checkpoints) write under the session's shared work area; see
:mod:`tabletrek.session`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrek.operators import durations as dur
from tabletrek.operators import forecast, models, reports, timeline
from tabletrek.operators import status_views as sv
from tabletrek import schemas
from tabletrek.operators import ledger
from tabletrek.plans import ledger_jobs, moves
from tabletrek.plans.ledger_store import LedgerStore
from tabletrek.session import work_dir
from tabletrek.sources import catalog, csvio, dump_text, load_risks, sqldump, tables, targets


def table_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished table step with its start, end and time taken."""
    return dur.table_durations(tables.event_log(spark, folder))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished run-level stage per schema."""
    return dur.run_durations(tables.event_log(spark, folder))


def time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Finished steps and total time per schema and stage."""
    return dur.time_by_category(dur.table_durations(tables.event_log(spark, folder)))


def _durations(spark, folder):
    return dur.table_durations(tables.event_log(spark, folder))


def import_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds, rows and rows per second of each finished import."""
    return reports.import_throughput(_durations(spark, folder), tables.table_status(spark, folder))


def imported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of tables with a finished import, per schema."""
    return reports.imported_rows(_durations(spark, folder), tables.table_status(spark, folder))


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, time, mean time per table and rate of finished imports per schema."""
    return reports.import_summary(_durations(spark, folder), tables.table_status(spark, folder))


def eta_by_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining work and time to finish from the mean import time per table."""
    return reports.eta_by_tables(_durations(spark, folder), tables.table_status(spark, folder))


def eta_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining work and time to finish from remaining rows and the import rate."""
    return reports.eta_by_rows(_durations(spark, folder), tables.table_status(spark, folder))


def slowest_imports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten finished imports that took longest."""
    return reports.slowest_imports(_durations(spark, folder), tables.table_status(spark, folder))


def largest_imports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten finished imports with the most rows."""
    return reports.largest_imports(_durations(spark, folder), tables.table_status(spark, folder))


def hourly_import_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Imports, rows and seconds per clock hour of finishing."""
    return reports.hourly_import_throughput(_durations(spark, folder),
                                            tables.table_status(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of step seconds per stage."""
    return reports.duration_percentiles(_durations(spark, folder))


def table_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: stage times, waits between stages and dump-to-import lead time."""
    return reports.table_lead_times(_durations(spark, folder))


def pending_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Tables still to dump."""
    return sv.pending_dumps(tables.table_status(spark, folder))


def ready_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Tables ready to upload."""
    return sv.ready_uploads(tables.table_status(spark, folder))


def ready_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Tables ready to import."""
    return sv.ready_imports(tables.table_status(spark, folder))


def run_level_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run-level START/END events."""
    return sv.run_level_events(tables.event_log(spark, folder))


def currently_importing(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, the table being imported now."""
    return sv.currently_importing(tables.table_status(spark, folder))


def in_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, error-free tables uploading and importing now."""
    return sv.in_flight_counts(tables.table_status(spark, folder))


def remaining_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, tables not yet uploaded and not yet imported."""
    return sv.remaining_counts(tables.table_status(spark, folder))


def total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, rows to move."""
    return sv.total_rows(tables.table_status(spark, folder))


def tables_dumped(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, distinct tables with a finished dump."""
    return sv.tables_dumped(tables.event_log(spark, folder))


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, failed tables and their rows."""
    return sv.failure_summary(tables.table_status(spark, folder))


def schema_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, tables and rows in each state of the move."""
    return sv.schema_progress(tables.table_status(spark, folder))


def dump_order(spark: SparkSession, folder: str) -> DataFrame:
    """Pending tables in dump order, fewest rows first."""
    return sv.dump_order(tables.table_status(spark, folder))


def next_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema and stage, the next table to upload or import."""
    return sv.next_table(tables.table_status(spark, folder))


# An hour without an END marks a step as stalled in the default report.
STALL_THRESHOLD_SECONDS = 3600


def stalled_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Steps open for an hour or more without an END."""
    return sv.stalled_operations(tables.event_log(spark, folder), STALL_THRESHOLD_SECONDS)


def retry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Steps started more than once."""
    return sv.retry_counts(tables.event_log(spark, folder))


def orphan_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log events whose schema has no status row."""
    return sv.orphan_log_rows(tables.event_log(spark, folder), tables.table_status(spark, folder))


def duplicate_status_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Status keys held by more than one row."""
    return sv.duplicate_status_keys(tables.table_status(spark, folder))


def catalog_status_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables not seeded, and seeded tables since dropped."""
    return sv.catalog_status_diff(tables.source_catalog(spark, folder),
                                  tables.table_status(spark, folder))


def status_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Done flags not backed by an END event."""
    return sv.status_log_consistency(tables.table_status(spark, folder),
                                     tables.event_log(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counted rows of imported tables against the rows the target holds."""
    return sv.load_reconciliation(tables.table_status(spark, folder),
                                  tables.target_tables(spark, folder))


def staged_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded tables whose staged dump is missing or empty."""
    return sv.staged_file_check(tables.table_status(spark, folder),
                                tables.staged_files(spark, folder))


# --- jobs that write the ledger -------------------------------------------------

def _store_from(spark: SparkSession, folder: str, job: str) -> LedgerStore:
    """A fresh stored ledger in the work area, loaded from the folder's exports."""
    store = LedgerStore(spark, work_dir(spark, job), fresh=True)
    store.append_status(tables.table_status(spark, folder))
    store.load_log(tables.event_log(spark, folder))
    return store


def status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Status with every patch folded in, written as a new status table."""
    return ledger_jobs.merge_status(spark, tables.table_status(spark, folder),
                                    tables.status_patches(spark, folder),
                                    work_dir(spark, "status_merge") + "/status")


# Report time of the default as-of view of status.
STATUS_AS_OF = "2026-03-06 12:00:00"


def status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Status as it stood at the report time: patches written up to then applied."""
    return ledger.status_as_of(tables.table_status(spark, folder),
                               tables.status_patches(spark, folder), STATUS_AS_OF)


def status_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every column change the patches made, per table, in write order."""
    return ledger.status_change_history(tables.table_status(spark, folder),
                                        tables.status_patches(spark, folder))


def status_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Default status rows appended for catalog base tables that had none."""
    store = LedgerStore(spark, work_dir(spark, "status_seed"), fresh=True)
    store.append_status(tables.table_status(spark, folder))
    catalog = tables.source_catalog(spark, folder)
    new_rows = ledger.status_seed(catalog, store.base_status())
    new_rows.write.mode("append").parquet(store.status_path + "_new")
    written = spark.read.schema(schemas.STATUS).parquet(store.status_path + "_new")
    store.append_status(written)
    return written


def retry_failed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Failed tables put back at their failed stage (patched and logged)."""
    return ledger_jobs.retry_failed_tables(_store_from(spark, folder, "retry_failed_tables"))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Where a stopped move resumes each unfinished table."""
    return ledger_jobs.resume_after_stop(_store_from(spark, folder, "resume_after_stop"))


def log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The event log with exact repeated rows removed, written and read back."""
    return ledger_jobs.write_dedup_log(spark, tables.event_log(spark, folder),
                                       work_dir(spark, "log_dedup") + "/event_log")


def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, deduplicated event log from raw exports, written and read back."""
    return ledger_jobs.ingest_ledger(spark, folder, work_dir(spark, "ledger_ingest"))


# --- dump text --------------------------------------------------------------------

def sql_dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """Every tuple of every dump's INSERT lines, values as text."""
    return dump_text.decode_tuples(tables.dump_lines(spark, folder))


def dump_statement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: line kinds, CRLF use and longest line."""
    return dump_text.statement_profile(tables.dump_lines(spark, folder))


def dump_schema_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each dump's CREATE TABLE columns compared with its manifest."""
    return dump_text.schema_extract(tables.dump_lines(spark, folder),
                                    tables.dump_manifests(spark, folder))


def truncated_dump_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dump files that are cut off or disagree with their manifest's row count."""
    return dump_text.truncated_dump_check(tables.dump_manifests(spark, folder),
                                          tables.dump_lines(spark, folder))


def dump_load_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Values in all dumps that the target would refuse or change, by file and column."""
    return load_risks.dump_load_risks(tables.dump_lines(spark, folder), tables.dump_manifests(spark, folder))


# --- time lines and models ----------------------------------------------------------

def stage_concurrency_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and stage, how many table steps were running."""
    return timeline.stage_concurrency_timeline(_durations(spark, folder))


def stage_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema and minute, how many tables were waiting for upload and for import."""
    return timeline.stage_backlog(tables.event_log(spark, folder))


def idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema, idle periods of more than five minutes between imports."""
    return timeline.idle_gaps(_durations(spark, folder))


def import_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema: fixed overhead and seconds per row of imports."""
    return models.import_time_model(_durations(spark, folder), tables.table_status(spark, folder))


def eta_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema: remaining import time from the fitted overhead and per-row time."""
    return models.eta_by_model(_durations(spark, folder), tables.table_status(spark, folder))


def import_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Imports far slower than their schema's fitted time."""
    return models.import_outliers(_durations(spark, folder), tables.table_status(spark, folder))


def parallel_import_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema: how long its imports would have taken with 1, 2, 4 or 8 at once."""
    return forecast.parallel_import_forecast(_durations(spark, folder), tables.table_status(spark, folder))


# --- catalog --------------------------------------------------------------------------

def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables of all source databases in the catalog."""
    return catalog.catalog_scan(tables.source_catalog(spark, folder))


def table_select(spark: SparkSession, folder: str) -> DataFrame:
    """Tables picked by the selector; the default selector keeps every base table."""
    return catalog.table_select(tables.source_catalog(spark, folder))


# --- payload tables: counting, dumps, CSV, replace -----------------------------------

# Source database name under which the payload tables are moved.
SOURCE_SCHEMA = "warehouse"
# The payload tables of the test source, in the order they are listed.
COUNTED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem",
                  "events", "documents")
SQL_DUMP_TABLES = ("region", "orders", "events", "documents")
CSV_TABLES = ("documents", "events", "orders")


def _payloads(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: tables.read_payload(spark, folder, n) for n in names}


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of every source table, recorded in status with DUMP_COUNT events."""
    store = LedgerStore(spark, work_dir(spark, "table_row_counts"), fresh=True)
    return moves.count_tables(store, SOURCE_SCHEMA, _payloads(spark, folder, COUNTED_TABLES))


def sql_dump_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each table written as gzip SQL INSERT text with a manifest; rows written per table."""
    root = work_dir(spark, "sql_dump_export")
    for name, df in _payloads(spark, folder, SQL_DUMP_TABLES).items():
        sqldump.export_sql_dump(df, name, f"{root}/{name}")
    manifests = spark.read.json(f"{root}/*/_manifest")
    return manifests.select("table_name", F.col("row_count").cast("long").alias("rows_written"))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each table written as gzip CSV with its schema; rows written per table."""
    root = work_dir(spark, "csv_export")
    counts = []
    for name, df in _payloads(spark, folder, CSV_TABLES).items():
        counts.append((name, csvio.export_csv(df, f"{root}/{name}")))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's CSV read back with its schema and compared with the source."""
    root = work_dir(spark, "csv_import")
    results = None
    for name, df in _payloads(spark, folder, CSV_TABLES).items():
        csvio.export_csv(df, f"{root}/{name}")
        copy = csvio.import_csv(spark, f"{root}/{name}")
        row = csvio.compare_multisets(df, copy).select(F.lit(name).alias("table_name"), "*")
        results = row if results is None else results.unionByName(row)
    return results


# --- moving tables --------------------------------------------------------------------------

DUMPED_TABLES = ("region", "nation", "orders", "lineitem", "events", "documents")
MIGRATED_TABLES = DUMPED_TABLES + ("embeddings",)


def dump_database(spark: SparkSession, folder: str) -> DataFrame:
    """Seed, count and dump the source tables, smallest first; one manifest per table."""
    root = work_dir(spark, "dump_database")
    store = LedgerStore(spark, f"{root}/ledger", fresh=True)
    return moves.dump_database(store, SOURCE_SCHEMA, _payloads(spark, folder, DUMPED_TABLES),
                               f"{root}/dumps")


def dump_stage(spark: SparkSession, manifests: DataFrame, root: str) -> DataFrame:
    """Every dump file with a manifest copied to ``<root>/staging``, line for line.

    Manifests without a file are listed in ``<root>/absent_files``.
    """
    dumps = moves.dumps_of(manifests)
    there = moves.existing(spark, dumps)
    absent = [(d.manifest_id, *d.table, d.path) for d in set(dumps) - set(there)]
    spark.createDataFrame(absent, "manifest_id long, schema_name string, table_name string, dump_path string").write.parquet(f"{root}/absent_files")
    staged = spark.createDataFrame(moves.stage_dumps(spark, there, f"{root}/staging"), moves.STAGED)
    return staged.select("manifest_id", "staged_path", "line_count")


def upload_dumps(spark: SparkSession, folder: str, manifests: DataFrame) -> DataFrame:
    """Stage every ready table's dump files, smallest table first, recording each transfer."""
    store = _store_from(spark, folder, "upload_dumps")
    return moves.upload_dumps(store, moves.dumps_of(manifests), store.root + "/staging")


def import_dumps(spark: SparkSession, folder: str, manifests: DataFrame) -> DataFrame:
    """Load every ready table's staged dump files into the target, checking row counts."""
    store = _store_from(spark, folder, "import_dumps")
    return moves.import_dumps(store, moves.dumps_of(manifests), targets.ParquetTarget(spark, store.root + "/target"))


def migrate_database(spark: SparkSession, folder: str) -> DataFrame:
    """Move the source tables end to end and report each table's final status."""
    root = work_dir(spark, "migrate_database")
    store = LedgerStore(spark, f"{root}/ledger", fresh=True)
    target = targets.ParquetTarget(spark, f"{root}/target")
    return moves.migrate_database(store, SOURCE_SCHEMA, _payloads(spark, folder, MIGRATED_TABLES),
                                  f"{root}/dumps", f"{root}/staging", target)


def source_snapshot_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Count, dump and load the source tables from one snapshot, and compare the three."""
    root = work_dir(spark, "source_snapshot_consistency")
    store = LedgerStore(spark, f"{root}/ledger", fresh=True)
    return moves.snapshot_move(store, SOURCE_SCHEMA, _payloads(spark, folder, DUMPED_TABLES), f"{root}/dumps",
                               f"{root}/staging", targets.ParquetTarget(spark, f"{root}/target"))


def dump_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per dumped table: dump time, rows and bytes written, and rates per second."""
    return reports.dump_throughput(_durations(spark, folder), tables.dump_manifests(spark, folder),
                                   tables.dump_lines(spark, folder))


def preserve_target_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each dumped table's definition (column types, primary key, indexes) and the
    target DDL that recreates it before a load that keeps the definition."""
    defs = dump_text.table_definitions(tables.dump_lines(spark, folder),
                                       tables.dump_manifests(spark, folder))
    return targets.definition_sql(defs)
