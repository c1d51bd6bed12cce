"""Jobs that change the stored ledger: merges, seeding, errors, retries, ingest.

Each takes DataFrames plus the folder(s) to write, writes with Spark, and
returns the written result read back, so the caller sees what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrek import schemas
from tabletrek.operators import ledger as ops
from tabletrek.operators.numbering import number_rows
from tabletrek.plans.ledger_store import LedgerStore
from tabletrek.session import ensure_checkpoint_dir

KEY = ["schema_name", "table_name"]


def merge_status(spark: SparkSession, status: DataFrame, patches: DataFrame,
                 target: str) -> DataFrame:
    """Write status with all patches applied to ``target`` (replacing it).

    A rerun with the same inputs writes the same table.
    """
    ops.apply_patches(status, patches).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.STATUS).parquet(target)


def seed_status(spark: SparkSession, catalog: DataFrame, store: LedgerStore) -> DataFrame:
    """Append default rows for unseeded catalog base tables; return the new rows."""
    store.seed(catalog)
    seeded = store.base_status()
    return seeded.join(catalog.filter(F.col("table_type") == "BASE TABLE").select(*KEY).distinct(),
                       KEY, "left_semi")


def mark_errors(store: LedgerStore, failures: DataFrame) -> DataFrame:
    """Append error patches for ``failures`` and return the updated status."""
    known = failures.join(store.base_status().select(*KEY).distinct(), KEY, "left_semi")
    store.append_patches(ops.error_patches(known))
    return store.status()


def append_log(store: LedgerStore, events: DataFrame, clock: str = "clock",
               position: str = "position") -> DataFrame:
    """Append ``events`` to the stored log (no existing row changes); return the log."""
    store.append_events(events, clock=clock, position=position)
    return store.log()


def retry_failed_tables(store: LedgerStore) -> DataFrame:
    """Put failed tables back at the stage where they failed.

    Appends one patch per failed key (clearing error, in-progress flags and the
    done flags from the retry stage on) and logs an event per retry: an END of
    the stage, for the table, which no report takes for a step.
    Returns the retried rows as they were before the patch.
    """
    status = store.status()
    # Materialise before patching: the plan reads the status it is about to change.
    ensure_checkpoint_dir(store.spark)
    retries = ops.retry_failed(status).checkpoint(eager=True)
    # Of several rows of one key, the earliest stage counts; names don't sort by stage.
    stages = F.array(*map(F.lit, ("DUMP", "UPLOAD", "IMPORT")))
    first = F.min(F.array_position(stages, F.col("retry_stage")).cast("int"))
    per_key = retries.groupBy(*KEY).agg(F.element_at(stages, first).alias("retry_stage"))
    events = per_key.select(
        *KEY, F.col("retry_stage").alias("category"), F.lit("END").alias("action"),
        F.lit("put back after a failure").alias("message"))
    _log_batch(store, events, patches=ops.retry_patches(per_key))
    return retries


def resume_after_stop(store: LedgerStore) -> DataFrame:
    """Plan a restart: unfinished tables, their stage, and whether they were interrupted.

    Clears the in-progress flags of interrupted tables and logs a run-level
    START for each stage that has work to resume. Tables marked done are never
    part of the plan.
    """
    ensure_checkpoint_dir(store.spark)
    plan = ops.resume_plan(store.status()).checkpoint(eager=True)
    starts = (plan.groupBy("schema_name", "stage").agg(F.count(F.lit(1)).alias("_n"))
              .select("schema_name", F.lit("").alias("table_name"),
                      F.col("stage").alias("category"), F.lit("START").alias("action"),
                      F.concat(F.lit("Resume "), F.col("_n").cast("string"),
                               F.lit(" tables")).alias("message")))
    _log_batch(store, starts, patches=ops.interrupted_patches(plan))
    return plan


def _log_batch(store: LedgerStore, events: DataFrame, patches: DataFrame | None = None) -> None:
    """Append events numbered in (schema, table, category, action) order, with patches."""
    numbered = number_rows(events, [F.col("schema_name"), F.col("table_name"),
                                    F.col("category"), F.col("action").desc()])
    store.record(events=numbered.withColumn("clock", F.localtimestamp()), patches=patches)


def write_dedup_log(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Write the log with exact repeated rows removed; return it."""
    ops.dedup_log(log).write.mode("overwrite").partitionBy("schema_name").parquet(target)
    return spark.read.schema(schemas.EVENT_LOG).parquet(target).select(*schemas.EVENT_LOG_COLUMNS)


VALID_ACTIONS = ("START", "END")


def ingest_ledger(spark: SparkSession, raw_folder: str, clean_root: str) -> DataFrame:
    """Validate raw ledger exports and write clean, deduplicated ledger tables.

    * reads with declared schemas (no inference);
    * one row per log id; rows with a null time, an unknown action or
      category, or a schema without status rows go to ``quarantine`` with a
      reason; the rest are appended to ``event_log`` partitioned by schema,
      skipping ids already stored, so a rerun adds nothing;
    * status rows are written unchanged (one per id); keys held twice are
      written to ``duplicate_status_keys`` as a report.
    Returns the clean log.
    """
    from tabletrek.operators.status_views import duplicate_status_keys
    from tabletrek.sources import tables

    log = tables.event_log(spark, raw_folder)
    status = tables.table_status(spark, raw_folder)
    schemas_seen = status.select("schema_name").distinct().withColumn("_known", F.lit(True))
    one_per_id = log.dropDuplicates(["id"])
    checked = one_per_id.join(schemas_seen, "schema_name", "left")
    reason = (F.when(F.col("created").isNull(), "null created")
              .when(~F.col("action").isin(*VALID_ACTIONS) | F.col("action").isNull(),
                    "unknown action")
              .when(~F.col("category").isin(*schemas.ALL_CATEGORIES) | F.col("category").isNull(),
                    "unknown category")
              .when(F.col("_known").isNull(), "schema has no status row"))
    checked = checked.withColumn("reason", reason).drop("_known")
    ensure_checkpoint_dir(spark)
    checked = checked.checkpoint(eager=True)

    clean_path = f"{clean_root}/event_log"
    stored_ids = _read_or_empty(spark, clean_path, schemas.EVENT_LOG).select("id")
    clean = (checked.filter(F.col("reason").isNull()).select(*schemas.EVENT_LOG_COLUMNS)
             .join(stored_ids, "id", "left_anti"))
    clean.write.mode("append").partitionBy("schema_name").parquet(clean_path)

    quarantine = checked.filter(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(f"{clean_root}/quarantine")

    status.dropDuplicates(["id"]).write.mode("overwrite").parquet(f"{clean_root}/status")
    duplicate_status_keys(status).write.mode("overwrite").parquet(
        f"{clean_root}/duplicate_status_keys")
    return spark.read.schema(schemas.EVENT_LOG).parquet(clean_path).select(*schemas.EVENT_LOG_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
