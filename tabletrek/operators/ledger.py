"""Transformations of the ledger: patch folding, seeding, errors, log appends.

The status table is never updated in place. Changes are *patches*: rows of
(schema, table, the nine flags, rows, seq) where null means "keep". Folding
takes, per key and column, the non-null value with the highest ``seq``: an
aggregation that Spark combines map-side, so a key with many patches costs no
more than a key with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrek.operators.numbering import number_rows
from tabletrek.schemas import FLAGS, IN_PROGRESS_FLAGS, STATUS_COLUMNS

KEY = ["schema_name", "table_name"]
PATCH_COLUMNS = FLAGS + ("rows",)


def latest_values(patches: DataFrame) -> DataFrame:
    """Per key, the latest non-null value of each patch column (null if none)."""
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v"))))
            .alias(c) for c in PATCH_COLUMNS]
    folded = patches.groupBy(*KEY).agg(*aggs)
    return folded.select(*KEY, *[F.col(f"{c}.v").alias(c) for c in PATCH_COLUMNS])


def apply_patches(status: DataFrame, patches: DataFrame) -> DataFrame:
    """Status with every patch applied; patches for unknown keys add nothing."""
    latest = latest_values(patches).select(
        *KEY, *[F.col(c).alias(f"_p_{c}") for c in PATCH_COLUMNS])
    joined = status.join(latest, KEY, "left")
    cols = [F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in PATCH_COLUMNS else F.col(c)
            for c in STATUS_COLUMNS]
    return joined.select(*cols)


def status_as_of(status: DataFrame, patches: DataFrame, as_of) -> DataFrame:
    """Status with only the patches written at or before ``as_of`` applied."""
    t = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, Column) else as_of
    return apply_patches(status, patches.filter(F.col("written_at") <= t))


def _unpivot(df: DataFrame, ids: list[str]) -> DataFrame:
    """One row per (ids..., column_name, value) for the patch columns, as text."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in PATCH_COLUMNS])
    return (df.select(*ids, F.explode(cells).alias("_c"))
            .select(*ids, "_c.column_name", "_c.value"))


def status_change_history(status: DataFrame, patches: DataFrame) -> DataFrame:
    """Every column change the patches make, in seq order, per status key.

    The starting point is the key's lowest-id status row. A patch value that is
    not null and differs from the current value is one change.
    """
    first = (status.groupBy(*KEY)
             .agg(F.min(F.struct("id", *[F.col(c) for c in PATCH_COLUMNS])).alias("_s"))
             .select(*KEY, *[F.col(f"_s.{c}").alias(c) for c in PATCH_COLUMNS]))
    base = _unpivot(first, KEY).withColumnRenamed("value", "_base")
    cells = (_unpivot(patches.dropDuplicates(["seq"]), ["seq", "written_at"] + KEY)
             .filter(F.col("value").isNotNull()))
    w = Window.partitionBy(*KEY, "column_name").orderBy("seq")
    prior = cells.withColumn("_prev", F.lag("value").over(w))
    joined = prior.join(base, KEY + ["column_name"], "inner")
    old = F.coalesce(F.col("_prev"), F.col("_base"))
    return (joined.filter(old.isNull() | (F.col("value") != old))
            .select("seq", *KEY, "column_name", old.alias("old_value"),
                    F.col("value").alias("new_value"), "written_at"))


def default_status_rows(keys: DataFrame) -> DataFrame:
    """Status rows with all flags N and rows 0 for (schema, table[, id]) keys."""
    return keys.select(*[c for c in ["id"] + KEY if c in keys.columns],
                       *[F.lit("N").alias(f) for f in FLAGS], F.lit(0).cast("long").alias("rows"))


def status_seed(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """New default status rows for catalog base tables that have none.

    Ids continue after the highest existing id, in (schema, table) code point
    order. Seeding again with the result appended adds nothing.
    """
    tables = (catalog.filter(F.col("table_type") == "BASE TABLE").select(*KEY).distinct()
              .join(status.select(*KEY), KEY, "left_anti"))
    numbered = number_rows(tables, [F.col("schema_name"), F.col("table_name")], "_pos")
    top = status.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return default_status_rows(numbered.withColumn("id", top + F.col("_pos")))


def error_patches(failures: DataFrame) -> DataFrame:
    """Patches flagging failed tables; recoverable ones also clear in-progress flags.

    A key listed several times is recoverable if any listing says so.
    """
    per_key = failures.groupBy(*KEY).agg(F.max(F.col("recoverable").cast("boolean")).alias("_r"))
    cols = []
    for f in FLAGS:
        if f == "error":
            cols.append(F.lit("Y").alias(f))
        elif f in IN_PROGRESS_FLAGS:
            cols.append(F.when(F.col("_r"), F.lit("N")).cast("string").alias(f))
        else:
            cols.append(F.lit(None).cast("string").alias(f))
    return per_key.select(*KEY, *cols, F.lit(None).cast("long").alias("rows"))


def status_mark_error(status: DataFrame, failures: DataFrame) -> DataFrame:
    """Status with failed tables flagged; keys not in status change nothing."""
    patches = error_patches(failures).withColumn("seq", F.lit(0).cast("long"))
    return apply_patches(status, patches)


def append_events(log: DataFrame | None, events: DataFrame, clock: str = "clock",
                  position: str = "position", top_id: int | None = None) -> DataFrame:
    """New log rows: id = highest existing id + batch position, created = clock to the second.

    The highest id is read from ``log`` unless the caller already knows it (``top_id``).
    """
    top = (F.lit(top_id).cast("long") if top_id is not None else
           log.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar())
    return events.select(
        (top + F.col(position)).cast("long").alias("id"),
        F.date_trunc("second", F.col(clock).cast("timestamp_ntz")).cast("timestamp_ntz")
        .alias("created"),
        "schema_name", "table_name", "category", "action",
        F.col("message").cast("string").alias("message"))


def log_append(log: DataFrame, events: DataFrame, **kw) -> DataFrame:
    """The whole log after appending ``events``: old rows unchanged."""
    return log.unionByName(append_events(log, events, **kw))


def _first_rows(status: DataFrame) -> DataFrame:
    """Each key's lowest-id status row."""
    s = F.min(F.struct("id", *[c for c in STATUS_COLUMNS if c not in ("id",) + tuple(KEY)]))
    grouped = status.groupBy(*KEY).agg(s.alias("_s"))
    return grouped.select(F.col("_s.id").alias("id"), *KEY,
                          *[F.col(f"_s.{c}").alias(c) for c in STATUS_COLUMNS
                            if c not in ("id",) + tuple(KEY)])


def retry_stage() -> Column:
    """Stage a failed table goes back to: where the failure left it.

    A failed upload or import may still have set its done flag, so an upload
    done without the import is retried from the upload.
    """
    return (F.when(F.col("dumped") == "N", "DUMP")
            .when(F.col("imported") == "N", "UPLOAD")
            .when(F.col("uploaded") == "N", "UPLOAD")
            .otherwise("IMPORT"))


def retry_failed(status: DataFrame) -> DataFrame:
    """Failed status rows with the stage each is retried from."""
    return status.filter(F.col("error") == "Y").select("id", *KEY, retry_stage().alias("retry_stage"))


def retry_patches(retries: DataFrame) -> DataFrame:
    """Patches clearing error and in-progress flags and the done flags from the retry stage on."""
    later = {"DUMP": ("dumped", "uploaded", "imported"), "UPLOAD": ("uploaded", "imported"),
             "IMPORT": ("imported",)}
    cols = []
    for f in FLAGS:
        if f == "error" or f in IN_PROGRESS_FLAGS:
            cols.append(F.lit("N").alias(f))
        else:
            stages = [s for s, done in later.items() if f in done]
            cols.append(F.when(F.col("retry_stage").isin(*stages), F.lit("N"))
                        .cast("string").alias(f) if stages else F.lit(None).cast("string").alias(f))
    return retries.select(*KEY, *cols, F.lit(None).cast("long").alias("rows"))


def resume_plan(status: DataFrame) -> DataFrame:
    """Per key (lowest-id row), unfinished error-free tables and where to resume them."""
    first = _first_rows(status).filter((F.col("error") == "N") & (F.col("imported") == "N"))
    stage = (F.when(F.col("dumped") == "N", "DUMP")
             .when(F.col("uploaded") == "N", "UPLOAD").otherwise("IMPORT"))
    running = (F.when(F.col("stage") == "DUMP", F.col("dumping"))
               .when(F.col("stage") == "UPLOAD", F.col("uploading"))
               .otherwise(F.col("importing")) == "Y")
    return (first.select(*KEY, stage.alias("stage"), *IN_PROGRESS_FLAGS)
            .select(*KEY, "stage", running.alias("interrupted")))


def interrupted_patches(plan: DataFrame) -> DataFrame:
    """Patches clearing the in-progress flags of interrupted tables."""
    cols = [F.lit("N").alias(f) if f in IN_PROGRESS_FLAGS else F.lit(None).cast("string").alias(f)
            for f in FLAGS]
    return plan.filter("interrupted").select(*KEY, *cols, F.lit(None).cast("long").alias("rows"))


def dedup_log(log: DataFrame) -> DataFrame:
    """Exact repeated log rows collapse to one (null equals null)."""
    return log.distinct()


# DuckDB statements of the same transformations.
STATUS_MERGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM status_patches),
l AS (SELECT schema_name, table_name,
  arg_max(dumping, seq) FILTER (WHERE dumping IS NOT NULL) AS dumping,
  arg_max(dumped, seq) FILTER (WHERE dumped IS NOT NULL) AS dumped,
  arg_max(compressing, seq) FILTER (WHERE compressing IS NOT NULL) AS compressing,
  arg_max(compressed, seq) FILTER (WHERE compressed IS NOT NULL) AS compressed,
  arg_max(uploading, seq) FILTER (WHERE uploading IS NOT NULL) AS uploading,
  arg_max(uploaded, seq) FILTER (WHERE uploaded IS NOT NULL) AS uploaded,
  arg_max(importing, seq) FILTER (WHERE importing IS NOT NULL) AS importing,
  arg_max(imported, seq) FILTER (WHERE imported IS NOT NULL) AS imported,
  arg_max(error, seq) FILTER (WHERE error IS NOT NULL) AS error,
  arg_max(rows, seq) FILTER (WHERE rows IS NOT NULL) AS rows
  FROM p __WHERE__ GROUP BY ALL)
SELECT s.id, s.schema_name, s.table_name,
  coalesce(l.dumping, s.dumping) AS dumping, coalesce(l.dumped, s.dumped) AS dumped,
  coalesce(l.compressing, s.compressing) AS compressing,
  coalesce(l.compressed, s.compressed) AS compressed,
  coalesce(l.uploading, s.uploading) AS uploading, coalesce(l.uploaded, s.uploaded) AS uploaded,
  coalesce(l.importing, s.importing) AS importing, coalesce(l.imported, s.imported) AS imported,
  coalesce(l.error, s.error) AS error, coalesce(l.rows, s.rows) AS rows
FROM table_status s LEFT JOIN l ON l.schema_name = s.schema_name AND l.table_name = s.table_name
"""

STATUS_AS_OF_SQL = STATUS_MERGE_SQL.replace(
    "__WHERE__", "WHERE written_at <= TIMESTAMP '2026-03-06 12:00:00'")
STATUS_MERGE_SQL = STATUS_MERGE_SQL.replace("__WHERE__", "")

STATUS_CHANGE_HISTORY_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY id) AS rn
                 FROM table_status) WHERE rn = 1),
base AS (
  UNPIVOT (SELECT schema_name, table_name, dumping, dumped, compressing, compressed, uploading,
                  uploaded, importing, imported, error, CAST(rows AS VARCHAR) AS rows FROM first)
  ON dumping, dumped, compressing, compressed, uploading, uploaded, importing, imported, error, rows
  INTO NAME column_name VALUE base_value),
p AS (SELECT DISTINCT ON (seq) * FROM status_patches),
cells AS (
  UNPIVOT (SELECT seq, written_at, schema_name, table_name, dumping, dumped, compressing,
                  compressed, uploading, uploaded, importing, imported, error,
                  CAST(rows AS VARCHAR) AS rows FROM p)
  ON dumping, dumped, compressing, compressed, uploading, uploaded, importing, imported, error, rows
  INTO NAME column_name VALUE new_value),
seqd AS (
  SELECT c.*, lag(new_value) OVER (PARTITION BY schema_name, table_name, column_name ORDER BY seq) AS prev
  FROM cells c)
SELECT seqd.seq, seqd.schema_name, seqd.table_name, seqd.column_name,
       coalesce(prev, base_value) AS old_value, new_value, written_at
FROM seqd JOIN base USING (schema_name, table_name, column_name)
WHERE coalesce(prev, base_value) IS NULL OR new_value <> coalesce(prev, base_value)
"""

STATUS_SEED_SQL = """
WITH c AS (SELECT DISTINCT schema_name, table_name FROM source_catalog WHERE table_type = 'BASE TABLE'),
n AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM table_status s
        WHERE s.schema_name = c.schema_name AND s.table_name = c.table_name))
SELECT (SELECT coalesce(max(id), 0) FROM table_status)
         + row_number() OVER (ORDER BY schema_name COLLATE "C", table_name COLLATE "C") AS id,
       schema_name, table_name, 'N' AS dumping, 'N' AS dumped, 'N' AS compressing, 'N' AS compressed,
       'N' AS uploading, 'N' AS uploaded, 'N' AS importing, 'N' AS imported, 'N' AS error,
       CAST(0 AS BIGINT) AS rows
FROM n
"""

RETRY_FAILED_TABLES_SQL = """
SELECT id, schema_name, table_name,
  CASE WHEN dumped = 'N' THEN 'DUMP' WHEN imported = 'N' OR uploaded = 'N' THEN 'UPLOAD'
       ELSE 'IMPORT' END AS retry_stage
FROM table_status WHERE error = 'Y'
"""

RESUME_AFTER_STOP_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY id) AS rn
                          FROM table_status) WHERE rn = 1 AND error = 'N' AND imported = 'N'),
g AS (SELECT *, CASE WHEN dumped = 'N' THEN 'DUMP' WHEN uploaded = 'N' THEN 'UPLOAD' ELSE 'IMPORT' END AS stage
      FROM f)
SELECT schema_name, table_name, stage,
  CASE stage WHEN 'DUMP' THEN dumping = 'Y' WHEN 'UPLOAD' THEN uploading = 'Y' ELSE importing = 'Y' END
    AS interrupted
FROM g
"""

LOG_DEDUP_SQL = "SELECT DISTINCT * FROM event_log"

LEDGER_INGEST_SQL = """
SELECT DISTINCT ON (id) * FROM event_log
WHERE created IS NOT NULL AND action IN ('START', 'END')
  AND category IN ('DUMP', 'UPLOAD', 'IMPORT', 'DUMP_COUNT', 'DUMP_DATA', 'DUMP_COMPRESS',
                   'UPLOAD_DATA', 'IMPORT_DATA')
  AND schema_name IN (SELECT schema_name FROM table_status)
"""

STREAM_LOG_DEDUP_SQL = "SELECT DISTINCT ON (id) * FROM event_log"
