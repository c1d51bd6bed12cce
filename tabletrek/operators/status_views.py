"""Views over the status table and the event log: work lists, counts, checks.

Per-schema results are plain aggregations (combined map-side before the
shuffle). Orderings inside a schema use a window over that schema's status
rows, whose size is bounded by the number of tables in one source database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrek.functions.timefmt import elapsed_seconds
from tabletrek.functions.names import is_blank

KEY = ["schema_name", "table_name"]
EVENT_KEY = ["schema_name", "table_name", "category"]
WORK_COLUMNS = ["id", "schema_name", "table_name", "rows"]


def _y(c: str) -> Column:
    return F.col(c) == "Y"


def _n(c: str) -> Column:
    return F.col(c) == "N"


def pending_dump_filter() -> Column:
    return (F.col("dumping") != "Y") & _n("dumped")


def ready_upload_filter() -> Column:
    return _n("error") & _y("dumped") & _y("compressed") & _n("uploading") & _n("uploaded")


def ready_import_filter() -> Column:
    return (_n("error") & _y("dumped") & _y("compressed") & _y("uploaded")
            & _n("importing") & _n("imported"))


def pending_dumps(status: DataFrame) -> DataFrame:
    """Tables still to dump: not dumping and not dumped (error not looked at)."""
    return status.filter(pending_dump_filter()).select(*WORK_COLUMNS)


def ready_uploads(status: DataFrame) -> DataFrame:
    """Error-free tables dumped and compressed but not uploading or uploaded."""
    return status.filter(ready_upload_filter()).select(*WORK_COLUMNS)


def ready_imports(status: DataFrame) -> DataFrame:
    """Error-free tables uploaded but not importing or imported."""
    return status.filter(ready_import_filter()).select(*WORK_COLUMNS)


def run_level_events(log: DataFrame) -> DataFrame:
    """Run-level events: those whose table name is blank."""
    return log.filter(is_blank("table_name"))


def currently_importing(status: DataFrame) -> DataFrame:
    """Per schema, the lowest-id table with ``importing`` set, else null."""
    first = F.min(F.when(_y("importing"), F.struct("id", "table_name")))
    return (status.groupBy("schema_name").agg(first.alias("_c"))
            .select("schema_name", F.col("_c.table_name").alias("currently_importing")))


def in_flight_counts(status: DataFrame) -> DataFrame:
    """Per schema, error-free tables now uploading and now importing."""
    return status.groupBy("schema_name").agg(
        F.count_if(_n("error") & _y("uploading")).alias("uploading"),
        F.count_if(_n("error") & _y("importing")).alias("importing"))


def remaining_counts(status: DataFrame) -> DataFrame:
    """Per schema, tables not yet uploaded and not yet imported (failures too)."""
    return status.groupBy("schema_name").agg(
        F.count_if(_n("uploaded")).alias("to_upload"),
        F.count_if(_n("imported")).alias("to_import"))


def total_rows(status: DataFrame) -> DataFrame:
    """Per schema, rows to move according to status."""
    return status.groupBy("schema_name").agg(F.sum("rows").cast("long").alias("total_rows"))


def tables_dumped(log: DataFrame) -> DataFrame:
    """Per schema, distinct tables with a finished dump event."""
    ends = log.filter((F.col("category") == "DUMP_DATA") & (F.col("action") == "END")
                      & ~is_blank("table_name"))
    return (ends.select("schema_name", "table_name").distinct()
            .groupBy("schema_name").agg(F.count(F.lit(1)).alias("tables_dumped")))


def failure_summary(status: DataFrame) -> DataFrame:
    """Per schema, failed tables, their rows, and how many are still in flight."""
    in_flight = _y("dumping") | _y("uploading") | _y("importing")
    return (status.filter(_y("error")).groupBy("schema_name")
            .agg(F.count(F.lit(1)).alias("failed_tables"),
                 F.sum("rows").cast("long").alias("failed_rows"),
                 F.count_if(in_flight).alias("failed_in_flight")))


# States in order of precedence: the first that applies names the row's state.
STATE_ORDER = (("failed", "error"), ("imported", "imported"), ("importing", "importing"),
               ("uploaded", "uploaded"), ("uploading", "uploading"), ("dumped", "dumped"),
               ("dumping", "dumping"))


def state_of() -> Column:
    expr = None
    for state, flag in STATE_ORDER:
        expr = F.when(_y(flag), state) if expr is None else expr.when(_y(flag), state)
    return expr.otherwise("new")


def schema_progress(status: DataFrame) -> DataFrame:
    """Per schema and state of the move: tables and rows."""
    return (status.groupBy("schema_name", state_of().alias("state"))
            .agg(F.count(F.lit(1)).alias("tables"),
                 F.sum("rows").cast("long").alias("rows")))


def dump_order(status: DataFrame) -> DataFrame:
    """Pending tables with their dump position per schema: fewest rows first."""
    w = Window.partitionBy("schema_name").orderBy("rows", "id")
    return pending_dumps(status).withColumn("position", F.row_number().over(w).cast("long"))


def next_table(status: DataFrame) -> DataFrame:
    """Per schema and stage, the smallest ready table and whether work in flight blocks it.

    One aggregation over status computes both stages' candidates and gates.
    """
    cand = F.struct("rows", "id", "table_name")
    per_schema = status.groupBy("schema_name").agg(
        F.min(F.when(ready_upload_filter(), cand)).alias("UPLOAD"),
        F.min(F.when(ready_import_filter(), cand)).alias("IMPORT"),
        F.max(_n("error") & _y("uploading")).alias("_bu"),
        F.max(_n("error") & _y("importing")).alias("_bi"))
    rows = per_schema.select(
        "schema_name",
        F.explode(F.array(
            F.struct(F.lit("UPLOAD").alias("stage"), F.col("UPLOAD").alias("c"),
                     F.col("_bu").alias("blocked")),
            F.struct(F.lit("IMPORT").alias("stage"), F.col("IMPORT").alias("c"),
                     F.col("_bi").alias("blocked")))).alias("s"))
    return rows.filter(F.col("s.c").isNotNull()).select(
        "schema_name", F.col("s.stage").alias("stage"), F.col("s.c.id").alias("id"),
        F.col("s.c.table_name").alias("table_name"),
        F.coalesce(F.col("s.blocked"), F.lit(False)).alias("blocked"))


def stalled_operations(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Table steps whose latest START has no END at or after it, open >= threshold.

    Age is measured to the latest event time in the whole log (a scalar
    subquery, evaluated once).
    """
    events = log.filter(~is_blank("table_name"))
    latest = events.groupBy(*EVENT_KEY).agg(
        F.max(F.when(F.col("action") == "START", F.col("created"))).alias("started"),
        F.max(F.when(F.col("action") == "END", F.col("created"))).alias("_last_end"))
    now = log.select(F.max("created")).scalar()
    open_steps = latest.filter(F.col("started").isNotNull()
                               & (F.col("_last_end").isNull()
                                  | (F.col("_last_end") < F.col("started"))))
    aged = open_steps.select(*EVENT_KEY, "started",
                             elapsed_seconds(F.col("started"), now).alias("age_seconds"))
    return aged.filter(F.col("age_seconds") >= threshold_seconds)


def retry_counts(log: DataFrame) -> DataFrame:
    """Steps started more than once, with distinct START and END event counts."""
    events = (log.filter(~is_blank("table_name") & F.col("action").isin("START", "END"))
              .select(*EVENT_KEY, "action", "id").distinct())
    counts = events.groupBy(*EVENT_KEY).agg(
        F.count_if(F.col("action") == "START").alias("starts"),
        F.count_if(F.col("action") == "END").alias("ends"))
    return counts.filter(F.col("starts") >= 2)


# --- ledger checks -----------------------------------------------------------

def orphan_log_rows(log: DataFrame, status: DataFrame) -> DataFrame:
    """Log rows whose schema has no status row (the foreign key as a check)."""
    schemas = status.select("schema_name").distinct()
    return log.join(schemas, "schema_name", "left_anti").select(*log.columns)


def duplicate_status_keys(status: DataFrame) -> DataFrame:
    """Keys held by more than one status row, with their ids ascending."""
    return (status.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.collect_list("id").alias("_ids"))
            .filter(F.col("copies") > 1)
            .select(*KEY, "copies", F.sort_array("_ids").alias("ids")))


def catalog_status_diff(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Catalog base tables not yet seeded, and seeded tables no longer in the catalog."""
    c = (catalog.filter(F.col("table_type") == "BASE TABLE")
         .select(*KEY, F.lit(1).alias("_c"), F.lit(0).alias("_s")))
    s = status.select(*KEY, F.lit(0).alias("_c"), F.lit(1).alias("_s"))
    sides = c.unionByName(s).groupBy(*KEY).agg(F.max("_c").alias("_c"), F.max("_s").alias("_s"))
    return (sides.filter(F.col("_c") != F.col("_s"))
            .select(*KEY, F.when(F.col("_c") == 1, "unseeded").otherwise("dropped").alias("side")))


def status_log_consistency(status: DataFrame, log: DataFrame) -> DataFrame:
    """Done flags with no END event of their stage for the exact key."""
    checks = status.select(
        "id", *KEY,
        F.explode(F.array(
            F.struct(F.lit("dumped").alias("check"), F.lit("DUMP_DATA").alias("category"),
                     _y("dumped").alias("set")),
            F.struct(F.lit("uploaded").alias("check"), F.lit("UPLOAD_DATA").alias("category"),
                     _y("uploaded").alias("set")),
            F.struct(F.lit("imported").alias("check"), F.lit("IMPORT_DATA").alias("category"),
                     _y("imported").alias("set")))).alias("c"))
    claimed = checks.filter(F.col("c.set")).select(
        "id", *KEY, F.col("c.check").alias("check"), F.col("c.category").alias("category"))
    ends = (log.filter((F.col("action") == "END")
                       & F.col("category").isin("DUMP_DATA", "UPLOAD_DATA", "IMPORT_DATA"))
            .select(*KEY, "category").distinct())
    return claimed.join(ends, KEY + ["category"], "left_anti").select("id", *KEY, "check")


def load_reconciliation(status: DataFrame, targets: DataFrame) -> DataFrame:
    """Counted rows of each imported table against the rows the target holds."""
    held = targets.groupBy(*KEY).agg(F.max("row_count").alias("target_rows"))
    done = status.filter(_y("imported") & _n("error")).select(
        "id", *KEY, F.col("rows").alias("status_rows"))
    joined = done.join(held, KEY, "left")
    verdict = (F.when(F.col("target_rows").isNull(), "missing")
               .when(F.col("target_rows") == F.col("status_rows"), "ok")
               .otherwise("mismatch"))
    return joined.select("id", *KEY, "status_rows", "target_rows", verdict.alias("verdict"))


def staged_file_check(status: DataFrame, staged: DataFrame,
                      root: str = "objstore://mig-staging") -> DataFrame:
    """Uploaded tables whose staged dump is missing or only present empty.

    The listing is parsed into (schema, table) keys, a single file
    ``<root>/<schema>/<table>.sql.gz`` or parts under ``<root>/<schema>/<table>/``,
    so the check is an equi-join rather than a prefix search.
    """
    prefix = root.rstrip("/") + "/"
    schema = F.regexp_extract(F.col("path"), "^\\Q" + prefix + "\\E([^/]*)/", 1)
    rest = F.regexp_extract(F.col("path"), "^\\Q" + prefix + "\\E[^/]*/(.*)$", 1)
    table = (F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))
             .otherwise(F.regexp_extract(rest, "^(.*)\\.sql\\.gz$", 1)))
    files = (staged.filter(F.col("path").startswith(prefix) & ~F.col("path").endswith(".tmp"))
             .select(schema.alias("schema_name"), table.alias("table_name"), "length")
             .filter(F.col("table_name") != "")
             .groupBy(*KEY).agg(F.max("length").alias("_max_len")))
    uploaded = status.filter(_y("uploaded")).select("id", *KEY)
    joined = uploaded.join(files, KEY, "left")
    problem = (F.when(F.col("_max_len").isNull(), "missing")
               .when(F.col("_max_len") <= 0, "empty"))
    return (joined.select("id", *KEY, problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


# DuckDB statements of the same views over the ledger tables.
PENDING_DUMPS_SQL = ("SELECT id, schema_name, table_name, rows FROM table_status "
                     "WHERE dumping <> 'Y' AND dumped = 'N'")
READY_UPLOADS_SQL = ("SELECT id, schema_name, table_name, rows FROM table_status "
                     "WHERE error = 'N' AND dumped = 'Y' AND compressed = 'Y' "
                     "AND uploading = 'N' AND uploaded = 'N'")
READY_IMPORTS_SQL = ("SELECT id, schema_name, table_name, rows FROM table_status "
                     "WHERE error = 'N' AND dumped = 'Y' AND compressed = 'Y' AND uploaded = 'Y' "
                     "AND importing = 'N' AND imported = 'N'")
RUN_LEVEL_EVENTS_SQL = "SELECT * FROM event_log WHERE trim(table_name) = ''"
CURRENTLY_IMPORTING_SQL = """
SELECT schema_name, arg_min(table_name, id) FILTER (WHERE importing = 'Y') AS currently_importing
FROM table_status GROUP BY schema_name
"""
IN_FLIGHT_COUNTS_SQL = """
SELECT schema_name, count(*) FILTER (WHERE error = 'N' AND uploading = 'Y') AS uploading,
       count(*) FILTER (WHERE error = 'N' AND importing = 'Y') AS importing
FROM table_status GROUP BY schema_name
"""
REMAINING_COUNTS_SQL = """
SELECT schema_name, count(*) FILTER (WHERE uploaded = 'N') AS to_upload,
       count(*) FILTER (WHERE imported = 'N') AS to_import
FROM table_status GROUP BY schema_name
"""
TOTAL_ROWS_SQL = ("SELECT schema_name, CAST(sum(rows) AS BIGINT) AS total_rows "
                  "FROM table_status GROUP BY schema_name")
TABLES_DUMPED_SQL = """
SELECT schema_name, count(DISTINCT table_name) AS tables_dumped FROM event_log
WHERE category = 'DUMP_DATA' AND action = 'END' AND trim(table_name) <> ''
GROUP BY schema_name
"""
FAILURE_SUMMARY_SQL = """
SELECT schema_name, count(*) AS failed_tables, CAST(sum(rows) AS BIGINT) AS failed_rows,
       count(*) FILTER (WHERE dumping = 'Y' OR uploading = 'Y' OR importing = 'Y') AS failed_in_flight
FROM table_status WHERE error = 'Y' GROUP BY schema_name
"""
SCHEMA_PROGRESS_SQL = """
SELECT schema_name,
  CASE WHEN error = 'Y' THEN 'failed' WHEN imported = 'Y' THEN 'imported'
       WHEN importing = 'Y' THEN 'importing' WHEN uploaded = 'Y' THEN 'uploaded'
       WHEN uploading = 'Y' THEN 'uploading' WHEN dumped = 'Y' THEN 'dumped'
       WHEN dumping = 'Y' THEN 'dumping' ELSE 'new' END AS state,
  count(*) AS tables, CAST(sum(rows) AS BIGINT) AS rows
FROM table_status GROUP BY ALL
"""
DUMP_ORDER_SQL = """
SELECT id, schema_name, table_name, rows,
       row_number() OVER (PARTITION BY schema_name ORDER BY rows, id) AS position
FROM table_status WHERE dumping <> 'Y' AND dumped = 'N'
"""
NEXT_TABLE_SQL = """
WITH g AS (
  SELECT schema_name,
    bool_or(error = 'N' AND uploading = 'Y') AS bu, bool_or(error = 'N' AND importing = 'Y') AS bi
  FROM table_status GROUP BY schema_name),
c AS (
  SELECT schema_name, 'UPLOAD' AS stage, id, table_name, rows FROM table_status
  WHERE error = 'N' AND dumped = 'Y' AND compressed = 'Y' AND uploading = 'N' AND uploaded = 'N'
  UNION ALL
  SELECT schema_name, 'IMPORT', id, table_name, rows FROM table_status
  WHERE error = 'N' AND dumped = 'Y' AND compressed = 'Y' AND uploaded = 'Y'
    AND importing = 'N' AND imported = 'N'),
r AS (SELECT *, row_number() OVER (PARTITION BY schema_name, stage ORDER BY rows, id) AS rn FROM c)
SELECT r.schema_name, r.stage, r.id, r.table_name,
       CASE WHEN r.stage = 'UPLOAD' THEN g.bu ELSE g.bi END AS blocked
FROM r JOIN g USING (schema_name) WHERE rn = 1
"""
STALLED_OPERATIONS_SQL = """
WITH k AS (
  SELECT schema_name, table_name, category,
         max(created) FILTER (WHERE action = 'START') AS started,
         max(created) FILTER (WHERE action = 'END') AS last_end
  FROM event_log WHERE trim(table_name) <> '' GROUP BY ALL),
o AS (
  SELECT schema_name, table_name, category, started,
         CAST(trunc((epoch_us((SELECT max(created) FROM event_log)) - epoch_us(started)) / 1000000)
              AS BIGINT) AS age_seconds
  FROM k WHERE started IS NOT NULL AND (last_end IS NULL OR last_end < started))
SELECT * FROM o WHERE age_seconds >= 3600
"""
RETRY_COUNTS_SQL = """
SELECT schema_name, table_name, category,
       count(DISTINCT id) FILTER (WHERE action = 'START') AS starts,
       count(DISTINCT id) FILTER (WHERE action = 'END') AS ends
FROM event_log WHERE trim(table_name) <> '' GROUP BY ALL
HAVING count(DISTINCT id) FILTER (WHERE action = 'START') >= 2
"""
ORPHAN_LOG_ROWS_SQL = """
SELECT * FROM event_log l
WHERE NOT EXISTS (SELECT 1 FROM table_status s WHERE s.schema_name = l.schema_name)
"""
DUPLICATE_STATUS_KEYS_SQL = """
SELECT schema_name, table_name, count(*) AS copies, list_sort(list(id)) AS ids
FROM table_status GROUP BY ALL HAVING count(*) > 1
"""
CATALOG_STATUS_DIFF_SQL = """
WITH c AS (SELECT DISTINCT schema_name, table_name FROM source_catalog WHERE table_type = 'BASE TABLE'),
s AS (SELECT DISTINCT schema_name, table_name FROM table_status)
SELECT schema_name, table_name, 'unseeded' AS side FROM (SELECT * FROM c EXCEPT SELECT * FROM s)
UNION ALL
SELECT schema_name, table_name, 'dropped' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM c)
"""
STATUS_LOG_CONSISTENCY_SQL = """
WITH e AS (SELECT DISTINCT schema_name, table_name, category FROM event_log WHERE action = 'END'),
c AS (
  SELECT id, schema_name, table_name, 'dumped' AS "check", 'DUMP_DATA' AS category
  FROM table_status WHERE dumped = 'Y'
  UNION ALL SELECT id, schema_name, table_name, 'uploaded', 'UPLOAD_DATA'
  FROM table_status WHERE uploaded = 'Y'
  UNION ALL SELECT id, schema_name, table_name, 'imported', 'IMPORT_DATA'
  FROM table_status WHERE imported = 'Y')
SELECT id, schema_name, table_name, "check" FROM c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.schema_name = c.schema_name
                  AND e.table_name = c.table_name AND e.category = c.category)
"""
LOAD_RECONCILIATION_SQL = """
WITH t AS (SELECT schema_name, table_name, max(row_count) AS target_rows FROM target_tables GROUP BY ALL)
SELECT s.id, s.schema_name, s.table_name, s.rows AS status_rows, t.target_rows,
       CASE WHEN t.target_rows IS NULL THEN 'missing' WHEN t.target_rows = s.rows THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM table_status s LEFT JOIN t ON t.schema_name = s.schema_name AND t.table_name = s.table_name
WHERE s.imported = 'Y' AND s.error = 'N'
"""
STAGED_FILE_CHECK_SQL = """
WITH f AS (SELECT path, length FROM staged_files WHERE NOT ends_with(path, '.tmp')),
u AS (SELECT id, schema_name, table_name,
        'objstore://mig-staging/' || schema_name || '/' || table_name AS base FROM table_status
      WHERE uploaded = 'Y'),
m AS (
  SELECT u.id, u.schema_name, u.table_name, max(f.length) AS len
  FROM u LEFT JOIN f ON f.path = u.base || '.sql.gz' OR starts_with(f.path, u.base || '/')
  GROUP BY ALL)
SELECT id, schema_name, table_name, CASE WHEN len IS NULL THEN 'missing' ELSE 'empty' END AS problem
FROM m WHERE len IS NULL OR len <= 0
"""
