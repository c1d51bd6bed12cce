"""Progress reports that join step durations with the status table.

All of them start from :func:`import_pairs`: each finished ``IMPORT_DATA``
duration joined to every status row with exactly the same (schema, table).
A key held by two status rows therefore counts twice, as in a plain SQL join.
Ratios are exact and rounded half up once (see :mod:`tabletrek.functions.timefmt`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrek.functions.timefmt import (format_grouped, format_scaled, ratio_scaled,
                                         safe_ratio, scaled_to_time, sec_to_time)
from tabletrek.operators.durations import TABLE_DURATIONS_SQL
from tabletrek.operators.status_views import currently_importing

KEY = ["schema_name", "table_name"]


def import_pairs(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Finished imports joined to their status rows: one row per joined pair."""
    imports = durations.filter(F.col("category") == "IMPORT_DATA").select(
        *KEY, "start_time", "end_time", "seconds_taken")
    return imports.join(status.select(*KEY, "rows"), KEY, "inner")


def import_throughput(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Seconds, rows and rows per second (4 places, null for 0 s) per import."""
    return import_pairs(durations, status).select(
        *KEY, "seconds_taken", "rows",
        safe_ratio("rows", "seconds_taken", 4).alias("rows_per_second"))


def imported_rows(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Rows of tables with a finished import pair, per schema."""
    return (import_pairs(durations, status).groupBy("schema_name")
            .agg(F.sum("rows").cast("long").alias("imported_rows")))


def _import_sums(durations: DataFrame, status: DataFrame) -> DataFrame:
    return (import_pairs(durations, status).groupBy("schema_name")
            .agg(F.sum("rows").cast("long").alias("rows_imported"),
                 F.sum("seconds_taken").cast("long").alias("imported_seconds"),
                 F.count(F.lit(1)).alias("imported_tables")))


def import_summary(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Rows, time, mean seconds per table and overall rate of finished imports."""
    return _import_sums(durations, status).select(
        "schema_name", "rows_imported", "imported_seconds",
        sec_to_time("imported_seconds").alias("imported_time"),
        safe_ratio("imported_seconds", "imported_tables", 4).alias("imported_avg_seconds"),
        safe_ratio("rows_imported", "imported_seconds", 4)
        .alias("imported_avg_rows_per_second"))


def _remaining(status: DataFrame) -> DataFrame:
    return (status.filter(F.col("imported") == "N").groupBy("schema_name")
            .agg(F.count(F.lit(1)).alias("remaining_tables"),
                 F.sum("rows").cast("long").alias("_remaining_rows")))


def _eta(durations: DataFrame, status: DataFrame, by_rows: bool) -> DataFrame:
    sums = _import_sums(durations, status)
    base = sums.join(_remaining(status), "schema_name", "inner")
    if by_rows:
        # remaining rows / (rows imported / seconds): null when the rate is undefined.
        num = F.col("_remaining_rows").cast("decimal(38,0)") * F.col("imported_seconds")
        den = F.when((F.col("imported_seconds") != 0) & (F.col("rows_imported") != 0),
                     F.col("rows_imported"))
    else:
        # remaining tables x mean seconds per imported table.
        num = F.col("remaining_tables").cast("decimal(38,0)") * F.col("imported_seconds")
        den = F.col("imported_tables")
    report = base.select(
        "schema_name", "remaining_tables",
        format_grouped("_remaining_rows").alias("remaining_rows"),
        format_grouped("rows_imported").alias("imported_rows"),
        format_scaled(ratio_scaled(num, den, 0), 0).alias("seconds_remaining"),
        scaled_to_time(ratio_scaled(num, den, 4), 4).alias("time_remaining"),
        sec_to_time("imported_seconds").alias("imported_time"),
        format_scaled(ratio_scaled("imported_seconds", "imported_tables", 2), 2)
        .alias("imported_avg_seconds_per_table"),
        format_scaled(ratio_scaled("rows_imported", "imported_seconds", 2), 2)
        .alias("imported_avg_rows_per_second"))
    return report.join(currently_importing(status), "schema_name", "left")


def eta_by_tables(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Remaining work per schema, estimated from mean import time per table."""
    return _eta(durations, status, by_rows=False)


def eta_by_rows(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Remaining work per schema, estimated from remaining rows / import rate."""
    return _eta(durations, status, by_rows=True)


def _top_imports(durations: DataFrame, status: DataFrame, order, k: int) -> DataFrame:
    # The global ordering runs as a per-partition top-k and a final merge of
    # k rows per partition; the position is numbered over those k rows only.
    top = import_pairs(durations, status).select(*KEY, "seconds_taken", "rows") \
        .orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias("position"),
                      *KEY, "seconds_taken", "rows")


def slowest_imports(durations: DataFrame, status: DataFrame, k: int = 10) -> DataFrame:
    """The k finished imports that took longest, with their rows."""
    order = [F.col("seconds_taken").desc(), F.col("schema_name").asc(),
             F.col("table_name").asc(), F.col("rows").desc()]
    return _top_imports(durations, status, order, k)


def largest_imports(durations: DataFrame, status: DataFrame, k: int = 10) -> DataFrame:
    """The k finished imports with the most rows, with their time taken."""
    order = [F.col("rows").desc(), F.col("schema_name").asc(),
             F.col("table_name").asc(), F.col("seconds_taken").desc()]
    return _top_imports(durations, status, order, k)


def hourly_import_throughput(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Imports finished, rows imported and seconds spent per clock hour of END."""
    return (import_pairs(durations, status)
            .groupBy(F.date_trunc("hour", "end_time").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("imports"),
                 F.sum("rows").cast("long").alias("rows_imported"),
                 F.sum("seconds_taken").cast("long").alias("seconds")))


def duration_percentiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of step seconds per stage (rank error <= n/accuracy)."""
    q = F.percentile_approx("seconds_taken", [0.5, 0.9, 0.99], accuracy)
    return (durations.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def table_lead_times(durations: DataFrame) -> DataFrame:
    """Per table: each stage's seconds, the waits between stages, and lead time."""
    def pick(cat, c):
        return F.max(F.when(F.col("category") == cat, F.col(c)))

    per_table = (durations.filter(F.col("category").isin("DUMP_DATA", "UPLOAD_DATA", "IMPORT_DATA"))
                 .groupBy(*KEY)
                 .agg(pick("DUMP_DATA", "seconds_taken").alias("dump_seconds"),
                      pick("UPLOAD_DATA", "seconds_taken").alias("upload_seconds"),
                      pick("IMPORT_DATA", "seconds_taken").alias("import_seconds"),
                      pick("DUMP_DATA", "start_time").alias("_ds"),
                      pick("DUMP_DATA", "end_time").alias("_de"),
                      pick("UPLOAD_DATA", "start_time").alias("_us"),
                      pick("UPLOAD_DATA", "end_time").alias("_ue"),
                      pick("IMPORT_DATA", "start_time").alias("_is"),
                      pick("IMPORT_DATA", "end_time").alias("_ie")))

    def secs(a, b):
        return (F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)) / F.lit(1_000_000)).cast("long")

    return per_table.select(
        *KEY, "dump_seconds", "upload_seconds", "import_seconds",
        secs("_de", "_us").alias("upload_wait_seconds"),
        secs("_ue", "_is").alias("import_wait_seconds"),
        secs("_ds", "_ie").alias("total_seconds"))


# DuckDB statements of the same reports over the event_log and table_status views.
IMPORT_PAIRS_SQL = f"""
SELECT d.schema_name, d.table_name, d.start_time, d.end_time, d.seconds_taken, s.rows
FROM ({TABLE_DURATIONS_SQL}) d
JOIN table_status s ON s.schema_name = d.schema_name AND s.table_name = d.table_name
WHERE d.category = 'IMPORT_DATA'
"""


def _round_sql(n: str, d: str, digits: int) -> str:
    """Exact half-up rounding of n/d at ``digits`` places, as an integer count."""
    scale = 10 ** digits
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"(CAST({n} AS HUGEINT) * {2 * scale} + CAST({d} AS HUGEINT)) // "
            f"(2 * CAST({d} AS HUGEINT)) END)")


IMPORT_THROUGHPUT_SQL = f"""
SELECT schema_name, table_name, seconds_taken, rows,
       CAST({_round_sql('rows', 'seconds_taken', 4)} AS DOUBLE) / 10000 AS rows_per_second
FROM ({IMPORT_PAIRS_SQL})
"""

IMPORTED_ROWS_SQL = f"""
SELECT schema_name, CAST(sum(rows) AS BIGINT) AS imported_rows
FROM ({IMPORT_PAIRS_SQL}) GROUP BY schema_name
"""

IMPORT_SUMMARY_SQL = f"""
WITH s AS (SELECT schema_name, sum(rows) AS r, sum(seconds_taken) AS secs, count(*) AS n
           FROM ({IMPORT_PAIRS_SQL}) GROUP BY schema_name)
SELECT schema_name, CAST(r AS BIGINT) AS rows_imported, CAST(secs AS BIGINT) AS imported_seconds,
       printf('%02d:%02d:%02d', secs // 3600, (secs // 60) % 60, secs % 60) AS imported_time,
       CAST({_round_sql('secs', 'n', 4)} AS DOUBLE) / 10000 AS imported_avg_seconds,
       CAST({_round_sql('r', 'secs', 4)} AS DOUBLE) / 10000 AS imported_avg_rows_per_second
FROM s
"""


def _fmt_sql(units: str, digits: int) -> str:
    """Thousands-grouped rendering of a 10^-digits count in DuckDB."""
    one = 10 ** digits
    whole = f"format('{{:,}}', CAST(({units}) // {one} AS BIGINT))"
    if digits == 0:
        return f"CASE WHEN ({units}) IS NULL THEN NULL ELSE {whole} END"
    return (f"CASE WHEN ({units}) IS NULL THEN NULL ELSE {whole} || '.' || "
            f"lpad(CAST(({units}) % {one} AS VARCHAR), {digits}, '0') END")


def _time_sql(units: str, digits: int) -> str:
    one = 10 ** digits
    base = (f"printf('%02d:%02d:%02d', ({units}) // {3600 * one}, "
            f"(({units}) // {60 * one}) % 60, (({units}) // {one}) % 60)")
    if digits:
        base = f"{base} || '.' || lpad(CAST(({units}) % {one} AS VARCHAR), {digits}, '0')"
    return f"CASE WHEN ({units}) IS NULL THEN NULL ELSE {base} END"


def _eta_sql(by_rows: bool) -> str:
    if by_rows:
        num, den = "rem_rows * secs", "CASE WHEN secs = 0 OR r = 0 THEN 0 ELSE r END"
    else:
        num, den = "rem_tables * secs", "n"
    return f"""
WITH s AS (SELECT schema_name, sum(rows) AS r, sum(seconds_taken) AS secs, count(*) AS n
           FROM ({IMPORT_PAIRS_SQL}) GROUP BY schema_name),
rem AS (SELECT schema_name, count(*) AS rem_tables, sum(rows) AS rem_rows
        FROM table_status WHERE imported = 'N' GROUP BY schema_name),
cur AS (SELECT schema_name, arg_min(table_name, id) FILTER (WHERE importing = 'Y') AS currently_importing
        FROM table_status GROUP BY schema_name),
b AS (SELECT s.*, rem.rem_tables, rem.rem_rows FROM s JOIN rem USING (schema_name))
SELECT b.schema_name, CAST(rem_tables AS BIGINT) AS remaining_tables,
       {_fmt_sql('rem_rows', 0)} AS remaining_rows,
       {_fmt_sql('r', 0)} AS imported_rows,
       {_fmt_sql(_round_sql(num, den, 0), 0)} AS seconds_remaining,
       {_time_sql(_round_sql(num, den, 4), 4)} AS time_remaining,
       {_time_sql('secs', 0)} AS imported_time,
       {_fmt_sql(_round_sql('secs', 'n', 2), 2)} AS imported_avg_seconds_per_table,
       {_fmt_sql(_round_sql('r', 'secs', 2), 2)} AS imported_avg_rows_per_second,
       cur.currently_importing
FROM b LEFT JOIN cur USING (schema_name)
"""


ETA_BY_TABLES_SQL = _eta_sql(False)
ETA_BY_ROWS_SQL = _eta_sql(True)


def _top_sql(order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position,
       schema_name, table_name, seconds_taken, rows
FROM ({IMPORT_PAIRS_SQL}) ORDER BY {order} LIMIT 10
"""


SLOWEST_IMPORTS_SQL = _top_sql("seconds_taken DESC, schema_name, table_name, rows DESC")
LARGEST_IMPORTS_SQL = _top_sql("rows DESC, schema_name, table_name, seconds_taken DESC")

HOURLY_IMPORT_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', end_time) AS hour_start, count(*) AS imports,
       CAST(sum(rows) AS BIGINT) AS rows_imported, CAST(sum(seconds_taken) AS BIGINT) AS seconds
FROM ({IMPORT_PAIRS_SQL}) GROUP BY 1
"""

TABLE_LEAD_TIMES_SQL = f"""
WITH d AS ({TABLE_DURATIONS_SQL}),
p AS (
  SELECT schema_name, table_name,
    max(seconds_taken) FILTER (WHERE category = 'DUMP_DATA') AS dump_seconds,
    max(seconds_taken) FILTER (WHERE category = 'UPLOAD_DATA') AS upload_seconds,
    max(seconds_taken) FILTER (WHERE category = 'IMPORT_DATA') AS import_seconds,
    max(start_time) FILTER (WHERE category = 'DUMP_DATA') AS ds,
    max(end_time) FILTER (WHERE category = 'DUMP_DATA') AS de,
    max(start_time) FILTER (WHERE category = 'UPLOAD_DATA') AS us,
    max(end_time) FILTER (WHERE category = 'UPLOAD_DATA') AS ue,
    max(start_time) FILTER (WHERE category = 'IMPORT_DATA') AS "is",
    max(end_time) FILTER (WHERE category = 'IMPORT_DATA') AS ie
  FROM d WHERE category IN ('DUMP_DATA', 'UPLOAD_DATA', 'IMPORT_DATA') GROUP BY ALL)
SELECT schema_name, table_name, dump_seconds, upload_seconds, import_seconds,
  CAST(trunc((epoch_us(us) - epoch_us(de)) / 1000000) AS BIGINT) AS upload_wait_seconds,
  CAST(trunc((epoch_us("is") - epoch_us(ue)) / 1000000) AS BIGINT) AS import_wait_seconds,
  CAST(trunc((epoch_us(ie) - epoch_us(ds)) / 1000000) AS BIGINT) AS total_seconds
FROM p
"""


def dump_throughput(durations: DataFrame, manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per dumped table: dump seconds, rows and bytes written, and their rates per second.

    Only manifests whose file exists count (a trial run's manifest without a
    file is left out). Rates are rounded half up to 4 places; null for 0 s.
    """
    present = lines.select("dump_path").distinct()
    written = (manifests.join(present, "dump_path", "left_semi").groupBy(*KEY)
               .agg(F.sum("row_count").cast("long").alias("rows_written"),
                    F.sum("byte_count").cast("long").alias("bytes_written")))
    dumps = durations.filter(F.col("category") == "DUMP_DATA").select(*KEY, "seconds_taken")
    return dumps.join(written, KEY, "inner").select(
        *KEY, "seconds_taken", "rows_written", "bytes_written",
        safe_ratio("rows_written", "seconds_taken", 4).alias("rows_per_second"),
        safe_ratio("bytes_written", "seconds_taken", 4).alias("bytes_per_second"))


DUMP_THROUGHPUT_SQL = f"""
WITH d AS ({TABLE_DURATIONS_SQL}),
w AS (SELECT schema_name, table_name, sum(row_count) AS r, sum(byte_count) AS b
      FROM dump_manifests WHERE dump_path IN (SELECT dump_path FROM dump_lines) GROUP BY ALL)
SELECT d.schema_name, d.table_name, d.seconds_taken, CAST(w.r AS BIGINT) AS rows_written,
       CAST(w.b AS BIGINT) AS bytes_written,
       CAST({_round_sql('w.r', 'd.seconds_taken', 4)} AS DOUBLE) / 10000 AS rows_per_second,
       CAST({_round_sql('w.b', 'd.seconds_taken', 4)} AS DOUBLE) / 10000 AS bytes_per_second
FROM d JOIN w USING (schema_name, table_name) WHERE d.category = 'DUMP_DATA'
"""
