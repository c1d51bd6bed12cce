"""How import time depends on rows: a least-squares line per schema.

``seconds = overhead + seconds_per_row x rows`` is fitted over the joined
import pairs with Spark's regression aggregates, which merge partial results
map-side (numerically stable, one pass, no group collected in one task). The
fit feeds a model-based time-to-finish estimate and an outlier report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.operators.reports import IMPORT_PAIRS_SQL, import_pairs

MIN_POINTS = 3


def _fit(pairs: DataFrame) -> DataFrame:
    x = F.col("rows").cast("double")
    y = F.col("seconds_taken").cast("double")
    stats = pairs.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
        F.regr_r2(y, x).alias("_r2"), F.avg(y).alias("_ybar"),
        F.min("rows").alias("_xmin"), F.max("rows").alias("_xmax"),
        F.min("seconds_taken").alias("_ymin"), F.max("seconds_taken").alias("_ymax"))
    flat_x = F.col("_xmin") == F.col("_xmax")
    flat_y = F.col("_ymin") == F.col("_ymax")
    return stats.filter(F.col("n") >= MIN_POINTS).select(
        "schema_name", "n",
        F.when(flat_x, F.col("_ybar")).otherwise(F.col("_a")).alias("overhead_seconds"),
        F.when(flat_x, F.lit(None).cast("double")).otherwise(F.col("_b")).alias("seconds_per_row"),
        F.when(flat_x | flat_y, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"))


def import_time_model(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Per schema with >= 3 imports: n, fitted overhead, seconds per row and r2."""
    return _fit(import_pairs(durations, status))


def _line(fit: DataFrame) -> DataFrame:
    return fit.select("schema_name", F.col("overhead_seconds").alias("_a"),
                      F.coalesce(F.col("seconds_per_row"), F.lit(0.0)).alias("_b"))


def eta_by_model(durations: DataFrame, status: DataFrame) -> DataFrame:
    """Remaining import time per schema from the fitted line (each table >= 0 s)."""
    line = _line(_fit(import_pairs(durations, status)))
    remaining = status.filter(F.col("imported") == "N").select("schema_name", "rows")
    per_table = remaining.join(line, "schema_name", "inner").select(
        "schema_name", "rows",
        F.greatest(F.lit(0.0), F.col("_a") + F.col("_b") * F.col("rows")).alias("_s"))
    return per_table.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("remaining_tables"),
        F.sum("rows").cast("long").alias("remaining_rows"),
        F.sum("_s").alias("seconds_remaining"))


def import_outliers(durations: DataFrame, status: DataFrame, k: float = 3.0) -> DataFrame:
    """Imports slower than fitted by more than ``k`` population standard deviations."""
    pairs = import_pairs(durations, status)
    line = _line(_fit(pairs))
    scored = pairs.join(line, "schema_name", "inner").select(
        "schema_name", "table_name", "seconds_taken", "rows",
        (F.col("_a") + F.col("_b") * F.col("rows")).alias("expected_seconds"))
    scored = scored.withColumn("residual", F.col("seconds_taken") - F.col("expected_seconds"))
    spread = scored.groupBy("schema_name").agg(F.stddev_pop("residual").alias("_s"))
    return (scored.join(spread, "schema_name")
            .filter((F.col("_s") > 0) & (F.col("residual") > F.lit(k) * F.col("_s")))
            .select("schema_name", "table_name", "seconds_taken", "rows",
                    "expected_seconds", "residual"))


# DuckDB statements of the same fits.
_FIT_SQL = f"""
WITH p AS ({IMPORT_PAIRS_SQL}),
f AS (SELECT schema_name, count(*) AS n,
        min(rows) = max(rows) AS flat_x, min(seconds_taken) = max(seconds_taken) AS flat_y,
        regr_slope(seconds_taken, rows) AS b, regr_intercept(seconds_taken, rows) AS a,
        regr_r2(seconds_taken, rows) AS r2, avg(seconds_taken) AS ybar
      FROM p GROUP BY schema_name HAVING count(*) >= 3),
fit AS (SELECT schema_name, n, CASE WHEN flat_x THEN ybar ELSE a END AS overhead_seconds,
          CASE WHEN flat_x THEN NULL ELSE b END AS seconds_per_row,
          CASE WHEN flat_x OR flat_y THEN NULL ELSE r2 END AS r2 FROM f)
"""

IMPORT_TIME_MODEL_SQL = _FIT_SQL + "SELECT * FROM fit"

ETA_BY_MODEL_SQL = _FIT_SQL + """
SELECT s.schema_name, count(*) AS remaining_tables, CAST(sum(s.rows) AS BIGINT) AS remaining_rows,
       sum(greatest(0.0, overhead_seconds + coalesce(seconds_per_row, 0.0) * s.rows)) AS seconds_remaining
FROM table_status s JOIN fit USING (schema_name) WHERE s.imported = 'N' GROUP BY s.schema_name
"""

IMPORT_OUTLIERS_SQL = _FIT_SQL + """
, sc AS (SELECT p.schema_name, p.table_name, p.seconds_taken, p.rows,
           overhead_seconds + coalesce(seconds_per_row, 0.0) * p.rows AS expected_seconds
         FROM p JOIN fit USING (schema_name)),
r AS (SELECT *, seconds_taken - expected_seconds AS residual FROM sc),
sd AS (SELECT schema_name, stddev_pop(residual) AS s FROM r GROUP BY schema_name)
SELECT r.schema_name, table_name, seconds_taken, rows, expected_seconds, residual
FROM r JOIN sd USING (schema_name) WHERE s > 0 AND residual > 3 * s
"""
