"""Values in dump files that a target would refuse or change.

A ``utf8`` target stores no character above U+FFFF, strict date columns take only
days of the calendar, and text columns have a greatest length. Finding such
values before loading saves failed or silently changed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.sources.dump_text import SQL_DUMP_IMPORT_SQL, decode_tuples

DATE_TYPE = r"(?i)^(date|datetime|timestamp)\b"
TEXT_TYPE = r"(?i)^(?:var)?char\s*\((\d+)\)"


def dump_load_risks(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Columns with risky values: one row per dump file, column and problem that occurs.

    ``character``: the value holds a character above U+FFFF. ``date``: the column
    is a date, datetime or timestamp and the value names no calendar day.
    ``length``: the value has more characters than the column takes. ``affected``
    counts the values and ``first_ordinal`` is the first tuple with one. Columns
    come from each file's latest manifest; files without one are left out.
    """
    kind = lambda c: F.struct(
        c["name"].alias("name"), c["type"].rlike(DATE_TYPE).alias("is_date"),
        F.regexp_extract(c["type"], TEXT_TYPE, 1).try_cast("int").alias("longest"))
    listed = (manifests.groupBy("dump_path").agg(F.max_by("columns", "manifest_id").alias("columns"))
              .select("dump_path", F.transform("columns", kind).alias("columns")))

    def problems(value, column):
        day = F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}(\D|$)"), F.substring(value, 1, 10)).try_cast("date")
        found = F.array(F.when(value.rlike(r"[\x{10000}-\x{10FFFF}]"), "character"),
                        F.when(column["is_date"] & day.isNull(), "date"),
                        F.when(F.length(value) > column["longest"], "length"))
        return F.when(value.isNotNull(), F.transform(F.array_compact(found), lambda p: F.struct(
            column["name"].alias("column_name"), p.alias("problem")))).otherwise(F.array())

    # Only a tuple's risky values leave it, so clean data adds no rows to the aggregate.
    risky = decode_tuples(lines).join(listed, "dump_path").select(
        "dump_path", "ordinal", F.explode(F.flatten(F.zip_with("vals", "columns", problems))).alias("risk"))
    return risky.filter("risk.column_name is not null").groupBy("dump_path", "risk.column_name", "risk.problem").agg(
        F.count("*").alias("affected"), F.min("ordinal").alias("first_ordinal"))


DUMP_LOAD_RISKS_SQL = f"""
WITH t AS ({SQL_DUMP_IMPORT_SQL}),
m AS (SELECT dump_path, arg_max(columns, manifest_id) AS columns FROM dump_manifests GROUP BY dump_path),
c AS (SELECT dump_path, unnest(columns) AS col, generate_subscripts(columns, 1) AS n FROM m),
v AS (SELECT dump_path, ordinal, unnest(vals) AS v, generate_subscripts(vals, 1) AS n FROM t),
j AS (SELECT dump_path, ordinal, v, col.name AS column_name, lower(col.type) AS type
      FROM v JOIN c USING (dump_path, n) WHERE v IS NOT NULL),
p AS (
  SELECT *, 'character' AS problem FROM j WHERE regexp_matches(v, '[\\x{{10000}}-\\x{{10FFFF}}]')
  UNION ALL
  SELECT *, 'date' FROM j WHERE regexp_matches(type, '^(date|datetime|timestamp)\\b')
    AND (NOT regexp_matches(v, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([^0-9]|$)') OR try_cast(substr(v, 1, 10) AS DATE) IS NULL)
  UNION ALL
  SELECT *, 'length' FROM j
  WHERE length(v) > try_cast(regexp_extract(type, '^(?:var)?char\\s*\\(([0-9]+)\\)', 1) AS INTEGER))
SELECT dump_path, column_name, problem, count(*) AS affected, min(ordinal) AS first_ordinal
FROM p GROUP BY ALL
"""
