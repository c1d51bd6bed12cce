"""CSV dumps that keep nulls, empty strings, quotes and line breaks apart.

Format: UTF-8, comma separated, fields optionally enclosed in double quotes
with a doubled quote as the escape, records ended by LF, null written as
``\\N``. A literal backslash in text is doubled on write and undone on read,
so a string ``\\N`` never reads back as null. Binary columns travel as hex.
Timestamps keep microseconds. The schema is written beside the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrek.sources.sqldump import check_encodable

NULL_TOKEN = "\\N"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN, "lineSep": "\n",
    "encoding": "UTF-8", "timestampFormat": TS_FORMAT, "timestampNTZFormat": TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _to_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(
        f.dataType, T.BinaryType) else f.dataType) for f in schema.fields])


def export_csv(df: DataFrame, path: str, codec: str = "gzip", partitions: int | None = None) -> int:
    """Write ``df`` as CSV under ``path/data`` and its schema under ``path/_schema``.

    Returns the number of rows written, observed during the write. ``partitions``
    spreads the rows over so many tasks and part files first.
    """
    check_encodable(df.schema)
    if partitions:
        df = df.repartition(partitions)
    obs = Observation("csv_rows")
    out = _to_text(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**WRITE_OPTIONS).option("compression", codec) \
        .csv(f"{path}/data")
    rows = int(obs.get["rows"])
    df.sparkSession.createDataFrame([(df.schema.json(),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/_schema")
    return rows


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema").first()[0]))


def import_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by :func:`export_csv` back with its schema."""
    schema = schema or read_schema(spark, path)
    raw = spark.read.schema(_text_schema(schema)).options(**READ_OPTIONS).csv(f"{path}/data")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.replace(c, F.lit("\\\\"), F.lit("\\"))
        elif isinstance(f.dataType, T.BinaryType):
            c = F.unhex(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def differing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows that one side has more often than the other: the columns, ``missing`` and ``extra`` copies.

    Rows are equal if all their columns are (null equals null, NaN equals NaN).
    """
    return _counted(source, copy).filter("_s <> _c").select(
        *source.columns, F.greatest(F.col("_s") - F.col("_c"), F.lit(0)).alias("missing"), F.greatest(F.col("_c") - F.col("_s"), F.lit(0)).alias("extra"))


def _counted(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Each distinct row with its number in the source (``_s``) and in the copy (``_c``)."""
    cols = source.columns
    tagged = (source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_cpy"))
              .unionByName(copy.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_cpy"))))
    return tagged.groupBy(*cols).agg(F.sum("_src").alias("_s"), F.sum("_cpy").alias("_c"))


def compare_multisets(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows in the copy, source rows missing from it, extra copy rows.

    Rows are grouped by all their columns (null equals null) with a count from
    each side, so the differences count multiplicity in one shuffle.
    """
    per_row = _counted(source, copy)
    return per_row.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_c"), F.lit(0))), F.lit(0))
        .cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_c") - F.col("_s"), F.lit(0))), F.lit(0))
        .cast("long").alias("extra"))
