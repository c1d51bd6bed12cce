"""Reading a source database over JDBC: table scans in ranges and pushed-down counts.

A table is read in parallel range queries on a split column of any type that the
source can order. The source itself finds the ranges, with one query. Counts are
also pushed to the server as queries, so only one number per table crosses the wire.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def quote(name: str, q: str = "`") -> str:
    return q + name.replace(q, q + q) + q


def ranges_query(table: str, column: str, ranges: int) -> str:
    """Query for the lowest and highest value of ranges with about as many rows each; equal values share one."""
    part = f"FLOOR((RANK() OVER (ORDER BY {column}) - 1) * {ranges} / COUNT(*) OVER ())"
    return (f"SELECT MIN(v) AS low, MAX(v) AS high FROM (SELECT {column} AS v, {part} AS part FROM {table} "
            f"WHERE {column} IS NOT NULL) AS parts GROUP BY part")


def literal(value) -> str:
    """A number, date or text as the source's SQL has it."""
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "''") + "'"


def range_conditions(column: str, ranges: Iterable[tuple]) -> list[str]:
    """A condition for each range and one for nulls; every row meets exactly one."""
    return [f"{column} BETWEEN {literal(low)} AND {literal(high)}" for low, high in ranges] + [f"{column} IS NULL"]


def table_scan(spark: SparkSession, url: str, table: str, split_column: str | None = None,
               ranges: int = 8, properties: dict[str, str] | None = None,
               quote_char: str = "`", fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of ``table``; in parallel ranges of ``split_column`` if given.

    The column may hold numbers, dates or text, which the source compares in its own
    order. ``ranges`` and one more for nulls are the concurrent connections to it.
    """
    name, options = quote(table, quote_char), {**(properties or {}), "fetchsize": str(fetch_size)}
    if not split_column:
        return spark.read.jdbc(url, name, properties=options)
    column = quote(split_column, quote_char)
    found = _reader(spark, url, properties).option("query", ranges_query(name, column, ranges)).load().collect()
    return spark.read.jdbc(url, name, predicates=range_conditions(column, found), properties=options)


def row_counts(spark: SparkSession, url: str, tables: Iterable[str],
               properties: dict[str, str] | None = None, quote_char: str = "`") -> DataFrame:
    """Exact row count of each table, each counted in the server by one query."""
    parts = [(_reader(spark, url, properties)
              .option("query", f"SELECT COUNT(*) AS n FROM {quote(t, quote_char)}").load()
              .select(F.lit(t).alias("table_name"), F.col("n").cast("long").alias("rows")))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
