"""The source catalog: listing and selecting the tables to move.

A catalog is a DataFrame shaped like ``information_schema.TABLES`` (schema,
table, type, ...). For a live database it can be read over JDBC with
:func:`read_jdbc_catalog`; for Parquet sources :func:`catalog_of_folders`
lists tables from the folder names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrek.functions.names import name_like

KEY = ["schema_name", "table_name"]


def catalog_scan(catalog: DataFrame, schemas: Sequence[str] | None = None,
                 include_views: bool = False) -> DataFrame:
    """Base tables (and views on request) of the chosen schemas, names unchanged."""
    types = ["BASE TABLE", "VIEW"] if include_views else ["BASE TABLE"]
    rows = catalog.filter(F.col("table_type").isin(*types))
    if schemas is not None:
        rows = rows.filter(F.col("schema_name").isin(*schemas))
    return rows.select(*KEY)


def table_select(catalog: DataFrame, include: Iterable[str] = (),
                 exclude: Iterable[str] = ()) -> DataFrame:
    """Base tables whose name matches an include pattern (if any) and no exclude pattern.

    Patterns follow LIKE: ``_`` one character, ``%`` any run, case-sensitive.
    """
    include, exclude = list(include), list(exclude)
    rows = catalog.filter(F.col("table_type") == "BASE TABLE")
    if include:
        rows = rows.filter(name_like("table_name", include))
    if exclude:
        rows = rows.filter(~name_like("table_name", exclude))
    return rows.select(*KEY)


def read_jdbc_catalog(spark: SparkSession, url: str, database: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The tables of ``database`` from a server's information schema over JDBC.

    The filter runs in the server; only the listing crosses the wire.
    """
    query = ("SELECT table_schema AS schema_name, table_name, table_type, engine, "
             "table_rows, data_length, create_time, table_collation "
             "FROM information_schema.tables WHERE table_schema = '{}'"
             .format(database.replace("'", "''")))
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def catalog_of_tables(spark: SparkSession, schema_name: str, names: Sequence[str]) -> DataFrame:
    """A catalog of base tables for a source given as named DataFrames or paths."""
    rows = [(schema_name, n, "BASE TABLE") for n in names]
    return spark.createDataFrame(rows, "schema_name string, table_name string, table_type string")


# DuckDB statements of the default selections (all base tables).
CATALOG_SCAN_SQL = ("SELECT schema_name, table_name FROM source_catalog "
                    "WHERE table_type = 'BASE TABLE'")
TABLE_SELECT_SQL = CATALOG_SCAN_SQL
