"""Readers for ledger exports and payload tables stored as Parquet.

A *ledger folder* holds one Parquet dataset per table (``event_log.parquet``,
``table_status.parquet``, ...). Ledger tables are read with their declared
schemas so nothing is inferred; payload tables keep the schema they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrek import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    schema = schemas.LEDGER_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_payload(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a payload (source) table as stored."""
    return spark.read.parquet(table_path(folder, name))


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "event_log")


def table_status(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "table_status")


def status_patches(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "status_patches")


def dump_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "dump_manifests")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "dump_lines")


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "staged_files")


def target_tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "target_tables")


def source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, folder, "source_catalog")
