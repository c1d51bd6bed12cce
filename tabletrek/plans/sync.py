"""Bringing a target table up to date with a source that changed after it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``key``, ``change`` and the source's ``row``.

    ``change`` is ``insert`` if only the source has the row, ``delete`` if only the
    copy has it (``row`` is null then) and ``update`` if any other column differs.
    Null equals null. ``key`` identifies a row on both sides and isn't null.
    """
    whole = F.struct(*source.columns)
    new = source.select(F.col(key).alias("new_key"), whole.alias("row"))
    old = copy.select(F.col(key).alias("old_key"), whole.alias("old"))
    change = (F.when(F.col("old_key").isNull(), "insert").when(F.col("new_key").isNull(), "delete")
              .when(~F.col("row").eqNullSafe(F.col("old")), "update"))
    both = new.join(old, F.col("new_key") == F.col("old_key"), "full")
    return both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), "row").filter("change is not null")


def sync_table(source: DataFrame, target, schema: str, table: str, key: str, work_root: str) -> DataFrame:
    """Apply the source's inserts, updates and deletes to ``schema.table`` of ``target``; return ``key`` and ``change``.

    The source is read once: the changes are kept under ``work_root``, and so is
    the table with them applied, before it replaces the target's. If nothing
    changed, the target isn't written.
    """
    spark = source.sparkSession
    stored = target.read(schema, table)
    changed_rows(source, stored, key).write.parquet(f"{work_root}/changes")
    changes = spark.read.parquet(f"{work_root}/changes")
    if not changes.isEmpty():
        kept = stored.select(*source.columns).join(changes.select(key), key, "left_anti").select(*source.columns)
        kept.unionByName(changes.filter("change <> 'delete'").select("row.*")).write.parquet(f"{work_root}/merged")
        target.replace(spark.read.parquet(f"{work_root}/merged"), schema, table)
    return changes.select(key, "change")


CHANGED_ROWS_SQL = """
SELECT coalesce(s.o_orderkey, t.o_orderkey) AS o_orderkey,
       CASE WHEN t.o_orderkey IS NULL THEN 'insert' WHEN s.o_orderkey IS NULL THEN 'delete' ELSE 'update' END AS change
FROM source s FULL JOIN target t ON s.o_orderkey = t.o_orderkey
WHERE s IS DISTINCT FROM t
"""
