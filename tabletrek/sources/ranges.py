"""Reading a large table in separate ranges of one column, whatever can be ordered: numbers, dates or text."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrek.session import ensure_checkpoint_dir

#: Ranges that are read at once.
READERS = 4


def value_ranges(source: DataFrame, column: str, ranges: int = 8) -> list[tuple]:
    """Lowest and highest value of at most ``ranges`` ranges with about as many rows each.

    Equal values share a range. Beside its last value's rows, a range holds at most
    its share of the table. Only counts of different values are sorted, over all tasks.
    """
    ensure_checkpoint_dir(source.sparkSession)
    counts = source.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    counts = counts.orderBy("value").checkpoint().withColumn("task", F.spark_partition_id())
    tasks = counts.groupBy("task").agg(F.sum("n").alias("n")).orderBy("task").collect()
    if not tasks:
        return []
    *starts, total = accumulate((r["n"] for r in tasks), initial=0)
    offsets = source.sparkSession.createDataFrame([(r["task"], start) for r, start in zip(tasks, starts)], "task int, start long")
    before = F.col("start") + F.sum("n").over(Window.partitionBy("task").orderBy("value")) - F.col("n")
    placed = counts.join(offsets, "task").withColumn("part", F.floor(before * ranges / total))
    return [(r["low"], r["high"]) for r in placed.groupBy("part").agg(F.min("value").alias("low"), F.max("value").alias("high")).orderBy("part").collect()]


def copy_in_ranges(source: DataFrame, column: str, path: str, ranges: int = 8) -> DataFrame:
    """Read each range of ``source``, and its nulls, by itself into a folder under ``path``.

    Returns a row per range that holds rows: ``low`` and ``high``, its smallest and
    largest value as text (null for the nulls), and ``rows``. Text is ordered by
    code point. All other columns are written unchanged.
    """
    parts = [F.col(column).between(F.lit(low), F.lit(high)) for low, high in value_ranges(source, column, ranges)]
    parts.append(F.col(column).isNull())
    with ThreadPoolExecutor(READERS) as pool:
        list(pool.map(lambda part: source.filter(part[1]).write.parquet(f"{path}/{part[0]}"), enumerate(parts)))
    found = None
    for i in range(len(parts)):
        one = source.sparkSession.read.schema(source.schema).parquet(f"{path}/{i}").agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("rows"))
        found = one if found is None else found.union(one)
    kind = source.schema[column].dataType
    return found.filter("rows > 0").select(as_text("low", kind), as_text("high", kind), "rows")


def as_text(name: str, kind: T.DataType) -> Column:
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(name)
    return F.col(name).cast("string").alias(name)
