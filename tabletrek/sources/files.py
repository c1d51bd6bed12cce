"""Small files in the shared folders that a move works in, read and written by the session itself.

A Spark job for a file of one line takes far longer than the file. These use the
session's Hadoop file systems, so every path that Spark reads works here too.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(spark: SparkSession):
    """The class of paths and the session's settings, which take longer to look up than most files to find."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()


def _open(spark: SparkSession, path: str):
    kind, settings = _hadoop(spark)
    java = kind(path)
    return java.getFileSystem(settings), java


def exists(spark: SparkSession, path: str) -> bool:
    system, java = _open(spark, path)
    return system.exists(java)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what is in a folder; none if it isn't there."""
    system, java = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(java)) if system.exists(java) else []


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system's name, as listings have it."""
    system, java = _open(spark, path)
    return system.makeQualified(java).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    system, java = _open(spark, path)
    system.mkdirs(java)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name, which nothing has yet."""
    system, java = _open(spark, source)
    if not system.rename(java, _open(spark, target)[1]):
        raise FileExistsError(target)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a small folder to a path that nothing has yet."""
    system, java = _open(spark, source)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(system, java, *_open(spark, target), False, _hadoop(spark)[1])


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself."""
    system, java = _open(spark, folder)
    system.delete(java, True)


def write_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Write a new file that others see whole or not at all, or replace one."""
    folder, _, name = path.rpartition("/")
    system, target = _open(spark, path)
    written = target if replace else _open(spark, f"{folder}/.{name}.new")[1]
    stream = system.create(written, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not replace and not system.rename(written, target):
        raise FileExistsError(path)
