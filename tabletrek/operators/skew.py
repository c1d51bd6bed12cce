"""Helpers that keep a hot key from landing in a single task.

The ledger's event log is skewed: one table re-transferred in chunks can own a
large share of all events. Aggregations are safe (Spark combines map-side), but
a join that has to ship every row of a key to one reducer is not. These helpers
spread the rows of every key over a fixed number of salts on the large side and
repeat the small side's rows once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt values every key is spread over.
SALT_BUCKETS = 16


def salt_large_side(rows: DataFrame, salt_source: Sequence[str],
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``_salt``, a hash of ``salt_source``: a task that is run again deals rows out alike."""
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(buckets)).cast("int"))


def salt_small_side(rows: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Repeat each row once per salt value."""
    return rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
