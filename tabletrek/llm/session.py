"""Where the operators keep intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabletrek.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executor that did it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
