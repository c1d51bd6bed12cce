"""Keep the status table current from a stream of status patches.

Patches land exactly once in the ledger's patch set: repeated rows (same
``seq``, written again by a retrying writer) are dropped by streaming dedup,
and the file sink commits each micro-batch once, so a replay after a restart
applies nothing twice. The current status is the stored status rows with the
landed patches folded in (latest non-null value per key and column), which is
one aggregation combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrek import schemas
from tabletrek.operators.ledger import apply_patches


def read_patch_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.STATUS_PATCHES)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def stream_status_fold(patch_stream: DataFrame, patches_sink: str, checkpoint: str) -> None:
    """Land each distinct patch once in ``patches_sink``."""
    q = (patch_stream.dropDuplicates(["seq"]).writeStream.format("parquet")
         .option("path", patches_sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def current_status(spark: SparkSession, status: DataFrame, patches_sink: str) -> DataFrame:
    """Stored status with every landed patch applied."""
    patches = spark.read.schema(schemas.STATUS_PATCHES).parquet(patches_sink)
    return apply_patches(status, patches)
