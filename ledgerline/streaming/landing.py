"""Tag landing lines as they arrive: accepted or rejected by the row rules and lookups.

Each micro-batch is joined with the current users and categories (read again
per batch, so new accounts are seen) and written to two sinks, accepted and
rejected, under a folder per batch id. A batch re-run after a restart rewrites
its own folders, so the output has exactly one tagged row per arriving row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.landing import tag_landing
from ledgerline.sources import schemas

OUTPUT_COLUMNS = ["line_id", "received_at", "status", "reasons"]


def write_tagged_batch(batch: DataFrame, batch_id: int, users: DataFrame, categories: DataFrame, sink: str) -> None:
    tagged = tag_landing(batch.select(*schemas.LANDING.fieldNames()), users, categories).persist()
    try:
        for status in ("accepted", "rejected"):
            tagged.where(F.col("status") == status).write.mode("overwrite").parquet(
                f"{sink}/{status}/batch_id={batch_id}")
    finally:
        tagged.unpersist()


def run_landing_stream(spark: SparkSession, landing_stream: DataFrame, users_loader, categories_loader, sink: str,
                       checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start the admission stream. The loaders return the current users and categories DataFrames."""

    def handle(df: DataFrame, batch_id: int) -> None:
        write_tagged_batch(df, batch_id, users_loader(), categories_loader(), sink)

    writer = landing_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_tagged(spark: SparkSession, sink: str) -> DataFrame:
    """Both sinks read back as one DataFrame of tagged lines."""
    parts = []
    for status in ("accepted", "rejected"):
        parts.append(spark.read.option("basePath", f"{sink}/{status}").parquet(f"{sink}/{status}/batch_id=*"))
    return parts[0].unionByName(parts[1])
