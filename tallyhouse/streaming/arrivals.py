"""Audit file arrivals as delivered lines stream in.

Counts per file and arrival hour are a streaming aggregation with no
watermark, so a late line still counts in its own hour and no hour is
closed early.  Updated counts of each micro-batch are appended under the
batch id (a replayed batch overwrites its own partition); the current count
of a group is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.timeline import hour_start
from tallyhouse.sources.warehouse import Warehouse

AUDIT_TABLE = "file_arrival_hours"


def hourly_counts(stream: DataFrame, source: str) -> DataFrame:
    return (stream.select(F.lit(source).alias("source"), "file_name",
                          hour_start("received_at").alias("hour"))
            .groupBy("source", "file_name", "hour").agg(F.count(F.lit(1)).alias("rows")))


def run_arrival_audit(wh: Warehouse, stream: DataFrame, source: str, checkpoint_location: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite_partitions(AUDIT_TABLE, batch.select("*", F.lit(batch_id).alias("batch_id"),
                                                          F.lit(source).alias("stream")), ["stream", "batch_id"])

    query = (hourly_counts(stream, source).writeStream.queryName(f"arrivals_{source}")
             .outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    query.awaitTermination()


def current_arrivals(wh: Warehouse) -> DataFrame:
    """Rows per source, file and hour as of the latest batch that updated each group."""
    table = wh.read(AUDIT_TABLE)
    latest = Window.partitionBy("source", "file_name", "hour").orderBy(F.col("batch_id").desc())
    return (table.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("source", "file_name", "hour", "rows"))

