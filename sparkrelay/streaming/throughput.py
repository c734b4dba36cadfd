"""Per-shard, per-minute message and byte counts from a stream of landed records.

Each micro-batch writes one short row for each record (its key, minute and
size) under its own ``batch=<id>`` folder, overwritten on replay.  The totals
count each key once.  So a record counts however late it lands, and a repeated
landing doesn't, in whichever batch it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.kinesis import RECORD_KEY

class RecordMinutes:
    """``foreachBatch`` sink writing key, minute and size of each batch's records."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        w = F.window("approximate_arrival_ts", "1 minute")
        (batch.select(*RECORD_KEY, w["start"].alias("window_start"), F.octet_length("data").alias("n_bytes"))
         .write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}"))


def run_minute_counts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    q = (stream.writeStream.foreachBatch(RecordMinutes(root))
         .option("checkpointLocation", checkpoint))
    q = (q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")).start()
    if available_now:
        q.awaitTermination()
    return q


def minute_totals(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(root).dropDuplicates(RECORD_KEY).groupBy("stream_name", "shard_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("n_bytes").cast("long").alias("n_bytes")))
