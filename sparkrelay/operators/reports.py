"""Operational reports over landing tables.

All are aggregations that combine map-side.  Top-k per stream is done in two
stages (top-k per hash bucket of keys, then per stream over the survivors),
so no stream's keys meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import invalid_reason
from ..functions.text import newline_count
from ..sources.kinesis import RECORD_KEY
from .dedup import connection_order
from .joins import broadcast_if_small

LATE_AFTER_US = 3_600_000_000
# Relative accuracy of percentile_approx: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
CARDINALITY_RSD = 0.01
TOP_K_BUCKETS = 64


def first_landings(records: DataFrame) -> DataFrame:
    """Per distinct record: arrival, earliest landing and delay in microseconds."""
    return (records.groupBy(*RECORD_KEY)
            .agg(F.min("approximate_arrival_ts").alias("approximate_arrival_ts"),
                 F.min("landed_ts").alias("landed_ts"))
            .withColumn("delay_us", F.unix_micros("landed_ts") - F.unix_micros("approximate_arrival_ts"))
            .withColumn("day", F.to_date("approximate_arrival_ts")))


def latency_quantiles(records: DataFrame) -> DataFrame:
    d = first_landings(records).withColumn("delay_ms", F.col("delay_us") / F.lit(1000.0))
    q = F.percentile_approx("delay_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("stream_name", "day")
            .agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
            .select("stream_name", "day", "n_records", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms")))


def late_landings(records: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    d = first_landings(records)
    return (d.groupBy("stream_name", "day")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("delay_us") > F.lit(late_after_us), 1)).alias("n_late"),
                 F.max("delay_us").alias("_max"))
            .select("stream_name", "day", "n_records", "n_late",
                    F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_s")))


def key_cardinality(records: DataFrame) -> DataFrame:
    # Repeated landings go first: an exact and an approximate count in one
    # aggregation would carry a sketch for every record.
    d = records.groupBy(*RECORD_KEY).agg(F.min("partition_key").alias("partition_key"),
                                         F.to_date(F.min("approximate_arrival_ts")).alias("day"))
    return (d.groupBy("stream_name", "day")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.approx_count_distinct("partition_key", CARDINALITY_RSD).cast("double").alias("approx_keys")))


def hot_keys(distinct: DataFrame, k: int = 5) -> DataFrame:
    """Per stream the ``k`` keys with most records (ties: key ascending) and their share."""
    counts = distinct.groupBy("stream_name", "partition_key").agg(F.count(F.lit(1)).alias("n_records"))
    order = [F.col("n_records").desc(), F.col("partition_key").asc()]
    bucket = F.pmod(F.xxhash64("partition_key"), F.lit(TOP_K_BUCKETS))
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("stream_name", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    top = (local.withColumn("rank", F.row_number().over(Window.partitionBy("stream_name").orderBy(*order)))
           .filter(F.col("rank") <= k))
    totals = distinct.groupBy("stream_name").agg(F.count(F.lit(1)).alias("_total"))
    return (top.join(broadcast_if_small(totals), "stream_name")
            .select("stream_name", F.col("rank").cast("int"), "partition_key", "n_records",
                    (F.col("n_records") / F.col("_total")).alias("share")))


def line_split_report(distinct: DataFrame, key: str = "shard_id") -> DataFrame:
    nl = newline_count(F.col("data"))
    return (distinct.withColumn("_nl", nl).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("_nl") > 0, 1)).alias("n_multiline"),
                 F.sum(F.col("_nl") + 1).cast("long").alias("n_lines_read_back")))


def quarantine_counts(messages: DataFrame, source: str = "source", payload: str = "payload") -> DataFrame:
    """Per source and reason, the messages a JSON flow would quarantine."""
    return (messages.select(source, invalid_reason(F.col(payload)).alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy(source, "reason").agg(F.count(F.lit(1)).alias("n_messages")))


def renewal_gaps(frames: DataFrame) -> DataFrame:
    c = connection_order(frames).filter(F.col("prev_connection_id").isNotNull())
    return c.select("feed_id", "connection_id", "prev_connection_id",
                    (F.unix_micros("first_ts") - F.unix_micros("prev_last_ts")).alias("gap_us"), "n_frames")


def feed_connections(frames: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and UTC day: connections (by day of first frame), frames and binary frames."""
    conns = (frames.groupBy("feed_id", "connection_id").agg(F.min("received_ts").alias("_first"))
             .groupBy("feed_id", F.to_date("_first").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_connections")))
    per_day = (frames.groupBy("feed_id", F.to_date("received_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_frames"),
                    F.count(F.when(F.col("frame_type") == "binary", 1)).alias("n_binary")))
    j = conns.join(per_day, ["feed_id", "day"], "full")
    urls = broadcast_if_small(feeds.select("feed_id", "url"))
    return (j.join(urls, "feed_id", "left")
            .select("feed_id", "url", "day", F.coalesce("n_connections", F.lit(0)).alias("n_connections"),
                    F.coalesce("n_frames", F.lit(0)).alias("n_frames"),
                    F.coalesce("n_binary", F.lit(0)).alias("n_binary")))
