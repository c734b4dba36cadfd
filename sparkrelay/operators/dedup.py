"""Repeats in landing tables: repeated landings, producer retries, redeliveries
and frames received again after a WebSocket renewal.

None of these collect a key's rows into one task: they use aggregates that
combine map-side, or joins whose hot keys AQE's skew handling can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import numeric_key
from ..sources.kinesis import RECORD_KEY
from .joins import broadcast_if_small

# Producer retries arrive within this many milliseconds of the original put.
RETRY_WINDOW_MS = 1000


def exactly_once(records: DataFrame) -> DataFrame:
    """One row per record with ``n_landings``; repeated landings are whole-row copies."""
    others = [c for c in records.columns if c not in RECORD_KEY]
    return (records.groupBy(*RECORD_KEY)
            .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("n_landings"))
            .select(*records.columns, "n_landings"))


def merge_landings(clean: DataFrame, new_landings: DataFrame) -> DataFrame:
    """Fold new landings into an exactly-once table without repeating records."""
    prior = clean.select(*clean.columns)
    fresh = new_landings.withColumn("n_landings", F.lit(1).cast("long"))
    return exactly_once_counts(prior.unionByName(fresh))


def exactly_once_counts(rows: DataFrame) -> DataFrame:
    others = [c for c in rows.columns if c not in (*RECORD_KEY, "n_landings")]
    return (rows.groupBy(*RECORD_KEY)
            .agg(*[F.any_value(c).alias(c) for c in others], F.sum("n_landings").cast("long").alias("n_landings"))
            .select(*rows.columns))


def retry_marks(records: DataFrame, window_ms: int = RETRY_WINDOW_MS) -> DataFrame:
    """Mark records that repeat an earlier put of the same key and bytes within ``window_ms``.

    Order per (stream, key) is arrival time, then numeric sequence number.  A
    record is a retry when an earlier record with identical data arrived at
    most ``window_ms`` before it.  Records are bucketed by ``window_ms`` of
    arrival: an earlier match is either in the same bucket (any earlier record
    there, since the bucket is shorter than the window) or is the latest
    record of the previous bucket.  Both facts are per-bucket aggregates.
    """
    grp = ["stream_name", "partition_key", "data"]
    r = (records.select(*RECORD_KEY, "partition_key", "data", "approximate_arrival_ts")
         .withColumn("_ms", F.unix_millis("approximate_arrival_ts"))
         .withColumn("_bucket", F.floor(F.col("_ms") / F.lit(window_ms)))
         .withColumn("_ord", F.struct(F.unix_micros("approximate_arrival_ts").alias("t"),
                                      numeric_key(F.col("sequence_number")).alias("s"))))
    per_bucket = r.groupBy(*grp, "_bucket").agg(F.min("_ord").alias("_first"), F.max("_ms").alias("_last_ms"))
    same = per_bucket.select(*grp, "_bucket", "_first")
    prev = per_bucket.select(*grp, (F.col("_bucket") + 1).alias("_bucket"), F.col("_last_ms").alias("_prev_ms"))
    marked = (r.join(same, [*grp, "_bucket"], "left").join(prev, [*grp, "_bucket"], "left")
              .withColumn("is_retry", (F.col("_first") < F.col("_ord"))
                          | F.coalesce(F.col("_prev_ms") >= F.col("_ms") - F.lit(window_ms), F.lit(False))))
    return marked.select(*RECORD_KEY, F.coalesce("is_retry", F.lit(False)).alias("is_retry"))


def redelivery_groups(deliveries: DataFrame) -> DataFrame:
    """Keep one delivery per (queue, message_id); null ids are their own groups."""
    with_id = deliveries.filter(F.col("message_id").isNotNull())
    groups = (with_id.groupBy("queue", "message_id")
              .agg(F.min(F.struct("landed_ts", "delivery_id")).alias("_kept"),
                   F.count(F.lit(1)).alias("n_deliveries"),
                   F.max(F.col("redelivered").cast("int")).alias("_any"))
              .select(F.col("_kept.delivery_id").alias("delivery_id"), "queue", "message_id",
                      "n_deliveries", (F.col("_any") == 1).alias("any_redelivered")))
    singles = (deliveries.filter(F.col("message_id").isNull())
               .select("delivery_id", "queue", "message_id", F.lit(1).cast("long").alias("n_deliveries"),
                       F.coalesce(F.col("redelivered"), F.lit(False)).alias("any_redelivered")))
    return groups.unionByName(singles)


def connection_order(frames: DataFrame) -> DataFrame:
    """Connections of each feed in order of first frame, with their predecessor.

    One row per connection (small next to the frames).  Columns: feed_id,
    connection_id, first_ts, last_ts, n_frames, max_frame_no,
    prev_connection_id, prev_last_ts, prev_max_frame_no.
    """
    conns = (frames.groupBy("feed_id", "connection_id")
             .agg(F.min("received_ts").alias("first_ts"), F.max("received_ts").alias("last_ts"),
                  F.count(F.lit(1)).alias("n_frames"), F.max("frame_no").alias("max_frame_no")))
    w = Window.partitionBy("feed_id").orderBy("first_ts", "connection_id")
    return (conns.withColumn("prev_connection_id", F.lag("connection_id").over(w))
            .withColumn("prev_last_ts", F.lag("last_ts").over(w))
            .withColumn("prev_max_frame_no", F.lag("max_frame_no").over(w)))


def renewal_repeats(frames: DataFrame, tail: int = 3) -> DataFrame:
    """Mark frames a renewed connection received again from the previous connection's end.

    A frame repeats when its ``frame_no`` is at most ``tail`` and its payload
    equals one of the last ``tail`` frames (by ``frame_no``) of the feed's
    previous connection.
    """
    conns = connection_order(frames)
    last_first = Window.partitionBy("feed_id", "connection_id").orderBy(F.col("frame_no").desc(),
                                                                       F.col("capture_id").desc())
    tails = (frames.withColumn("_from_end", F.row_number().over(last_first))
             .filter(F.col("_from_end") <= F.lit(tail))
             .select("feed_id", F.col("connection_id").alias("prev_connection_id"), "payload")
             .dropDuplicates())
    heads = (frames.filter(F.col("frame_no") <= F.lit(tail))
             .join(conns.select("feed_id", "connection_id", "prev_connection_id"), ["feed_id", "connection_id"])
             .filter(F.col("prev_connection_id").isNotNull()))
    repeats = (heads.join(tails, ["feed_id", "prev_connection_id", "payload"], "left_semi")
               .select("capture_id").withColumn("is_repeat", F.lit(True)))
    return (frames.select("capture_id", "feed_id")
            .join(broadcast_if_small(repeats), "capture_id", "left")
            .select("capture_id", "feed_id", F.coalesce("is_repeat", F.lit(False)).alias("is_repeat")))
