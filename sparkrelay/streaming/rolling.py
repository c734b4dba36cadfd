"""Size-or-time rolling on a stream, with the open segment kept in state.

Per source partition the stream keeps the open segment's counters
(``SegmentState``) in Spark's state store, so a segment continues across
micro-batches and restarts.  Each micro-batch sorts a partition's new rows
(by the order columns) before advancing the rule; batches follow landing
order.  On a continuous trigger, a processing-time timeout of ``D`` closes a
quiet partition's open segment at ``t0 + D`` (reason ``time``), as the next
message would have.  Bounded runs (``availableNow``) use no timeout: a
pending timeout would make Spark schedule empty batches without end, and a
bounded run ends with the final flush instead.

Every batch writes the segments it closed and a snapshot of each touched
partition's open segment under ``batch=<id>`` folders, overwriting that
batch's folder, so a replayed batch after a failure writes the same files.
The manifest of a bounded run is the closed segments plus the last open
snapshot of each partition, closed at its last message (reason ``flush``).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ..operators.rolling import FLUSH, TIME, RollLimits, SegmentState

STATE_SCHEMA = StructType([
    StructField("seg", LongType()), StructField("n", LongType()), StructField("nbytes", LongType()),
    StructField("t0", LongType()), StructField("last_ts", LongType()),
    StructField("first", StringType()), StructField("last", StringType()), StructField("started", BooleanType()),
])


def _out_schema(key: str) -> StructType:
    return StructType([
        StructField(key, StringType()), StructField("kind", StringType()),
        StructField("segment_id", LongType()), StructField("n_messages", LongType()),
        StructField("n_bytes", LongType()), StructField("commit_us", LongType()),
        StructField("reason", StringType()), StructField("first_id", StringType()),
        StructField("last_id", StringType()), StructField("last_us", LongType()),
    ])


def _restore(st: SegmentState, saved) -> None:
    st.seg, st.n, st.nbytes, st.t0, st.last_ts, st.first, st.last, st.started = saved


def _saved(st: SegmentState) -> tuple:
    return (st.seg, st.n, st.nbytes, st.t0, st.last_ts, st.first, st.last, st.started)


def _state_fn(key: str, limits: RollLimits, order: list[str], timeouts: bool):
    S, D = limits.max_bytes, limits.max_age_us

    def fn(k, pdfs, state):
        st = SegmentState(S, D)
        if state.exists:
            _restore(st, state.get)
        rows = []
        if state.hasTimedOut:
            if st.n > 0 and D is not None:
                st._close(st.t0 + D, TIME)
                st.t0 = st.t0 + D
        else:
            pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable")
            ts = pdf["_ts_us"].to_numpy()
            nb = pdf["_bytes"].to_numpy()
            ids = pdf["_id"].astype(str).to_numpy()
            for i in range(len(pdf)):
                st.push(int(ts[i]), int(nb[i]), ids[i])
        for c in st.take_closed():
            seg, n, b, commit, reason, first, last = c[:7]
            rows.append((k[0], "closed", seg, n, b, commit, reason, first, last, None))
        rows.append((k[0], "open", st.seg, st.n, st.nbytes, None, None,
                     st.first if st.n else None, st.last if st.n else None, st.last_ts))
        state.update(_saved(st))
        if timeouts and D is not None and st.n > 0:
            state.setTimeoutDuration(max(1, D // 1000))
        yield pd.DataFrame(rows, columns=_out_schema(key).fieldNames())

    return fn


def roll_stream(messages: DataFrame, key: str, order_cols: Sequence[str], id_col: str, ts_col: str,
                bytes_col: str, limits: RollLimits, timeouts: bool = True) -> DataFrame:
    """Streaming segments: rows of kind ``closed`` and ``open`` (a snapshot per touched partition)."""
    order = [f"_o{i}" for i in range(len(order_cols))]
    prep = messages.select(F.col(key).cast("string").alias(key),
                           *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                           F.col(id_col).cast("string").alias("_id"),
                           F.unix_micros(F.col(ts_col)).alias("_ts_us"),
                           F.col(bytes_col).cast("long").alias("_bytes"))
    return prep.groupBy(key).applyInPandasWithState(
        _state_fn(key, limits, order, timeouts), _out_schema(key), STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout if timeouts else GroupStateTimeout.NoTimeout)


class SegmentTableWriter:
    """``foreachBatch`` sink: closed segments and open snapshots, one folder per batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for kind in ("closed", "open"):
            (batch.filter(F.col("kind") == kind).drop("kind")
             .write.mode("overwrite").parquet(f"{self.root}/{kind}/batch={batch_id}"))
        batch.unpersist()


def run_roll_stream(stream: DataFrame, root: str, checkpoint: str, key: str, order_cols: Sequence[str],
                    id_col: str, ts_col: str, bytes_col: str, limits: RollLimits,
                    available_now: bool = True, processing_time: str | None = None):
    """Start (and, with ``available_now``, finish) a rolling stream writing under ``root``."""
    rolled = roll_stream(stream, key, order_cols, id_col, ts_col, bytes_col, limits, timeouts=not available_now)
    w = rolled.writeStream.foreachBatch(SegmentTableWriter(root)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def manifest(spark: SparkSession, root: str, key: str, flush: bool = True) -> DataFrame:
    """Segments written so far; with ``flush`` the open segments count as closed at their last message."""
    cols = [key, "segment_id", "n_messages", "n_bytes", F.timestamp_micros("commit_us").alias("commit_ts"),
            "reason", "first_id", "last_id"]
    closed = spark.read.parquet(f"{root}/closed").select(*cols)
    if not flush:
        return closed
    snaps = spark.read.parquet(f"{root}/open")
    latest = snaps.groupBy(key).agg(F.max_by(F.struct(*[c for c in snaps.columns if c != "batch"]),
                                             F.col("batch")).alias("s")).select("s.*")
    opened = (latest.filter(F.col("n_messages") > 0)
              .select(key, "segment_id", "n_messages", "n_bytes", F.timestamp_micros("last_us").alias("commit_ts"),
                      F.lit(FLUSH).alias("reason"), "first_id", "last_id"))
    return closed.unionByName(opened)


def windows_stream(messages: DataFrame, key_cols: Sequence[str], ts_col: str, bytes_col: str,
                   minutes: int, delay: str = "10 minutes") -> DataFrame:
    """Clock-aligned windows on a stream; each window is emitted once the watermark passes its end.

    With append output a window is final when emitted; messages later than the
    watermark delay are dropped by Spark, so choose ``delay`` to cover the
    lateness of the source.
    """
    w = F.window(F.col(ts_col), f"{minutes} minutes")
    return (messages.withWatermark(ts_col, delay).groupBy(*key_cols, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum(F.col(bytes_col)).cast("long").alias("n_bytes"))
            .select(*key_cols, F.col("w.start").alias("window_start"), F.col("w.end").alias("commit_ts"),
                    "n_messages", "n_bytes"))
