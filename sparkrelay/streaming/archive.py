"""Size-or-time segments and archive objects written while a stream runs.

The clock is the landing time.  Messages are taken per source partition by
landing time, then sequence number, whatever micro-batch carried them: those
that landed at the newest time seen wait for the next batch, as more of that
time may follow.  Each batch cuts what it can, writes the segments that closed
and hands the messages of open segments, with each partition's segment number
and last commit time, to the next batch.  An open segment closes once the
clock reaches its age limit, as its next message would close it.  Messages
that land out of order are never dropped: they join the open segment.

Everything a batch writes stands in folders named by its id, so a batch
repeated after a failure or restart replaces its own output.  A segment is
published by its row in ``manifest``, written after its object is complete.
The checkpoint keeps the key of every record seen, so that a repeated landing
counts once however late it comes; use the RocksDB state store for long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import numeric_key
from ..operators.archive import object_file, with_object_keys, write_objects
from ..operators.rolling import RollLimits, SegmentState
from ..sources.kinesis import RECORD_KEY

MESSAGE, SEGMENT, OPEN = "message", "segment", "open"
# Segment number of messages that wait for the next batch.
WAITING = -1

MESSAGE_COLS = ["shard_id", "kind", "segment_id", "ts_us", "sequence_number", "n_bytes", "line"]
CUT_SCHEMA = ("shard_id string, kind string, segment_id long, ts_us long, sequence_number string, n_bytes long, "
              "line binary, n_messages long, reason string")


class _Cutter:
    """Cuts the sorted messages of one task, each partition's ``open`` row first."""

    def __init__(self, limits: RollLimits, clock_us: int, last: bool):
        self.limits, self.clock_us, self.last = limits, clock_us, last

    def _closed(self, shard, st):
        return [(shard, SEGMENT, seg, commit, None, n_bytes, None, n, reason)
                for seg, n, n_bytes, commit, reason, *_ in st.take_closed()]

    def _end(self, shard, st):
        st.expire(self.clock_us)
        if self.last:
            st.flush()
        rows = self._closed(shard, st)
        if st.started:
            rows.append((shard, OPEN, st.seg, st.t0, None, None, None, None, None))
        return rows

    def __call__(self, batches):
        columns = [field.split()[0] for field in CUT_SCHEMA.split(", ")]
        shard, st = None, None
        for pdf in batches:
            rows, segments = [], np.full(len(pdf), WAITING, dtype=np.int64)
            for i, (key, kind, seg, t, ident, n_bytes) in enumerate(
                    pdf[MESSAGE_COLS[:-1]].itertuples(index=False, name=None)):
                if key != shard:
                    if st is not None:
                        rows += self._end(shard, st)
                    shard, st = key, SegmentState(self.limits.max_bytes, self.limits.max_age_us)
                if kind == OPEN:
                    st.seg, st.t0, st.started = int(seg), int(t), True
                elif self.last or t < self.clock_us:
                    segments[i] = st.push(int(t), int(n_bytes), ident)
                    if st.closed:
                        rows += self._closed(shard, st)
            messages = pdf.assign(segment_id=segments, n_messages=None, reason=None)
            yield messages.loc[messages["kind"] == MESSAGE, columns]
            if rows:
                yield pd.DataFrame(rows, columns=columns)
        if st is not None:
            yield pd.DataFrame(self._end(shard, st), columns=columns)


@dataclass
class SegmentArchive:
    """``foreachBatch`` sink that cuts landed records into segments under ``root``.

    ``transform`` turns a batch into ``(delivered, quarantined)``, where
    ``delivered`` has a ``line``.  With a ``folder``, every segment becomes an
    object in that folder's day folders; without one, only segments are kept.
    """
    root: str
    limits: RollLimits
    transform: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    folder: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        earlier = f"batch={batch_id - 1}" if batch_id else None
        clock = batch.agg(F.max(F.unix_micros("landed_ts")).alias("clock_us"))
        if earlier:
            clock = clock.unionByName(spark.read.parquet(f"{self.root}/clock/{earlier}")).agg(
                F.max("clock_us").alias("clock_us"))
        clock.write.mode("overwrite").parquet(f"{self.root}/clock/batch={batch_id}")
        delivered, quarantined = self.transform(batch)
        if quarantined is not None:
            quarantined.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        fresh = delivered.select(
            "shard_id", F.lit(MESSAGE).alias("kind"), F.lit(WAITING).cast("long").alias("segment_id"),
            F.unix_micros("landed_ts").alias("ts_us"), "sequence_number",
            (F.octet_length("line") + 1).cast("long").alias("n_bytes"),
            (F.col("line") if self.folder else F.lit(None)).cast("binary").alias("line"))
        if earlier:
            fresh = fresh.unionByName(self._left_open(spark, earlier))
        self._cut(fresh, self._clock(spark, f"batch={batch_id}"), f"batch={batch_id}", self.root, last=False)
        batch.unpersist()

    def close(self, spark: SparkSession) -> DataFrame:
        """Every segment of a stream that has ended, those still open closed at their end.

        They go to ``root/rest`` and leave the stream's own tables alone, so it can still be resumed.
        """
        newest = spark.read.parquet(f"{self.root}/clock").agg(F.max("batch")).first()[0]
        at = f"batch={newest}"
        self._cut(self._left_open(spark, at), self._clock(spark, at), at, f"{self.root}/rest", last=True)
        return (spark.read.parquet(f"{self.root}/manifest").drop("batch")
                .unionByName(spark.read.parquet(f"{self.root}/rest/manifest/{at}")))

    def _clock(self, spark: SparkSession, at: str) -> int:
        newest = spark.read.parquet(f"{self.root}/clock/{at}").first()[0]
        return 0 if newest is None else newest

    def _left_open(self, spark: SparkSession, at: str) -> DataFrame:
        """What a batch hands on: open rows, and messages whose segment it didn't close."""
        cut = spark.read.parquet(f"{self.root}/cut/{at}")
        closed = cut.filter(F.col("kind") == SEGMENT).select("shard_id", "segment_id")
        return (cut.filter(F.col("kind") != SEGMENT).select(*MESSAGE_COLS)
                .join(closed, ["shard_id", "segment_id"], "left_anti").select(*MESSAGE_COLS))

    def _cut(self, messages: DataFrame, clock_us: int, at: str, root: str, last: bool) -> None:
        spark = messages.sparkSession
        order = ["shard_id", F.col("kind") != OPEN, "ts_us", numeric_key(F.col("sequence_number"))]
        (messages.repartition("shard_id").sortWithinPartitions(*order)
         .mapInPandas(_Cutter(self.limits, clock_us, last), CUT_SCHEMA)
         .write.mode("overwrite").parquet(f"{root}/cut/{at}"))
        cut = spark.read.parquet(f"{root}/cut/{at}")
        manifest = cut.filter(F.col("kind") == SEGMENT).select(
            "shard_id", "segment_id", "n_messages", "n_bytes", F.timestamp_micros("ts_us").alias("commit_ts"), "reason")
        if self.folder:
            manifest = with_object_keys(manifest, self.folder)
            manifest = manifest.withColumn("object", object_file("object_key", ["shard_id"], "segment_id"))
            lines = cut.filter(F.col("kind") == MESSAGE).join(
                manifest.select("shard_id", "segment_id", "object"), ["shard_id", "segment_id"])
            (write_objects(lines, f"{self.root}/objects", ["ts_us", numeric_key(F.col("sequence_number"))])
             .write.mode("overwrite").parquet(f"{root}/written/{at}"))
        manifest.write.mode("overwrite").parquet(f"{root}/manifest/{at}")


def run_archive(landed: DataFrame, archive: SegmentArchive, checkpoint: str, processing_time: str | None = None):
    """Archive a stream of landed records: all there is now, or without end every ``processing_time``."""
    writer = (landed.dropDuplicates(RECORD_KEY).writeStream.foreachBatch(archive)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
