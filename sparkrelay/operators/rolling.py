"""Cutting each source partition's message sequence into archive segments.

Size-or-time rule, with size limit ``S`` bytes and duration ``D``.  ``t0`` is
the last commit time and starts at the partition's first message.  For each
message in order:

1. if the open segment is non-empty and ``ts >= t0 + D``: close it at
   ``t0 + D`` (reason ``time``) and set ``t0`` to that instant;
2. add the message;
3. if the segment holds ``>= S`` bytes: close it at ``ts`` (``size``); else if
   ``ts >= t0 + D``: close it at ``ts`` (``idle``); either sets ``t0 = ts``.

At the end of a bounded input the rest closes at its last ``ts`` (``flush``).
``S`` is a floor, not a cap: the crossing message stays in its segment.  A
limit of 0 means "commit every message"; ``None`` switches a limit off.

Each cut depends on the previous one, so no window function expresses the
rule.  Rows are hash-partitioned by the source partition and sorted inside
each task; ``mapInPandas`` then streams through the sorted rows in Arrow
batches, keeping only the open segment's counters.  Memory stays bounded
however large a partition is; only ``(key, order, ts, bytes)`` cross into
Python.

Clock-aligned windows (:func:`roll_by_window`) need no order and are a plain
``groupBy(window(...))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

TIME, SIZE, IDLE, FLUSH = "time", "size", "idle", "flush"


@dataclass(frozen=True)
class RollLimits:
    """Size limit in bytes and duration; ``None`` switches a limit off."""
    max_bytes: int | None = None
    max_age: timedelta | None = None

    @property
    def max_age_us(self) -> int | None:
        if self.max_age is None:
            return None
        return int(self.max_age / timedelta(microseconds=1))


class SegmentState:
    """The open segment of one source partition, advanced one message at a time.

    ``closed`` collects ``(segment_id, n_messages, n_bytes, commit_us, reason,
    first_id, last_id, *flag_counts)`` for each segment the rule closes.  The
    fields are plain values so the state can be saved between micro-batches.
    """

    __slots__ = ("S", "D", "seg", "n", "nbytes", "t0", "last_ts", "first", "last", "flags", "closed", "started")

    def __init__(self, S, D, n_flags=0):
        self.S, self.D = S, D
        self.seg = self.n = self.nbytes = 0
        self.t0 = self.last_ts = 0
        self.first = self.last = None
        self.flags = [0] * n_flags
        self.closed = []
        self.started = False

    def _close(self, commit, reason):
        self.closed.append((self.seg, self.n, self.nbytes, commit, reason, self.first, self.last, *self.flags))
        self.seg += 1
        self.n = self.nbytes = 0
        self.flags = [0] * len(self.flags)

    def push(self, t: int, b: int, ident, flags=()) -> int:
        """Add one message (time in microseconds, size in bytes); returns its segment id."""
        S, D = self.S, self.D
        if not self.started:
            self.started, self.t0 = True, t
        if self.n > 0 and D is not None and t >= self.t0 + D:
            self._close(self.t0 + D, TIME)
            self.t0 = self.t0 + D
        if self.n == 0:
            self.first = ident
        self.n += 1
        self.nbytes += b
        self.last = ident
        self.last_ts = t
        for j, f in enumerate(flags):
            self.flags[j] += f
        seg = self.seg
        if S is not None and self.nbytes >= S:
            self._close(t, SIZE)
            self.t0 = t
        elif D is not None and t >= self.t0 + D:
            self._close(t, IDLE)
            self.t0 = t
        return seg

    def expire(self, now: int) -> None:
        """Close the open segment once the clock has reached its age limit, as the next message would."""
        if self.n > 0 and self.D is not None and now >= self.t0 + self.D:
            self._close(self.t0 + self.D, TIME)
            self.t0 = self.t0 + self.D

    def flush(self) -> None:
        """End of a bounded input: close what is left at its last time."""
        if self.n > 0:
            self._close(self.last_ts, FLUSH)

    def take_closed(self) -> list:
        out, self.closed = self.closed, []
        return out


class _Roller:
    """Streams sorted rows of one task and applies the size-or-time rule per key."""

    def __init__(self, key_cols, id_col, flag_cols, limits: RollLimits, emit_messages: bool):
        self.key_cols = list(key_cols)
        self.id_col = id_col
        self.flag_cols = list(flag_cols)
        self.S = limits.max_bytes
        self.D = limits.max_age_us
        self.emit_messages = emit_messages

    def __call__(self, batches):
        key, st = None, None
        closed: list[tuple] = []
        nf = len(self.flag_cols)
        for pdf in batches:
            m = len(pdf)
            keys = [pdf[c].to_numpy() for c in self.key_cols]
            ids = pdf[self.id_col].to_numpy()
            ts = pdf["_ts_us"].to_numpy(dtype=np.int64)
            nb = pdf["_bytes"].to_numpy(dtype=np.int64)
            fl = [pdf[c].to_numpy(dtype=np.int64) for c in self.flag_cols]
            segs = np.empty(m, dtype=np.int64)
            for i in range(m):
                k = tuple(a[i] for a in keys)
                if k != key:
                    if st is not None:
                        st.flush()
                        closed += [(*key, *c) for c in st.take_closed()]
                    key, st = k, SegmentState(self.S, self.D, nf)
                segs[i] = st.push(int(ts[i]), int(nb[i]), ids[i], [int(a[i]) for a in fl] if nf else ())
                if st.closed:
                    closed += [(*key, *c) for c in st.take_closed()]
            if self.emit_messages and m:
                out = {c: keys[j] for j, c in enumerate(self.key_cols)}
                out.update({"kind": "m", "segment_id": segs, "message_id": ids})
                yield pd.DataFrame(out)
            if closed:
                yield self._segments(closed)
                closed = []
        if st is not None:
            st.flush()
            closed += [(*key, *c) for c in st.take_closed()]
        if closed:
            yield self._segments(closed)

    def _segments(self, rows):
        cols = [*self.key_cols, "segment_id", "n_messages", "n_bytes", "commit_us", "reason",
                "first_id", "last_id", *self.flag_cols]
        df = pd.DataFrame(rows, columns=cols)
        df["kind"] = "s"
        return df


@dataclass
class Rolled:
    """Result of rolling: the manifest of segments and, optionally, per-message labels."""
    segments: DataFrame
    labels: DataFrame | None


# Messages one task rolls before a partition is split across tasks.
MAX_PARTITION_ROWS_PER_TASK = 2_000_000


def roll(messages: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str | Column],
         id_col: str, ts_col: str, bytes_col: str, limits: RollLimits,
         flag_cols: Sequence[str] = (), with_labels: bool = False,
         max_partition_rows: int = MAX_PARTITION_ROWS_PER_TASK, chunks: int | None = None) -> Rolled:
    """Cut each ``key_cols`` partition of ``messages`` into segments.

    ``order_cols`` give the message order (unique within a partition);
    ``id_col`` names each message (first/last of a segment, labels).
    ``flag_cols`` are boolean columns counted per segment.

    ``segments``: key columns, ``segment_id`` (from 0), ``n_messages``,
    ``n_bytes``, ``commit_ts``, ``reason``, ``first_id``, ``last_id`` and one
    count per flag.  ``labels`` (when asked): key columns, ``message_id`` and
    ``segment_id`` of every message.  Asking for labels checkpoints the roll
    (``spark.checkpoint.dir`` must be set).

    When some source partition holds more than ``max_partition_rows``
    messages, all are rolled in ``chunks`` (by default as many as a shuffle has
    partitions) that many tasks share (:mod:`sparkrelay.operators.rolling_split`);
    the result is the same.
    """
    key_cols = list(key_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    prep = messages.select(*key_cols, *order, F.col(id_col).alias("_id"),
                           F.unix_micros(F.col(ts_col)).alias("_ts_us"),
                           F.col(bytes_col).cast("long").alias("_bytes"),
                           *[F.col(c).cast("int").alias(c) for c in flag_cols])
    order_names = [c for c in prep.columns if c not in (*key_cols, "_id", "_ts_us", "_bytes", *flag_cols)]
    biggest = prep.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0
    if biggest > max_partition_rows:
        from .rolling_split import roll_split
        id_type = messages.schema[id_col].dataType
        segs, labels = roll_split(prep.withColumn("_id", F.col("_id").cast("string")), key_cols, order_names,
                                  flag_cols, limits, with_labels, chunks)
        segs = (segs.withColumn("first_id", F.col("first_id").cast(id_type))
                .withColumn("last_id", F.col("last_id").cast(id_type)))
        if labels is not None:
            labels = labels.withColumn("message_id", F.col("message_id").cast(id_type))
        return Rolled(segs, labels)
    prep = (prep.repartition(*key_cols).sortWithinPartitions(*key_cols, *order_names)
            .select(*key_cols, "_id", "_ts_us", "_bytes", *flag_cols))
    schema = messages.schema
    id_type = schema[id_col].dataType
    fields = [StructField("kind", StringType())]
    fields += [StructField(c, schema[c].dataType) for c in key_cols]
    fields += [StructField("segment_id", LongType()), StructField("message_id", id_type),
               StructField("n_messages", LongType()), StructField("n_bytes", LongType()),
               StructField("commit_us", LongType()), StructField("reason", StringType()),
               StructField("first_id", id_type), StructField("last_id", id_type)]
    fields += [StructField(c, LongType()) for c in flag_cols]
    out_schema = StructType(fields)
    roller = _Roller(key_cols, "_id", flag_cols, limits, with_labels)

    names = out_schema.fieldNames()

    def run(batches):
        for pdf in roller(batches):
            m = len(pdf)
            yield pd.DataFrame({c: pdf[c] if c in pdf.columns else np.full(m, None, dtype=object)
                                for c in names})

    out = prep.mapInPandas(run, out_schema)
    if with_labels:
        # Labels and segments are both read from one roll: checkpoint it into
        # spark.checkpoint.dir rather than rolling twice.
        out = out.checkpoint(eager=True)
    segments = (out.filter(F.col("kind") == "s")
                .select(*key_cols, "segment_id", "n_messages", "n_bytes",
                        F.timestamp_micros("commit_us").alias("commit_ts"), "reason",
                        "first_id", "last_id", *flag_cols))
    labels = None
    if with_labels:
        labels = out.filter(F.col("kind") == "m").select(*key_cols, "message_id", "segment_id")
    return Rolled(segments, labels)


def roll_by_window(messages: DataFrame, key_cols: Sequence[str], ts_col: str, bytes_col: str,
                   duration: timedelta) -> DataFrame:
    """Clock-aligned windows: each non-empty window commits at its end.

    One row per key and window: ``window_start``, ``commit_ts`` (the end),
    ``n_messages``, ``n_bytes``.  Partial counts are combined map-side.
    """
    minutes = int(duration / timedelta(minutes=1))
    w = F.window(F.col(ts_col), f"{minutes} minutes")
    return (messages.groupBy(*key_cols, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum(F.col(bytes_col)).cast("long").alias("n_bytes"))
            .select(*key_cols, F.col("w.start").alias("window_start"), F.col("w.end").alias("commit_ts"),
                    "n_messages", "n_bytes"))
