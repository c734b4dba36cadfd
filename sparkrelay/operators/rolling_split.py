"""Size-or-time rolling of very large source partitions, by many tasks at once.

Each cut depends on the last one, but only until a segment closes by size or
idleness: from there on the rule goes by that message's time alone.  So two
rolls that start from different states soon close a segment at the same message,
and agree from there on.

Messages are range-partitioned on ``(key, order)``, which spreads a dense key
over many contiguous, sorted chunks.  All chunks roll at once, each from an
assumed fresh start.  What a chunk leaves open at its end is then the true state
in which the next chunk starts, so chunks that began with another one roll
again.  That is repeated until no chunk's start has changed; mostly the second
roll leaves every end as it was.

Messages of equal size, or segments that only ever close by time, can keep two
rolls out of step for good.  After :data:`ROUNDS` rolls the chunks that are still
open are therefore rolled in their order, as a stream that keeps only counters.
The driver sees one row for each chunk.  The result is always that of one
sequential roll.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .rolling import FLUSH, IDLE, SIZE, TIME, RollLimits

#: Rolls of all chunks at once before those still open are rolled in order.
ROUNDS = 4
#: ``monotonically_increasing_id`` holds the partition above this many bits.
_CHUNK_BITS = 33


@dataclass
class Open:
    """What a roll knows between two messages: the last commit time and the open segment."""

    t0: int | None = None
    n: int = 0
    n_bytes: int = 0
    first: object = None
    last: object = None
    last_ts: int = 0
    flags: tuple = field(default=())

    def like(self, other: Open) -> bool:
        """Whether two rolls go on alike."""
        return self.t0 == other.t0 and self.n == other.n and (not self.n or astuple(self) == astuple(other))


def roll_messages(now: Open, ts: np.ndarray, size: np.ndarray, ids: np.ndarray, flags: np.ndarray,
                  limits: RollLimits) -> tuple[Open, list[tuple], np.ndarray]:
    """Roll messages on from ``now``, a segment at a time.

    Returns the state after them, segments closed ``(n, n_bytes, commit time,
    reason, first, last, flags)`` and for each message how many closed before its own.
    """
    S, D, m = limits.max_bytes, limits.max_age_us, len(ts)
    total = np.concatenate([[0], np.cumsum(size)])
    counts = np.concatenate([np.zeros((1, flags.shape[1]), np.int64), np.cumsum(flags, 0)])
    closed, label, i = [], np.zeros(m, np.int64), 0
    now = replace(now, flags=now.flags or (0,) * flags.shape[1])

    def add(until: int) -> None:
        nonlocal i
        if until > i:
            label[i:until] = len(closed)
            now.first = now.first if now.n else ids[i]
            now.n += until - i
            now.n_bytes += int(total[until] - total[i])
            now.last, now.last_ts = ids[until - 1], int(ts[until - 1])
            now.flags = tuple(int(f + c) for f, c in zip(now.flags, counts[until] - counts[i]))
            i = until

    def close(at: int, reason: str) -> None:
        closed.append((now.n, now.n_bytes, at, reason, now.first, now.last, now.flags))
        now.t0, now.n, now.n_bytes, now.flags = at, 0, 0, (0,) * flags.shape[1]

    while i < m:
        if not now.n:  # the first message of a segment never closes it by time
            now.t0 = int(ts[i]) if now.t0 is None else now.t0
            add(i + 1)
            if S is not None and now.n_bytes >= S:
                close(now.last_ts, SIZE)
            elif D is not None and now.last_ts >= now.t0 + D:
                close(now.last_ts, IDLE)
            continue
        full = m if S is None else int(np.searchsorted(total, total[i] + S - now.n_bytes)) - 1
        old = () if D is None else np.flatnonzero(ts[i:full + 1] >= now.t0 + D)
        if len(old):
            add(i + int(old[0]))
            close(now.t0 + D, TIME)
        else:
            add(min(full + 1, m))
            if full < m:
                close(now.last_ts, SIZE)
    return now, closed, label


class _Chunks:
    """Rolls sorted messages chunk by chunk.

    ``starts`` holds the state that a chunk's first key starts with; None: that at
    the end of the chunk before, which the same task has rolled.
    """

    def __init__(self, keys: list[str], flags: list[str], limits: RollLimits, names: list[str], labels: bool, starts: dict):
        self.keys, self.flags, self.limits, self.names, self.labels, self.starts = keys, flags, limits, names, labels, starts

    def __call__(self, batches):
        chunk, key, now, done, head, out = None, None, Open(), 0, True, []

        def row(kind, **values):
            out.append({"kind": kind, "chunk": chunk, "head": head, **dict(zip(self.keys, key)), **values})

        def opened(kind):
            row(kind, seg=done, n=now.n, nbytes=now.n_bytes, t0=now.t0, first=now.first, last=now.last, last_ts=now.last_ts,
                **{f"f_{c}": v for c, v in zip(self.flags, now.flags)})

        def segments(closed):
            nonlocal done
            for n, n_bytes, at, reason, first, last, flags in closed:
                row("S", seg=done, n=n, nbytes=n_bytes, commit_us=at, reason=reason, first=first, last=last,
                    **{f"f_{c}": v for c, v in zip(self.flags, flags)})
                done += 1

        def flushed():
            if now.n:
                segments([(now.n, now.n_bytes, now.last_ts, FLUSH, now.first, now.last, now.flags)])

        for pdf in batches:
            chunks = (pdf["_at"].to_numpy() >> _CHUNK_BITS).astype(np.int64)
            codes = [pdf[c].to_numpy() for c in self.keys]
            new = np.ones(len(pdf), bool)
            new[1:] = chunks[1:] != chunks[:-1]
            for c in codes:
                new[1:] |= c[1:] != c[:-1]
            cuts = [*np.flatnonzero(new).tolist(), len(pdf)]
            for a, b in zip(cuts, cuts[1:]):
                own = tuple(c[a] for c in codes)
                if chunks[a] != chunk:
                    if chunk is not None:
                        opened("B")
                    before, chunk, done, head = now, int(chunks[a]), 0, True
                    start = self.starts.get(chunk, Open())
                    key, now = own, replace(before if start is None else start)
                    row("A")
                elif own != key:
                    flushed()
                    key, now, done, head = own, Open(), 0, False
                part = slice(a, b)
                flags = pdf[self.flags].to_numpy(np.int64)[part] if self.flags else np.zeros((b - a, 0), np.int64)
                now, closed, label = roll_messages(
                    now, pdf["_ts_us"].to_numpy(np.int64)[part], pdf["_bytes"].to_numpy(np.int64)[part],
                    pdf["_id"].to_numpy()[part], flags, self.limits)
                if self.labels:
                    values = {"kind": "M", "chunk": chunk, "head": head, **dict(zip(self.keys, own)), "seg": label + done,
                              "first": pdf["_id"].to_numpy()[part]}
                    yield pd.DataFrame({c: values.get(c) for c in self.names}, index=range(b - a), dtype=object)
                segments(closed)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=self.names, dtype=object)
                out = []
        if chunk is not None:
            opened("B")
            yield pd.DataFrame(out, columns=self.names, dtype=object)


def roll_split(prep: DataFrame, key_cols, order_names, flag_cols, limits: RollLimits, with_labels: bool,
               num_partitions: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Segments (and labels) of ``prep`` rolled over range-partitioned chunks.

    ``prep`` holds key columns, order columns, ``_id``, ``_ts_us``, ``_bytes``
    and the flag columns.  Returns the same shapes as the one-task roll:
    segments with ``segment_id`` ... and labels with ``message_id``.
    """
    spark, keys, flags = prep.sparkSession, list(key_cols), list(flag_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (prep.repartitionByRange(n, *keys, *order_names).sortWithinPartitions(*keys, *order_names)
            .select(F.monotonically_increasing_id().alias("_at"), *keys, "_id", "_ts_us", "_bytes", *flags).checkpoint(eager=True))
    ident = rows.schema["_id"].dataType
    longs = ["seg", "n", "nbytes", "commit_us", "t0", "last_ts", *(f"f_{c}" for c in flags)]
    schema = StructType([StructField("kind", StringType()), StructField("chunk", LongType()), StructField("head", BooleanType()),
                         *(rows.schema[k] for k in keys), StructField("reason", StringType()), StructField("first", ident),
                         StructField("last", ident), *(StructField(c, LongType()) for c in longs)])
    names = schema.fieldNames()
    of = F.shiftright("_at", _CHUNK_BITS)

    first, end, starts, outputs, latest = {}, {}, {}, [], {}
    todo: dict[int, Open | None] | None = None
    while todo is None or todo:
        some = rows if todo is None else rows.filter(of.isin(list(todo)))
        if todo and None in todo.values():
            some = some.repartition(*keys).sortWithinPartitions(*keys, "_at")
        out = some.mapInPandas(_Chunks(keys, flags, limits, names, with_labels, todo or {}), schema).checkpoint(eager=True)
        for r in out.filter(F.col("kind").isin("A", "B")).collect():  # two rows for each chunk
            key = tuple(r[k] for k in keys)
            if r.kind == "A":
                first[r.chunk], latest[r.chunk] = key, len(outputs)
            else:
                state = Open(r.t0, r.n, r.nbytes, r["first"], r["last"], r.last_ts, tuple(r[f"f_{c}"] for c in flags))
                end[r.chunk] = key, state, r.seg, r.head
        outputs.append(out)
        starts.update({c: s for c, s in (todo or {}).items() if s is not None})
        chunks = sorted(first)
        follows = {b: a for a, b in zip(chunks, chunks[1:]) if end[a][0] == first[b]}
        if todo and None in todo.values():
            break
        todo = {c: end[a][1] for c, a in follows.items() if not end[a][1].like(starts.get(c, Open()))}
        if todo and len(outputs) >= ROUNDS:  # from the first chunk still open on, each goes on where the last one ended
            opened = {first[c]: c for c in sorted(todo, reverse=True)}
            todo = {c: todo[c] if c == opened[first[c]] else None for c in follows if c >= opened.get(first[c], c + 1)}

    offsets, left = [], []
    for c in chunks:
        before = end[follows[c]] if c in follows else None
        offset = before[2] + (offsets[-1][1] if before[3] else 0) if before else 0
        offsets.append((c, offset))
        if c not in follows.values() and end[c][1].n:
            key, s, seg, head = end[c]
            left.append(dict(zip(keys, key)) | dict(kind="S", seg=seg + offset * head, n=s.n, nbytes=s.n_bytes, commit_us=s.last_ts,
                                                    reason=FLUSH, first=s.first, last=s.last,
                                                    **{f"f_{x}": v for x, v in zip(flags, s.flags)}))
    places = spark.createDataFrame([(c, o, latest[c]) for c, o in offsets] or [(-1, 0, 0)], "chunk long, offset long, output int")
    kept = None
    for i, out in enumerate(outputs):
        own = out.filter(F.col("kind").isin("S", "M")).join(F.broadcast(places.filter(F.col("output") == i)), "chunk")
        own = own.withColumn("seg", F.col("seg") + F.when(F.col("head"), F.col("offset")).otherwise(0)).select(*names)
        kept = own if kept is None else kept.union(own)
    rest = spark.createDataFrame([tuple(r.get(c) for c in names) for r in left], schema)
    segments = kept.filter("kind = 'S'").union(rest).select(
        *keys, F.col("seg").alias("segment_id"), F.col("n").alias("n_messages"), F.col("nbytes").alias("n_bytes"),
        F.timestamp_micros("commit_us").alias("commit_ts"), "reason", F.col("first").alias("first_id"),
        F.col("last").alias("last_id"), *[F.col(f"f_{c}").alias(c) for c in flags])
    if not with_labels:
        return segments, None
    return segments, kept.filter("kind = 'M'").select(*keys, F.col("first").alias("message_id"), F.col("seg").alias("segment_id"))
