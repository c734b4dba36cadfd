from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkrelay.operators.rolling import RollLimits, roll, roll_by_window


def rule(messages, S, D):
    """Plain-Python statement of the size-or-time rule for one partition: (ts_us, bytes) in order."""
    out, seg, n, b, t0, last = [], 0, 0, 0, None, None
    for t, x in messages:
        if t0 is None:
            t0 = t
        if n and D is not None and t >= t0 + D:
            out.append((seg, n, b, t0 + D, "time")); seg, n, b = seg + 1, 0, 0; t0 += D
        n, b, last = n + 1, b + x, t
        if S is not None and b >= S:
            out.append((seg, n, b, t, "size")); seg, n, b = seg + 1, 0, 0; t0 = t
        elif D is not None and t >= t0 + D:
            out.append((seg, n, b, t, "idle")); seg, n, b = seg + 1, 0, 0; t0 = t
    if n:
        out.append((seg, n, b, last, "flush"))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, ts timestamp, b long")


def test_worked_example(spark):
    spec = [(1, "00:00:00", 600), (2, "00:01:00", 600), (3, "00:02:00", 100), (4, "00:05:30", 100),
            (5, "00:07:00", 100), (6, "00:30:00", 100), (7, "00:31:00", 1024), (8, "00:32:00", 10)]
    df = frame(spark, [("p", s, datetime.fromisoformat("2024-01-01T" + t), b) for s, t, b in spec])
    r = roll(df, ["k"], ["seq"], "seq", "ts", "b", RollLimits(1024, timedelta(minutes=5)), with_labels=True)
    segs = [(x.segment_id, x.commit_ts.strftime("%H:%M:%S"), x.reason)
            for x in r.segments.orderBy("segment_id").collect()]
    assert segs == [(0, "00:01:00", "size"), (1, "00:06:00", "time"), (2, "00:11:00", "time"),
                    (3, "00:30:00", "idle"), (4, "00:31:00", "size"), (5, "00:32:00", "flush")]
    labels = [x.segment_id for x in r.labels.orderBy("message_id").collect()]
    assert labels == [0, 0, 1, 1, 2, 3, 4, 5]


def test_size_is_a_floor_not_a_cap(spark):
    df = frame(spark, [("p", i, datetime(2024, 1, 1), b) for i, b in enumerate([1000, 1000, 100, 100])])
    r = roll(df, ["k"], ["seq"], "seq", "ts", "b", RollLimits(1024, None), with_labels=True)
    assert [x.segment_id for x in r.labels.orderBy("message_id").collect()] == [0, 0, 1, 1]


def test_zero_limit_commits_every_message(spark):
    df = frame(spark, [("p", i, datetime(2024, 1, 1, 0, i), 5) for i in range(5)])
    segs = roll(df, ["k"], ["seq"], "seq", "ts", "b", RollLimits(0, timedelta(minutes=1))).segments.collect()
    assert sorted((x.segment_id, x.reason, x.n_messages) for x in segs) == [(i, "size", 1) for i in range(5)]


@pytest.mark.parametrize("max_partition_rows", [10**9, 50])
def test_matches_plain_rule_on_landed_records(spark, sf01, max_partition_rows):
    from sparkrelay.jobs.kinesis import messages
    m = messages(spark, sf01)
    S, D = 2048, timedelta(minutes=60)
    got = {(r.shard_id, r.segment_id): (r.n_messages, r.n_bytes, r.reason)
           for r in roll(m, ["shard_id"], ["seq_key"], "sequence_number", "approximate_arrival_ts", "bytes",
                         RollLimits(S, D), max_partition_rows=max_partition_rows).segments.collect()}
    per_shard = {}
    for r in m.select("shard_id", "sequence_number", F.unix_micros("approximate_arrival_ts").alias("t"),
                      "bytes").collect():
        per_shard.setdefault(r.shard_id, []).append((len(r.sequence_number), r.sequence_number, r.t, r.bytes))
    want = {}
    for shard, xs in per_shard.items():
        xs.sort()
        for seg, n, b, _, reason in rule([(t, b) for _, _, t, b in xs], S, 3600 * 10**6):
            want[(shard, seg)] = (n, b, reason)
    assert got == want


def test_segments_partition_messages(spark, sf01):
    from sparkrelay.jobs.kinesis import messages
    m = messages(spark, sf01)
    r = roll(m, ["shard_id"], ["seq_key"], "sequence_number", "approximate_arrival_ts", "bytes",
             RollLimits(2048, None), with_labels=True)
    segs = r.segments.collect()
    assert sum(x.n_messages for x in segs) == m.count()
    last = {}
    for x in segs:
        last[x.shard_id] = max(last.get(x.shard_id, -1), x.segment_id)
    assert all(x.n_bytes >= 2048 for x in segs if x.segment_id != last[x.shard_id])


def test_clock_aligned_windows(spark):
    df = frame(spark, [("p", 1, datetime(2024, 1, 1, 23, 10), 3), ("p", 2, datetime(2024, 1, 1, 23, 50), 4),
                       ("p", 3, datetime(2024, 1, 2, 1, 5), 5)])
    w = sorted((r.window_start, r.commit_ts, r.n_messages, r.n_bytes)
               for r in roll_by_window(df, ["k"], "ts", "b", timedelta(minutes=60)).collect())
    assert w == [(datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 0), 2, 7),
                 (datetime(2024, 1, 2, 1), datetime(2024, 1, 2, 2), 1, 5)]


def _compare_split(spark, df, limits, flags=()):
    cols = ["k", "segment_id", "n_messages", "n_bytes", "commit_ts", "reason", "first_id", "last_id", *flags]
    one = roll(df, ["k"], ["seq"], "seq", "ts", "b", limits, flag_cols=flags, with_labels=True)
    split = roll(df, ["k"], ["seq"], "seq", "ts", "b", limits, flag_cols=flags, with_labels=True,
                 max_partition_rows=10)
    assert {tuple(r) for r in split.segments.select(*cols).collect()} == \
        {tuple(r) for r in one.segments.select(*cols).collect()}
    lab = ["k", "message_id", "segment_id"]
    assert {tuple(r) for r in split.labels.select(*lab).collect()} == {tuple(r) for r in one.labels.select(*lab).collect()}


def test_split_roll_equals_one_task_roll(spark):
    import random
    rnd = random.Random(3)
    rows, t = [], datetime(2024, 1, 1)
    for i in range(4000):
        key = "hot" if i % 3 else f"k{i % 7}"
        # Mostly dense arrivals, with an occasional long pause and a rare large message.
        t += timedelta(seconds=rnd.choice([1, 5, 30, 60, 600]) if rnd.random() < 0.97 else 7200)
        b = 5000 if rnd.random() < 0.01 else rnd.randrange(10, 400)
        rows.append((key, i, t, b, rnd.random() < 0.2))
    df = spark.createDataFrame(rows, "k string, seq long, ts timestamp, b long, bad boolean")
    _compare_split(spark, df, RollLimits(2048, timedelta(minutes=30)), flags=("bad",))
    _compare_split(spark, df, RollLimits(4096, None))
    _compare_split(spark, df, RollLimits(None, timedelta(minutes=10)))


def test_split_roll_without_sync_points(spark):
    # Evenly spaced equal messages: no chunk ever forgets its past; pass 2 does all the work.
    df = frame(spark, [("hot", i, datetime(2024, 1, 1) + timedelta(seconds=i), 100) for i in range(500)])
    _compare_split(spark, df, RollLimits(1000, timedelta(minutes=3)))


@pytest.mark.parametrize("sizes", [(10, 400), (100, 100)])
def test_split_roll_where_times_step_back(spark, sizes):
    import random
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    rows = [("p", i, start + timedelta(minutes=i - (12 if i % 2 else 0)), rng.randint(*sizes)) for i in range(400)]
    limits = RollLimits(1000, timedelta(minutes=5))
    _compare_split(spark, frame(spark, rows), limits)
    split = roll(frame(spark, rows), ["k"], ["seq"], "seq", "ts", "b", limits, max_partition_rows=10).segments
    got = [(r.segment_id, r.n_messages, r.n_bytes, r.reason) for r in split.orderBy("segment_id").collect()]
    want = rule([(int((t - start).total_seconds()) * 10**6, b) for _, _, t, b in rows], 1000, 300 * 10**6)
    assert got == [(s, n, b, why) for s, n, b, _, why in want]
