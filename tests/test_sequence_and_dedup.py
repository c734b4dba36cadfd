import random

import pytest
from collections import defaultdict

from pyspark.sql import functions as F

from sparkrelay.operators.dedup import renewal_repeats, retry_marks


def test_kinesis_source_seq_is_dense(spark, sf01):
    from sparkrelay.jobs.kinesis import kinesis_source
    rows = kinesis_source(spark, sf01).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.source_partition].append((len(r.sequence_number), r.sequence_number, r.seq))
    for xs in per.values():
        xs.sort()
        assert [s for *_, s in xs] == list(range(1, len(xs) + 1))


def test_retry_marks_match_brute_force(spark, sf01):
    from sparkrelay.sources.kinesis import distinct_records
    recs = distinct_records(spark.read.parquet(f"{sf01}/kinesis_records.parquet"))
    got = {(r.stream_name, r.shard_id, r.sequence_number): r.is_retry for r in retry_marks(recs).collect()}
    by_key = defaultdict(list)
    for r in recs.select("stream_name", "shard_id", "sequence_number", "partition_key", "data",
                         F.unix_millis("approximate_arrival_ts").alias("ms"),
                         F.unix_micros("approximate_arrival_ts").alias("us")).collect():
        by_key[(r.stream_name, r.partition_key)].append(
            (r.us, len(r.sequence_number), r.sequence_number, r.ms, bytes(r.data), r.shard_id))
    want = {}
    for (stream, _), xs in by_key.items():
        xs.sort()
        for i, (_, _, seq, ms, data, shard) in enumerate(xs):
            want[(stream, shard, seq)] = any(d == data and ms - m2 <= 1000 for (_, _, _, m2, d, _) in xs[:i])
    assert got == want
    assert any(want.values())


def test_renewal_repeats_rule(spark):
    # Two connections of one feed; the second repeats the last two frames of the first.
    frames = [(1, 7, 1, 1, "2024-06-01 00:00:01", b"a"), (2, 7, 1, 2, "2024-06-01 00:00:02", b"b"),
              (3, 7, 1, 3, "2024-06-01 00:00:03", b"c"), (4, 7, 1, 4, "2024-06-01 00:00:04", b"d"),
              (5, 7, 2, 1, "2024-06-01 00:00:05", b"c"), (6, 7, 2, 2, "2024-06-01 00:00:06", b"d"),
              (7, 7, 2, 3, "2024-06-01 00:00:07", b"a"), (8, 7, 2, 4, "2024-06-01 00:00:08", b"c")]
    df = spark.createDataFrame(frames, "capture_id long, feed_id long, connection_id long, frame_no long, "
                                       "received_ts string, payload binary").withColumn(
        "received_ts", F.to_timestamp("received_ts"))
    got = {r.capture_id: r.is_repeat for r in renewal_repeats(df).collect()}
    assert got == {1: False, 2: False, 3: False, 4: False, 5: True, 6: True, 7: False, 8: False}


def test_merge_landings_adds_counts_without_repeats(spark, sf01):
    from sparkrelay.operators.dedup import exactly_once, merge_landings
    recs = spark.read.parquet(f"{sf01}/kinesis_records.parquet")
    clean = exactly_once(recs)
    merged = merge_landings(clean, recs)
    key = ["stream_name", "shard_id", "sequence_number"]
    assert merged.count() == clean.count() == merged.select(*key).distinct().count()
    assert merged.agg(F.sum("n_landings")).first()[0] == 2 * recs.count()
    assert exactly_once(clean.drop("n_landings")).filter("n_landings != 1").count() == 0
