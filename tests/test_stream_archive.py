"""Archives written while a stream runs, compaction, and replay from the archive."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_rolling import rule

from sparkrelay.jobs import kinesis
from sparkrelay.operators.rolling import RollLimits

SCHEMA = ("stream_name string, shard_id string, sequence_number string, approximate_arrival_ts timestamp, "
          "partition_key string, data binary, landed_ts timestamp")
START = datetime(2024, 6, 3, 8)
LIMITS = RollLimits(150, timedelta(minutes=5))


def _record(shard, n, minute, data=None):
    """A made-up record that landed ``minute`` minutes after the start."""
    at = START + timedelta(minutes=minute)
    return ("telemetry-ingest", shard, str(n), at, "k", data or f'{{"n":{n}}}'.encode(), at)


# Busy and quiet shards, ties in landing time, a record that isn't JSON, and a repeated landing.
RECORDS = ([_record("a", n, n // 3) for n in range(5, 60)] + [_record("b", n, 4 * n) for n in range(3)]
           + [_record("a", 60, 20, b"not json"), _record("a", 7, 2)])


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_replay_puts_each_archived_line(spark, sf001, tmp_path):
    puts = kinesis.archive_replay_to_kinesis(spark, sf001, str(tmp_path))
    per_segment = {(r.shard_id, r.segment_id): r["count"] for r in puts.groupBy("shard_id", "segment_id").count().collect()}
    manifest = spark.read.parquet(f"{tmp_path}/archive/manifest").collect()
    assert per_segment == {(r.shard_id, r.segment_id): r.n_messages for r in manifest}
    for r in puts.collect():
        device = json.loads(r.data).get("device")
        assert r.partition_key == (device if isinstance(device, str) and device else "unkeyed")


def _bytes_of(folder, names):
    return b"".join(open(f"{folder}/{name}", "rb").read() for name in names)


def test_compaction_keeps_every_byte_in_order(spark, sf001, tmp_path):
    kinesis.archive_compact_days(spark, sf001, str(tmp_path))
    before, after = defaultdict(list), defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/archive/manifest").orderBy("segment_id").collect():
        before[r.shard_id, r.day].append(r.object)
    merged = spark.read.parquet(f"{tmp_path}/compacted/manifest").orderBy("merged_no").collect()
    for r in merged:
        after[r.shard_id, r.day].append(r)
    assert before.keys() == after.keys() and len(merged) < sum(map(len, before.values()))
    for key, rows in after.items():
        assert (_bytes_of(f"{tmp_path}/compacted/objects", [r.object for r in rows])
                == _bytes_of(f"{tmp_path}/archive/objects", before[key]))
        assert all(r.n_bytes >= 8192 for r in rows[:-1])


@pytest.mark.parametrize("chunks", [1, 50])
def test_hot_shard_rolls_message_by_message(spark, sf001, chunks):
    rows = (spark.read.parquet(f"{sf001}/burst_records.parquet").filter("stream_name = 'store-clicks'")
            .dropDuplicates(["shard_id", "sequence_number"])
            .select("shard_id", "sequence_number", F.unix_micros("approximate_arrival_ts").alias("t"),
                    (F.octet_length("data") + 1).alias("b")).collect())
    want = set()
    for shard in {r.shard_id for r in rows}:
        own = sorted((r for r in rows if r.shard_id == shard), key=lambda r: int(r.sequence_number))
        start = 0
        for segment, n, size, commit, reason in rule([(r.t, r.b) for r in own], 8192, 300_000_000):
            want.add((shard, segment, n, size, commit, reason, own[start].sequence_number, own[start + n - 1].sequence_number))
            start += n
    got = kinesis.archive_hot_shard_rolling(spark, sf001, chunks=chunks).withColumn("commit_ts", F.unix_micros("commit_ts")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
