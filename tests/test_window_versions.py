"""Windows published again when records land late; evenly loaded hash-key ranges; exported lines."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from sparkrelay.jobs import kinesis


def _plan(rows, n):
    size, keys, records = Counter(), defaultdict(set), Counter()
    for key, data in rows:
        h = int(hashlib.md5(key.encode()).hexdigest(), 16)
        size[h] += len(data)
        records[h] += 1
        keys[h].add(key)
    total, cuts, upto = sum(size.values()), [], 0
    for h in sorted(size):
        if any(upto * n < i * total <= (upto + size[h]) * n for i in range(1, n)):
            cuts.append(h)
        upto += size[h]
    out, start = [], 0
    for i, end in enumerate([*cuts, (1 << 128) - 1]):
        own = [h for h in size if start <= h <= end]
        out.append((i, str(start), str(end), len(own), sum(records[h] for h in own), sum(size[h] for h in own)))
        start = end + 1
    return out


def test_reshard_plan(spark, sf001):
    rows = (spark.read.parquet(f"{sf001}/burst_records.parquet").filter("stream_name = 'store-clicks'")
            .dropDuplicates(["shard_id", "sequence_number"]).select("partition_key", "data").collect())
    assert sorted(map(tuple, kinesis.kinesis_reshard_plan(spark, sf001).collect())) == _plan(rows, 16)
