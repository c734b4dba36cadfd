"""Laws the jobs must keep, checked against brute force over the landed tables."""

import hashlib
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sparkrelay.jobs import  kinesis


def distinct_records(spark, folder, stream=None):
    rows = {}
    for r in spark.read.parquet(f"{folder}/kinesis_records.parquet").collect():
        if stream is None or r.stream_name == stream:
            rows[(r.stream_name, r.shard_id, r.sequence_number)] = r
    return rows


def test_invalid_policy_and_append(spark, sf01):
    pol = {(r.shard_id, r.sequence_number): r for r in kinesis.json_invalid_policy(spark, sf01).collect()}
    recs = distinct_records(spark, sf01, "telemetry-ingest")
    assert len(pol) == len(recs)
    app = {(r.shard_id, r.sequence_number): json.loads(r.value) for r in kinesis.json_append_const(spark, sf01).collect()}
    assert set(app) == {k for k, r in pol.items() if r.outcome == "ok"}
    for k, v in app.items():
        src = json.loads(pol[k].value)
        assert v == {**src, "archived_by": "relay-7", "schema_v": 2}


def test_html_escape_law(spark, sf01):
    for r in kinesis.json_html_escape(spark, sf01).collect():
        assert not any(c in r.value for c in "<>&  ")
        json.loads(r.value)


def test_hash_routing_brute_force(spark, sf01):
    shards = {(r.stream_name, r.shard_id): r for r in spark.read.parquet(f"{sf01}/kinesis_shards.parquet").collect()}
    want = Counter()
    total = Counter()
    for (stream, shard, seq), r in distinct_records(spark, sf01).items():
        h = int(hashlib.md5(r.partition_key.encode()).hexdigest(), 16)
        s = shards.get((stream, shard))
        ok = (s is not None and int(s.hash_key_start) <= h <= int(s.hash_key_end)
              and int(s.starting_sequence) <= int(seq)
              and (s.ending_sequence is None or int(seq) < int(s.ending_sequence)))
        total[(stream, shard)] += 1
        want[(stream, shard)] += 0 if ok else 1
    got = {(r.stream_name, r.shard_id): (r.n_records, r.n_misrouted)
           for r in kinesis.kinesis_hash_routing_check(spark, sf01).collect()}
    assert got == {k: (total[k], want[k]) for k in total}


def test_lineage_order(spark, sf01):
    rows = kinesis.kinesis_shard_lineage_order(spark, sf01).collect()
    per = defaultdict(list)
    for r in rows:
        per[(r.stream_name, r.partition_key)].append(r)
    parents = {r.shard_id: {r.parent_shard_id, r.adjacent_parent_shard_id} - {None}
               for r in spark.read.parquet(f"{sf01}/kinesis_shards.parquet").filter("stream_name='telemetry-ingest'").collect()}
    for key, xs in per.items():
        assert sorted(x.key_seq for x in xs) == list(range(1, len(xs) + 1))
        xs.sort(key=lambda x: x.key_seq)
        for a, b in zip(xs, xs[1:]):
            if a.shard_id == b.shard_id:
                assert int(a.sequence_number) < int(b.sequence_number)
            elif key[0] == "telemetry-ingest":
                # A record never follows one of its own shard's descendants.
                assert b.shard_id not in _ancestors(a.shard_id, parents)


def _ancestors(shard, parents):
    out, todo = set(), [shard]
    while todo:
        for p in parents.get(todo.pop(), ()):
            if p not in out:
                out.add(p)
                todo.append(p)
    return out


def test_quantiles_and_cardinality(spark, sf01):
    first = {}
    for r in spark.read.parquet(f"{sf01}/kinesis_records.parquet").collect():
        k = (r.stream_name, r.shard_id, r.sequence_number)
        first[k] = min(first.get(k, (r.landed_ts, r)), (r.landed_ts, r), key=lambda x: x[0])
    delays, keys = defaultdict(list), defaultdict(set)
    for (stream, _, _), (landed, r) in first.items():
        day = r.approximate_arrival_ts.date()
        delays[(stream, day)].append((landed - r.approximate_arrival_ts).total_seconds() * 1000)
        keys[(stream, day)].add(r.partition_key)
    for r in kinesis.landing_latency_quantiles(spark, sf01).collect():
        d = sorted(delays[(r.stream_name, r.day)])
        n = len(d)
        assert r.n_records == n
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in d if x < v - 1e-6)
            hi = sum(1 for x in d if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    for r in kinesis.partition_key_cardinality(spark, sf01).collect():
        exact = len(keys[(r.stream_name, r.day)])
        assert abs(r.approx_keys - exact) <= 0.05 * exact


def test_archives_read_back(spark, sf01):
    recs = distinct_records(spark, sf01, "telemetry-ingest")
    daily = kinesis.archive_readback_daily(spark, sf01).collect()
    segs = kinesis.roll_by_size_or_time(spark, sf01).count()
    assert sum(r.n_objects for r in daily) == segs
    assert sum(r.n_bytes for r in daily) == sum(len(r.data) + 1 for r in recs.values())
    assert sum(r.n_lines for r in daily) == sum(bytes(r.data).count(b"\n") + 1 for r in recs.values())
    rec = kinesis.archive_reconcile(spark, sf01).collect()
    assert all(r.n_missing == 0 and r.n_duplicated == 0 and r.n_archived == r.n_source for r in rec)
    lossless = kinesis.archive_parquet_lossless(spark, sf01).collect()
    allrecs = distinct_records(spark, sf01)
    assert len(lossless) == len(allrecs)
    assert all(bytes(r.data) == bytes(allrecs[(r.stream_name, r.shard_id, r.sequence_number)].data) for r in lossless)


def test_archive_sink_day_folders(spark, sf01):
    back = kinesis.archive_sink(spark, sf01)
    got = {r.day: r.b for r in back.groupBy("day").agg(F.sum(F.octet_length("line") + 1).alias("b")).collect()}
    src = kinesis.messages(spark, sf01, "audit-trail").groupBy(F.to_date("approximate_arrival_ts").alias("day")).agg(
        F.sum(F.octet_length("data") + 1).alias("b"))
    assert got == {r.day: r.b for r in src.collect()}
