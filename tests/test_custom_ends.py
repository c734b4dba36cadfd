"""User-written sources and sinks: nothing lost or repeated through stops and failed writes."""

import json
import os

import pytest
from pyspark.errors import PySparkException
from sparkrelay.sinks.committed import CommittedFiles
from sparkrelay.sources.custom import take_messages, taken_messages
from sparkrelay.streaming.relay import relay_messages


class Once:
    """Made-up source: each partition's numbers once, up to ``there``; what was handed out is gone."""

    def __init__(self, folder, sizes, there):
        self.folder, self.sizes, self.there = folder, sizes, there

    def partitions(self):
        return list(self.sizes)

    def connect(self, partition):
        return _OnceConnection(self, partition)


class _OnceConnection:
    def __init__(self, source, partition):
        self.name, self.note = partition, os.path.join(source.folder, partition.replace("/", "-"))
        self.end = min(source.sizes[partition], source.there)

    def take(self, n):
        given = int(open(self.note).read()) if os.path.exists(self.note) else 0
        upto = min(given + n, self.end)
        with open(self.note, "w") as f:
            f.write(str(upto))
        return [(i, f"{self.name}:{i % 3}".encode() + b"\xff") for i in range(given, upto)]

    def close(self):
        pass


class Lines:
    """Made-up sink that fails the first time it meets message ``bad``."""

    def __init__(self, note, bad):
        self.note, self.bad = note, bad

    def __call__(self, stream):
        self.stream = stream
        return self

    def write(self, m):
        if m["message_id"] == self.bad and not os.path.exists(self.note):
            open(self.note, "w").close()
            self.stream.write(b"half a li")
            raise OSError("made-up failure")
        self.stream.write(json.dumps([m["source_partition"], m["seq"], m["message_id"], m["value"].hex()]).encode() + b"\n")

    def close(self):
        pass


SIZES = {"a/b c": 23, "empty": 0, "d": 8}
WANT = sorted([p, i + 1, str(i), (f"{p}:{i % 3}".encode() + b"\xff").hex()] for p, n in SIZES.items() for i in range(n))


def _source(tmp_path, there=100, name="handed"):
    os.makedirs(f"{tmp_path}/{name}", exist_ok=True)
    return Once(f"{tmp_path}/{name}", SIZES, there)


def test_stops_and_failed_writes_lose_and_repeat_nothing(spark, tmp_path):
    work = str(tmp_path)
    failing = CommittedFiles(f"{work}/out", Lines(f"{work}/failed", "4"))
    with pytest.raises(PySparkException):
        relay_messages(spark, _source(tmp_path, 6), failing, work, attempts=1, batch_size=4)
    sink = CommittedFiles(f"{work}/out", Lines(f"{work}/failed-later", "11"))
    assert relay_messages(spark, _source(tmp_path, 9), sink, work, batch_size=4) == 17
    assert relay_messages(spark, _source(tmp_path), sink, work, batch_size=4) == 31
    assert relay_messages(spark, _source(tmp_path), sink, work) == 31
    rows = sink.only_committed(spark.read.text(f"{work}/out/files")).collect()
    assert sorted(json.loads(r.value) for r in rows) == WANT


def test_source_reads_as_a_table(spark, tmp_path):
    assert take_messages(spark, _source(tmp_path, 5), f"{tmp_path}/taken", 2) == 10
    assert take_messages(spark, _source(tmp_path), f"{tmp_path}/taken", 7) == 21
    rows = taken_messages(spark, f"{tmp_path}/taken").collect()
    assert sorted([r.source_partition, r.seq, r.message_id, r.value.hex()] for r in rows) == WANT
