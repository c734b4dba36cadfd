"""A streaming Kinesis source: offsets per shard, any number of tasks per shard.

``spark.readStream.format("relay_kinesis")`` reads every shard of a stream
(or the shards named in ``shard_ids``, comma-separated) from
``starting_position`` (``TRIM_HORIZON`` or ``LATEST``).  The offset is a JSON
map from shard id to the last sequence number read, kept in the query's
checkpoint, so a restart resumes after it.  A child shard is read only once
its parents have been read to their end, so a key's records stay in order
across splits and merges; the reader keeps the last planned offsets in
``offsets_path`` (beside the checkpoint) to keep that rule after a restart.

Records come from a shard client named by ``client`` (``laid_out`` or ``module:Class``), built
where offsets are planned and on executors for reading, with the reader's
options.  A client has ``shards()`` -> ``[(shard_id, parent, adjacent_parent,
ending_sequence)]``, ``latest(shard_id)`` -> last sequence number or None,
``ranges(shard_id, after, upto)`` -> values that each name a bounded part of the
records in between, and ``read(range)`` -> records ``(sequence_number,
approximate_arrival_ts, partition_key, data)`` in sequence order.

:func:`lay_out` prepares landed records for the client ``laid_out``: Spark sorts them
into files of bounded size, a range of one shard's sequence numbers each, and lists the
files.  Planning reads that list alone; payloads are read by tasks, a file each.
"""

from __future__ import annotations

import importlib
import json
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = ("source_partition string, sequence_number string, ts timestamp, partition_key string, data binary")


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _key(seq: str):
    s = seq.lstrip("0") or "0"
    return (len(s), s)


def _fs(path: str):
    """A ``pyarrow.fs`` filesystem and path; kept here because this module runs by value."""
    import pyarrow.fs as pafs
    if "://" in path:
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path


def _client(options: dict):
    name = options.get("client", "laid_out")
    if name in CLIENTS:
        return CLIENTS[name](options)
    mod, _, cls = name.partition(":")
    return getattr(importlib.import_module(mod), cls)(options)


def lay_out(records, shards, folder: str, most: int = 100_000) -> None:
    """Write ``records`` of one stream to ``folder`` for the client ``laid_out``.

    ``records`` has the columns of the landing table; repeated landings of a record are
    written once.  ``shards`` has ``shard_id``, ``parent_shard_id``,
    ``adjacent_parent_shard_id`` and ``ending_sequence``.  A file holds at most ``most`` records.
    """
    from pyspark.sql import functions as F

    from sparkrelay.functions.keys import numeric_key
    key = numeric_key(F.col("sequence_number"))
    n = records.count() // most + 1
    (records.select("shard_id", "sequence_number", F.unix_micros("approximate_arrival_ts").alias("ts"), "partition_key", "data",
                    key["n_digits"].alias("_n"), key["digits"].alias("_d"))
     .repartitionByRange(n, "shard_id", "_n", "_d").dropDuplicates(["shard_id", "_n", "_d"])
     .sortWithinPartitions("shard_id", "_n", "_d").drop("_n", "_d")
     .write.partitionBy("shard_id").option("maxRecordsPerFile", most).parquet(f"{folder}/records"))
    written = records.sparkSession.read.schema("shard_id string, sequence_number string").parquet(f"{folder}/records")
    order = F.struct(key, "sequence_number")
    (written.groupBy("shard_id", F.input_file_name().alias("file"))
     .agg(F.min(order)["sequence_number"].alias("first"), F.max(order)["sequence_number"].alias("last"), F.count("*").alias("n"))
     .coalesce(1).write.parquet(f"{folder}/ranges"))
    (shards.select("shard_id", "parent_shard_id", "adjacent_parent_shard_id", "ending_sequence").distinct()
     .coalesce(1).write.parquet(f"{folder}/shards"))


class LaidOutClient:
    """Shards of one stream as :func:`lay_out` has written them to the folder ``records``."""

    def __init__(self, options: dict):
        self.folder = options["records"].rstrip("/")
        self._files = None

    def _table(self, name):
        import pyarrow.dataset as ds
        fs, base = _fs(f"{self.folder}/{name}")
        return ds.dataset(base, filesystem=fs, format="parquet").to_table().to_pylist()

    def shards(self):
        return sorted((tuple(r[c] for c in ("shard_id", "parent_shard_id", "adjacent_parent_shard_id", "ending_sequence"))
                       for r in self._table("shards")), key=lambda s: s[0])

    def _of(self, shard):
        if self._files is None:
            self._files = {}
            for r in sorted(self._table("ranges"), key=lambda r: _key(r["first"])):
                self._files.setdefault(r["shard_id"], []).append(r)
        return self._files.get(shard, [])

    def latest(self, shard):
        files = self._of(shard)
        return files[-1]["last"] if files else None

    def ranges(self, shard, after, upto):
        return [(r["file"], after, upto) for r in self._of(shard)
                if (after is None or _key(r["last"]) > _key(after)) and _key(r["first"]) <= _key(upto)]

    def read(self, part):
        import pyarrow.parquet as pq
        from urllib.parse import unquote
        file, after, upto = part
        fs, path = _fs(re.sub("^file:/+", "/", unquote(file)))
        with fs.open_input_file(path) as source:
            columns = ["sequence_number", "ts", "partition_key", "data"]
            for batch in pq.ParquetFile(source).iter_batches(1000, columns=columns):
                for r in batch.to_pylist():
                    if (after is None or _key(r["sequence_number"]) > _key(after)) and _key(r["sequence_number"]) <= _key(upto):
                        yield r["sequence_number"], _EPOCH + timedelta(microseconds=r["ts"]), r["partition_key"], r["data"]


# Built-in clients by name; others are given as ``module:Class``.
CLIENTS = {"laid_out": LaidOutClient}


class ShardRange(InputPartition):
    def __init__(self, shard, part):
        self.shard, self.part = shard, part


class KinesisStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options
        self.position = options.get("starting_position", "TRIM_HORIZON")
        wanted = options.get("shard_ids")
        self.wanted = set(wanted.split(",")) if wanted else None
        self.client = _client(options)
        self.offsets_path = options.get("offsets_path")
        self._last = self._planned()
        self._shards = [s for s in self.client.shards() if self.wanted is None or s[0] in self.wanted]

    def _planned(self):
        """The end offsets of the last planned batch, kept beside the checkpoint (option ``offsets_path``)."""
        if not self.offsets_path:
            return None
        import pyarrow.fs as pafs
        fs, base = _fs(self.offsets_path)
        if fs.get_file_info(f"{base}/planned.json").type == pafs.FileType.NotFound:
            return None
        with fs.open_input_stream(f"{base}/planned.json") as f:
            return f.read().decode()

    def initialOffset(self):
        if self.position == "LATEST":
            return json.dumps({s[0]: self.client.latest(s[0]) for s in self._shards})
        return json.dumps({s[0]: None for s in self._shards})

    def latestOffset(self):
        """Every shard up to its newest record, except children of unfinished parents.

        A parent is finished once an earlier batch read it to its newest
        record, it has an ending sequence number (it is closed) and its own
        parents are finished.  Until then its children keep their offsets, so they
        are read in later micro-batches than all of their ancestors' records.
        """
        start = json.loads(self._last) if self._last else json.loads(self.initialOffset())
        latest = {shard: self.client.latest(shard) for shard, _, _, _ in self._shards}
        parents = {shard: [p for p in (parent, adjacent) if p] for shard, parent, adjacent, _ in self._shards}
        waiting = {shard for shard, _, _, ending in self._shards if ending is None or start.get(shard) != latest[shard]}
        while more := {s for s, above in parents.items() if s not in waiting and waiting.intersection(above)}:
            waiting |= more
        end = dict(start)
        for shard in parents:
            if not waiting.intersection(parents[shard]):
                end[shard] = latest[shard] if latest[shard] is not None else start.get(shard)
        self._last = json.dumps(end)
        return self._last

    def partitions(self, start, end):
        """Shard ranges of one batch; its end is saved so a restart gates children from it.

        Spark plans a batch only after its end is in the offset log, and plans
        it again when a restart finds it unfinished, so the saved end is
        never behind the checkpoint when ``latestOffset`` next runs.  (Spark
        commits a batch only while building the next one, so a stopped
        query's last batch never reaches ``commit``.)
        """
        self._last = end if isinstance(end, str) else json.dumps(end)
        self._save(self._last)
        s, e = json.loads(start), json.loads(end)
        return [ShardRange(k, part) for k, v in e.items() if v is not None and v != s.get(k)
                for part in self.client.ranges(k, s.get(k), v)]

    def read(self, partition):
        client = _client(self.options)
        for seq, ts, key, data in client.read(partition.part):
            yield (partition.shard, seq, ts, key, bytes(data))

    def _save(self, offsets: str) -> None:
        if not self.offsets_path:
            return
        fs, base = _fs(self.offsets_path)
        fs.create_dir(base, recursive=True)
        local = type(fs).__name__ == "LocalFileSystem"
        target = f"{base}/planned.json"
        tmp = f"{base}/.planned.json.tmp" if local else target
        with fs.open_output_stream(tmp) as out:
            out.write(offsets.encode())
        if local:
            fs.move(tmp, target)

    def commit(self, end):
        """Nothing to release: the landing client holds no leases."""


class KinesisDataSource(DataSource):
    @classmethod
    def name(cls):
        return "relay_kinesis"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return KinesisStreamReader(dict(self.options))


def register(spark) -> None:
    """Register ``relay_kinesis``.  The planning process of a Python stream
    source does not see the session's added Python files, so this module is
    shipped by value."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(KinesisDataSource)
