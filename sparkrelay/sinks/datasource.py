"""Broker sinks as a Python data source: ``format("relay_sink")`` for tables and streams.

The DataFrame already holds the sink's fields (see :class:`KinesisSink`,
:class:`RabbitMQSink`, :class:`WebSocketSink`, whose ``fields`` give them).
Each task opens one client, sends its rows in batches and returns a commit
message with its sent and failed counts; the driver adds them up and, with
option ``totals_path``, stores them per write (per micro-batch id on
streams, so a replayed batch rewrites its own totals).

Options: ``client`` (``recording`` with ``path``, or ``module:Class`` built
from the options), ``write_errors`` (``fail`` or ``skip``), ``batch_size``.
"""

from __future__ import annotations

import importlib
import json
import re
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage


@dataclass
class SendCounts(WriterCommitMessage):
    sent: int
    failed: int


def _factory(options: dict):
    name = options.get("client", "recording")
    if name == "recording":
        from .recording import Recorder
        return Recorder(options["path"])
    mod, _, cls = name.partition(":")
    return getattr(importlib.import_module(mod), cls)(options)


def _send_all(options: dict, columns: list[str], rows) -> SendCounts:
    import pandas as pd
    from pyspark import TaskContext

    ctx = TaskContext.get()
    client = _factory(options)(options.get("sink", "relay"), ctx.partitionId() if ctx else 0)
    fail = options.get("write_errors", "fail") == "fail"
    size = int(options.get("batch_size", "500"))
    sent = failed = 0

    def flush(buf):
        nonlocal sent, failed
        errors = client.send(pd.DataFrame(buf, columns=columns))
        bad = sum(e is not None for e in errors)
        if bad and fail:
            raise RuntimeError(f"sink rejected a message: {next(e for e in errors if e is not None)}")
        sent += len(buf) - bad
        failed += bad

    try:
        buf = []
        for row in rows:
            buf.append(tuple(row))
            if len(buf) >= size:
                flush(buf)
                buf = []
        if buf:
            flush(buf)
    finally:
        client.close()
    return SendCounts(sent, failed)


def _store(options: dict, name: str, messages) -> dict:
    totals = {"sent": sum(m.sent for m in messages if m), "failed": sum(m.failed for m in messages if m)}
    path = options.get("totals_path")
    if path:
        import pyarrow.fs as pafs
        if "://" in path:
            fs, base = pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
        else:
            fs, base = pafs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/{name}.json") as out:
            out.write(json.dumps(totals).encode())
    return totals


class _Writer(DataSourceWriter):
    def __init__(self, options, columns):
        self.options, self.columns = options, columns

    def write(self, iterator):
        return _send_all(self.options, self.columns, iterator)

    def commit(self, messages):
        _store(self.options, "write", messages)


class _StreamWriter(DataSourceStreamWriter):
    def __init__(self, options, columns):
        self.options, self.columns = options, columns

    def write(self, iterator):
        return _send_all(self.options, self.columns, iterator)

    def commit(self, messages, batchId):
        _store(self.options, f"batch-{batchId:08d}", messages)


class RelaySinkDataSource(DataSource):
    @classmethod
    def name(cls):
        return "relay_sink"

    def writer(self, schema, overwrite):
        return _Writer(dict(self.options), schema.fieldNames())

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(dict(self.options), schema.fieldNames())


def register(spark) -> None:
    """Register ``relay_sink`` (shipped by value, like the stream source)."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RelaySinkDataSource)
