"""Message sources written by users, for tables and streams alike.

A source is a picklable object with ``partitions()``, the names of its
partitions, and ``connect(partition)``, which gives a connection on an executor:

* ``take(n)`` returns up to ``n`` further messages as ``(message id, bytes)``, none once
  the source has no more for now;
* ``landed()`` (optional) is called when all messages taken so far are stored; a source
  that can wait for it should hand out again what was taken but never landed;
* ``close()``.

A source needn't be able to go back.  What a task takes is stored in a buffer on
shared storage before anything else happens to it, and readers read the
buffer: as a table, or as a stream whose checkpoint knows which files it has read.
The buffer keeps its files; clear out those of finished days by the store's own rules.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.archive import filesystem_for
from ..session import prepare

TAKEN_SCHEMA = "source_partition string, seq long, message_id string, value binary"


class _Take:
    def __init__(self, source, buffer: str, batch_size: int):
        self.source, self.buffer, self.batch_size = source, buffer.rstrip("/"), batch_size

    def _take(self, partition: str) -> int:
        import pyarrow.fs as pafs
        fs, base = filesystem_for(f"{self.buffer}/{hashlib.sha1(partition.encode()).hexdigest()}")
        fs.create_dir(base, recursive=True)
        # Files are named by the last place they hold, so numbering goes on where an earlier task ended.
        stored = [f.base_name for f in fs.get_file_info(pafs.FileSelector(base)) if f.base_name.endswith(".parquet")]
        last = first = max((int(name.split(".")[0]) for name in stored), default=0)
        connection = self.source.connect(partition)
        try:
            while messages := connection.take(self.batch_size):
                n = len(messages)
                table = pa.table({
                    "source_partition": pa.array([partition] * n), "seq": pa.array(range(last + 1, last + n + 1), pa.int64()),
                    "message_id": pa.array([str(i) for i, _ in messages]), "value": pa.array([v for _, v in messages], pa.binary())})
                last += n
                name = f"{last:020d}.parquet"
                with fs.open_output_stream(f"{base}/_{name}") as out:  # readers skip names that begin with _
                    pq.write_table(table, out)
                fs.move(f"{base}/_{name}", f"{base}/{name}")
                if hasattr(connection, "landed"):
                    connection.landed()
        finally:
            connection.close()
        return last - first

    def __call__(self, batches):
        for pdf in batches:
            yield pd.DataFrame({"n": [self._take(p) for p in pdf["source_partition"]]})


def take_messages(spark: SparkSession, source, buffer: str, batch_size: int = 1000) -> int:
    """Store all that ``source`` has to give in ``buffer``, one task for each partition; how many messages."""
    prepare(spark)
    if spark.sparkContext.getConf().get("spark.speculation", "false") == "true":
        raise ValueError("two attempts of a task would share a source's messages: turn spark.speculation off")
    names = list(source.partitions())
    tasks = spark.createDataFrame(list(enumerate(names)), "task int, source_partition string")
    tasks = tasks.repartitionById(max(1, len(names)), F.col("task")).select("source_partition")
    return tasks.mapInPandas(_Take(source, buffer, batch_size), "n long").agg(F.sum("n")).first()[0] or 0


def taken_messages(spark: SparkSession, buffer: str, stream: bool = False) -> DataFrame:
    """Messages of a buffer: ``source_partition``, ``seq`` (from 1), ``message_id``, ``value``."""
    reader = (spark.readStream if stream else spark.read).schema(TAKEN_SCHEMA)
    return reader.option("recursiveFileLookup", "true").parquet(buffer)
