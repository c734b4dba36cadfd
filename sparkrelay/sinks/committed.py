"""File sinks written by users, on storage that all tasks share.

The user's part is a picklable ``writer(stream)`` that returns an object with
``write(message)``, given each message as a dict, and ``close()``.  Every attempt of
a task writes a file of its own, and hands its name to Spark only when
it is complete.  Spark's own commit of the table ``committed`` then decides
which files count, so a failed, repeated or lost attempt leaves nothing that a reader sees.
"""

from __future__ import annotations

import logging
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.archive import filesystem_for

log = logging.getLogger(__name__)


class _WriteFile:
    def __init__(self, folder: str, writer):
        self.folder, self.writer = folder, writer

    def __call__(self, batches):
        fs, base = filesystem_for(self.folder)
        name, n, out = uuid.uuid4().hex, 0, None
        for pdf in batches:
            for message in pdf.to_dict("records"):
                if out is None:
                    fs.create_dir(base, recursive=True)
                    stream = fs.open_output_stream(f"{base}/{name}")
                    out = self.writer(stream)
                out.write(message)
                n += 1
        if out is not None:
            out.close()
            stream.close()
            yield pd.DataFrame({"file": [name], "n_messages": [n]})


class CommittedFiles:
    """Writes tables, or the micro-batches of a stream as a ``foreachBatch`` function, under ``root``.

    A micro-batch that is repeated after a restart replaces what it committed before.
    """

    def __init__(self, root: str, writer):
        self.root, self.writer = root.rstrip("/"), writer

    def __call__(self, messages: DataFrame, batch_id: int = 0) -> None:
        (messages.mapInPandas(_WriteFile(f"{self.root}/files", self.writer), "file string, n_messages long")
         .write.mode("overwrite").parquet(f"{self.root}/committed/batch={batch_id}"))

    def committed(self, spark: SparkSession) -> DataFrame:
        """Names of the files that count, and how many messages each holds."""
        return spark.read.schema("file string, n_messages long, batch long").parquet(f"{self.root}/committed")

    def n_sent(self, spark: SparkSession) -> int:
        """Messages committed by all runs so far."""
        return self.committed(spark).agg(F.sum("n_messages")).first()[0] or 0

    def only_committed(self, rows: DataFrame) -> DataFrame:
        """Rows read from the folder ``files`` that stand in committed files."""
        names = self.committed(rows.sparkSession).select(F.col("file").alias("_file"))
        return rows.withColumn("_file", F.col("_metadata.file_name")).join(names, "_file", "left_semi").drop("_file")
