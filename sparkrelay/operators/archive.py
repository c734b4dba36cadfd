"""Day-partitioned archives of newline-delimited messages.

Each segment of :mod:`sparkrelay.operators.rolling` becomes one object.  The
manifest names it ``folder/yyyy-MM-dd/HHmmss.nnnnnnnnn`` from its commit
time, filed under the commit day (which can be later than its messages' day).
Keys can repeat across partitions when commits coincide, so each object is
written at ``<root>/<object_key>.<partition>.<segment_id>``: the day folders
of the key, and a suffix that makes it unique.  Messages are written followed
by a newline, unescaped, so a message holding k newlines reads back as k+1
lines.

Objects are written by :func:`write_objects`: rows are routed to tasks by
segment and sorted, and each task streams every segment it holds into one
object, through ``pyarrow.fs`` (local, HDFS or S3 paths).  A local object is
written under a temporary name and renamed; an object store publishes it
whole on close.  Names depend only on the segment, so a retried task
rewrites the same objects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.text import split_lines
from ..functions.timefmt import object_key, utc_day


def with_object_keys(segments: DataFrame, folder: str, commit_col: str = "commit_ts") -> DataFrame:
    """Add ``object_key`` and ``day`` (UTC commit day) to a manifest."""
    return (segments.withColumn("object_key", object_key(folder, F.col(commit_col)))
            .withColumn("day", utc_day(F.col(commit_col))))


def object_file(object_key: str, key_cols: Sequence[str], segment_col: str) -> Column:
    """The unique relative path of a segment's object: its key, partition and segment number."""
    part = F.concat_ws("-", *[F.col(c).cast("string") for c in key_cols])
    return F.concat(F.col(object_key), F.lit("."), F.regexp_replace(part, "[^A-Za-z0-9_.=-]", "_"), F.lit("."),
                    F.col(segment_col).cast("string"))


def filesystem_for(root: str):
    """A ``pyarrow.fs`` filesystem and the path inside it.

    Takes local paths, ``file:``, ``hdfs://``, ``s3://`` and the ``s3a://`` that Hadoop calls it.
    """
    import pyarrow.fs as pafs
    if "://" in root:
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))
    return pafs.LocalFileSystem(), root[len("file:"):] if root.startswith("file:") else root


WRITTEN_SCHEMA = StructType([StructField("object_path", StringType()), StructField("n_lines", LongType()),
                             StructField("n_bytes", LongType())])


class _ObjectWriter:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batches):
        fs, base = filesystem_for(self.root)
        local = type(fs).__name__ == "LocalFileSystem"
        current, out, n, nbytes, tmp = None, None, 0, 0, None
        done = []

        def finish():
            out.close()
            if local:
                fs.move(tmp, f"{base}/{current}")
            done.append((f"{self.root}/{current}", n, nbytes))

        for pdf in batches:
            paths = pdf["object"].to_numpy()
            lines = pdf["line"].to_numpy()
            for i in range(len(pdf)):
                if paths[i] != current:
                    if current is not None:
                        finish()
                    current, n, nbytes = paths[i], 0, 0
                    final = f"{base}/{current}"
                    fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                    tmp = final + ".inprogress" if local else final
                    out = fs.open_output_stream(tmp)
                data = bytes(lines[i]) + b"\n"
                out.write(data)
                n += 1
                nbytes += len(data)
            if done:
                yield pd.DataFrame(done, columns=WRITTEN_SCHEMA.fieldNames())
                done = []
        if current is not None:
            finish()
        if done:
            yield pd.DataFrame(done, columns=WRITTEN_SCHEMA.fieldNames())


def write_objects(lines: DataFrame, root: str, order_cols: Sequence[str | Column]) -> DataFrame:
    """Write ``lines`` (``object``: relative path, ``line``: binary or string) as objects.

    Returns one row per written object (path, lines, bytes); the write
    happens when that DataFrame is computed, so compute it once.
    """
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    prep = (lines.select("object", F.col("line").cast("binary").alias("line"), *ordered)
            .repartition("object").sortWithinPartitions("object", *ordered).select("object", "line"))
    return prep.mapInPandas(_ObjectWriter(root), WRITTEN_SCHEMA)


# Messages per object when an archive has no rolling limits.
MESSAGES_PER_OBJECT = 1_000_000


def day_objects(messages: DataFrame, folder: str, day_col: str, part_col: str, id_col: str,
                per_object: int = MESSAGES_PER_OBJECT) -> DataFrame:
    """Name objects ``folder/<yyyy-MM-dd>/<partition>-<bucket>`` for an archive without rolling.

    A day of one partition is spread over ``ceil(n / per_object)`` objects by a
    hash of the message id, so no object (and no writing task) grows with the
    size of a day.  Returns ``messages`` with an ``object`` column.
    """
    counts = messages.groupBy(day_col, part_col).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select(day_col, part_col,
                            F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(per_object))).alias("_b"))
    m = messages.join(buckets, [day_col, part_col])
    safe = F.regexp_replace(F.col(part_col).cast("string"), "[^A-Za-z0-9_.=-]", "_")
    return m.withColumn("object", F.concat_ws(
        "/", F.lit(folder.rstrip("/")), F.date_format(F.col(day_col), "yyyy-MM-dd"),
        F.concat(safe, F.lit("-"), F.pmod(F.xxhash64(F.col(id_col)), F.col("_b")).cast("string")))).drop("_b")


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of written objects with their day folder, object path and size."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    path = F.col("_metadata.file_path")
    return df.select(F.to_date(F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)).alias("day"),
                     F.col("value").alias("line"), path.alias("object_path"),
                     F.col("_metadata.file_size").alias("object_size"))


def numbered_lines(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Lines of the objects that ``manifest`` lists (``object``: path under ``root``), numbered from 1.

    Each object is read whole; its size is bounded by the rolling limit and one message.
    Keeps the manifest's columns and adds ``line_no`` and ``line`` (binary).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_extract(F.url_decode("path"), r"([^/]+/[^/]+)$", 1).alias("_file"), "content"))
    listed = manifest.withColumn("_file", F.regexp_extract("object", r"([^/]+/[^/]+)$", 1))
    return (listed.join(files, "_file")
            .select(*manifest.columns, F.posexplode(split_lines(F.col("content"), keep_trailing_empty=False))
                    .alias("line_no", "line"))
            .withColumn("line_no", (F.col("line_no") + 1).cast("long")))


def readback_daily(archive: DataFrame) -> DataFrame:
    """Objects, lines and bytes (newlines included) per day folder."""
    per_object = (archive.groupBy("day", "object_path")
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.max("object_size").alias("n_bytes")))
    return (per_object.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("n_lines").cast("long").alias("n_lines"),
                 F.sum("n_bytes").cast("long").alias("n_bytes")))


def to_publish(segments: DataFrame, instant: datetime, published: DataFrame | None = None,
               key_cols: Sequence[str] = ("source_partition", "segment_id")) -> DataFrame:
    """Closed segments to publish at ``instant``: committed by then and not yet published.

    The open segment of each partition has no commit yet and is never among
    them.  ``published`` holds the keys published before; an anti join keeps
    a rerun from publishing anything twice.
    """
    due = segments.filter(F.col("commit_ts") <= F.lit(instant))
    if published is not None:
        due = due.join(published.select(*key_cols), list(key_cols), "left_anti")
    return due
