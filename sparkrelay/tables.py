"""Landing tables of a relay, read from a folder of Parquet files.

The capture jobs store one Parquet dataset per table, named after the table:
``kinesis_records``, ``kinesis_shards``, ``amqp_deliveries``, ``feed_frames``,
``feeds``, ``line_blobs`` and ``flows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters reach the scan.

    A table small enough to come back as fewer splits than the session has
    cores is spread round-robin over that many partitions, so per-message
    work (JSON, Python steps) does not run in one task.  Large tables already
    have many splits and are left as they are.  Filters and column pruning
    are pushed below the repartition into the scan.
    """
    prepare(spark)
    df = spark.read.parquet(table_path(folder, name))
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        df = df.repartition(target)
    return df
