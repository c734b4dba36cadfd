"""Reading corpus tables, and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir, prepare

#: Texts are handed to Python in Arrow batches of about this many bytes, so a
#: task's memory does not depend on how long its texts are.
BATCH_BYTES = 8 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``pages`` ...) of a folder."""
    prepare(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, name: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    Cuts the plan: later steps read files that outlive any executor instead of
    repeating the work.  Each value of the columns ``folders`` has a folder.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path, partitionBy=list(folders) or None)
    return spark.read.schema(df.schema).parquet(path)
