"""Erasing the messages of given accounts from an archive of JSON lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_walk import Number, values
from ..operators.archive import numbered_lines, write_objects

SEGMENT = ["shard_id", "segment_id"]


def _strings(batches):
    for pdf in batches:
        rows = [(shard, segment, line_no, text) for shard, segment, line_no, line in pdf.itertuples(index=False, name=None)
                for text in {v for _, v in values(line) if isinstance(v, str) and not isinstance(v, Number)}]
        out = pd.DataFrame(rows, columns=[*SEGMENT, "line_no", "account"])
        yield out.assign(account=out["account"].map(lambda s: s.encode("utf-8", "replace").decode()))


def erase_accounts(spark: SparkSession, archive: str, accounts: DataFrame, cleaned: str) -> DataFrame:
    """Write the archive under ``archive`` to ``cleaned`` without messages that hold one of ``accounts``.

    A message holds an account if some string in it, at any depth, equals it; names of
    members don't count.  Lines that stay keep their bytes and order, and an object
    with none left isn't written.  The cleaned archive has its own manifest.  One row per
    object of ``archive``: its messages, how many were erased, and whether it was
    ``kept``, ``rewritten`` or ``removed``.
    """
    manifest = spark.read.parquet(f"{archive}/manifest")
    lines = numbered_lines(spark, f"{archive}/objects", manifest.select(*SEGMENT, "object"))
    place = [*SEGMENT, "line_no"]
    strings = lines.select(*place, "line").mapInPandas(_strings, "shard_id string, segment_id long, line_no long, account string")
    strings.join(accounts.select("account").distinct(), "account", "left_semi").select(*place).distinct().write.parquet(f"{cleaned}/erased")
    erased = spark.read.parquet(f"{cleaned}/erased")
    write_objects(lines.join(erased, place, "left_anti"), f"{cleaned}/objects", ["line_no"]).write.parquet(f"{cleaned}/written")
    written = spark.read.parquet(f"{cleaned}/written").select(
        F.regexp_extract("object_path", "/objects/(.*)$", 1).alias("object"), F.col("n_lines").alias("n_messages"), "n_bytes")
    manifest.drop("n_messages", "n_bytes").join(written, "object").write.partitionBy("day").parquet(f"{cleaned}/manifest")
    counts = manifest.select(*SEGMENT, F.col("n_messages").alias("n_before")).join(
        erased.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n_erased")), SEGMENT, "left").fillna(0, ["n_erased"])
    return counts.select(*SEGMENT, "n_before", "n_erased", F.when(F.col("n_erased") == 0, "kept").when(
        F.col("n_erased") == F.col("n_before"), "removed").otherwise("rewritten").alias("outcome"))
