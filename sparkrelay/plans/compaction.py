"""Merging an archive's small objects into fewer, larger ones.

Within a shard and day folder, whole objects are joined in segment order until
a merged object holds the wanted bytes.  That is the size rule of
:mod:`sparkrelay.operators.rolling`, with objects in place of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.archive import numbered_lines, write_objects
from ..operators.rolling import RollLimits, roll


def compact_days(spark: SparkSession, objects: str, manifest: DataFrame, root: str, min_bytes: int) -> DataFrame:
    """Write merged objects under ``root/objects``, then the manifest that lists them.

    ``manifest`` lists the originals (``shard_id``, ``segment_id``, ``day``,
    ``n_bytes``, ``commit_ts``, ``object``) under ``objects``.  A reader moves to
    the merged archive by reading its manifest, which is written last.
    """
    group = ["shard_id", "day"]
    rolled = roll(manifest, group, ["segment_id"], "segment_id", "commit_ts", "n_bytes",
                  RollLimits(min_bytes, None), with_labels=True)
    place = rolled.labels.select(*group, F.col("segment_id").alias("merged_no"),
                                 F.col("message_id").alias("segment_id"))
    folder = F.regexp_extract("object", "^(.*)/[^/]+$", 1)
    originals = manifest.select(*group, "segment_id", "object", folder.alias("folder")).join(place, [*group, "segment_id"])
    safe = F.regexp_replace("shard_id", "[^A-Za-z0-9_.=-]", "_")
    merged_object = F.concat(F.col("folder"), F.lit("/merged."), safe, F.lit("."), F.col("merged_no").cast("string"))
    lines = numbered_lines(spark, objects, originals).withColumn("object", merged_object)
    write_objects(lines, f"{root}/objects", ["segment_id", "line_no"]).write.mode("overwrite").parquet(f"{root}/written")
    written = spark.read.parquet(f"{root}/written").select(
        F.regexp_extract("object_path", "/objects/(.*)$", 1).alias("object"), "n_lines", "n_bytes")
    merged = (originals.withColumn("object", merged_object).groupBy(*group, "merged_no", "object")
              .agg(F.count(F.lit(1)).alias("n_objects"), F.min("segment_id").alias("first_segment_id")))
    merged.join(written, "object").write.mode("overwrite").parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest").select(
        *group, "merged_no", "n_objects", "first_segment_id", "n_lines", "n_bytes")
