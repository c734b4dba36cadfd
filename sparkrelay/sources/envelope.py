"""The message envelope every source produces.

``value`` is the message, ``source_partition`` the shard, consumer, feed or
file it came from, ``seq`` its 1-based position there and ``ts`` its time.
Order is promised only within a ``source_partition``.  Sources may add
columns (record keys, raw bytes); transforms and sinks carry them through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("value", "source_partition", "seq", "ts")


def to_envelope(df: DataFrame, value: str | Column, source_partition: str | Column,
                seq: str | Column | None = None, ts: str | Column | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Map any DataFrame to the envelope shape (the way to plug in a custom source)."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    cols = [*(F.col(k) for k in keep),
            c(source_partition).cast("string").alias("source_partition"),
            (c(seq) if seq is not None else F.lit(None)).cast("long").alias("seq"),
            (c(ts) if ts is not None else F.lit(None)).cast("timestamp").alias("ts"),
            c(value).alias("value")]
    return df.select(*cols)
