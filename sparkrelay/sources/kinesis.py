"""Kinesis records as message envelopes.

The capture job lands every record it reads in ``kinesis_records``; a capture
batch may be landed twice, so whole rows repeat.  A record is identified by
``(stream_name, shard_id, sequence_number)``.  Producer retries are new
records (new sequence numbers) and stay.

Sequence numbers are 56-digit decimal text and are ordered numerically with
:func:`sparkrelay.functions.keys.numeric_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import numeric_key
from ..functions.text import decode_utf8
from ..operators.sequence import sequence_within

RECORD_KEY = ["stream_name", "shard_id", "sequence_number"]
POSITIONS = ("TRIM_HORIZON", "LATEST")


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once, however often it was landed (repeats are whole-row copies)."""
    return records.dropDuplicates(RECORD_KEY)


def stream_records(records: DataFrame, stream_name: str,
                   shard_ids: Sequence[str] | None = None,
                   starting_position: str = "TRIM_HORIZON") -> DataFrame:
    """Distinct records of one stream, optionally of some shards only.

    ``TRIM_HORIZON`` starts at the oldest stored record; ``LATEST`` starts
    after the newest one, so a first run over stored records returns none.
    """
    if starting_position not in POSITIONS:
        raise ValueError(f"starting_position must be one of {POSITIONS}, got {starting_position!r}")
    r = records.filter(F.col("stream_name") == F.lit(stream_name))
    if shard_ids is not None:
        r = r.filter(F.col("shard_id").isin(list(shard_ids)))
    if starting_position == "LATEST":
        r = r.filter(F.col("approximate_arrival_ts") > F.current_timestamp())
    return distinct_records(r)


def with_sequence_key(records: DataFrame) -> DataFrame:
    return records.withColumn("seq_key", numeric_key(F.col("sequence_number")))


def kinesis_envelopes(records: DataFrame, stream_name: str,
                      shard_ids: Sequence[str] | None = None,
                      starting_position: str = "TRIM_HORIZON",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Envelopes of one stream: shard, exact sequence number, 1-based ``seq``, arrival time."""
    r = with_sequence_key(stream_records(records, stream_name, shard_ids, starting_position))
    r = sequence_within(r, ["shard_id"], ["seq_key"], "seq")
    return r.select(F.col("shard_id").alias("source_partition"), "sequence_number", "seq",
                    F.col("approximate_arrival_ts").alias("ts"), "partition_key",
                    decode_utf8(F.col("data")).alias("value"), *keep)
