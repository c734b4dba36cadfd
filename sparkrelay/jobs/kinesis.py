"""Jobs over the Kinesis landing table (``kinesis_records`` + ``kinesis_shards``).

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
the landing tables, and returns a DataFrame.  Jobs that write (archives,
exports, sinks) put their output under a fresh folder of
``spark.checkpoint.dir`` unless a folder is given.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.keys import numeric_key
from ..functions.text import decode_utf8
from ..functions.timefmt import object_key
from ..operators import reports, shards
from ..operators.archive import (day_objects, numbered_lines, read_objects, readback_daily, to_publish, with_object_keys,
                                 write_objects)
from ..operators.dedup import exactly_once, merge_landings, retry_marks
from ..operators.rolling import RollLimits, roll, roll_by_window
from ..plans.compaction import compact_days
from ..plans.erasure import erase_accounts
from ..plans.archive import ArchiveSpec, plan_archive, read_archive, write_archive
from ..plans.transform import ColumnTransformer, JsonAppend, apply_transform
from ..session import new_work_dir
from ..sinks.amqp import RabbitMQSink
from ..sinks.base import Sink, run_delivery
from ..sinks.kinesis import KinesisSink
from ..sinks.lines import read_lines, write_lines
from ..sinks.recording import Recorder
from ..sources.kinesis import distinct_records, kinesis_envelopes, stream_records, with_sequence_key
from ..tables import read_table

TELEMETRY = "telemetry-ingest"
AUDIT = "audit-trail"

# Archive settings of the two stream flows.
TELEMETRY_FOLDER = "telemetry/raw"
TELEMETRY_FIELDS = {"archived_by": '"relay-7"', "schema_v": "2"}
TELEMETRY_LIMITS = RollLimits(4 * 1024 * 1024, timedelta(minutes=5))
AUDIT_FOLDER = "audit/"
AUDIT_FIELDS = {"retention": '{"days":400,"legal_hold":false}'}
AUDIT_LIMITS = RollLimits(16 * 1024 * 1024, timedelta(minutes=60))

# Limits of the rolling reports (small enough to cut often on telemetry).
REPORT_LIMITS = RollLimits(2048, timedelta(minutes=60))
PUBLISH_AT = datetime(2024, 6, 15, tzinfo=timezone.utc)

# Archives the payload bytes unchanged (no JSON step).
RAW_PAYLOAD = ColumnTransformer(lambda p: (p.cast("string"), F.lit(None).cast("string")))


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "kinesis_records")


def shard_map(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "kinesis_shards")


def messages(spark: SparkSession, tables: str, stream: str = TELEMETRY) -> DataFrame:
    """Distinct records of a stream with numeric order key and written size (payload + newline)."""
    r = with_sequence_key(stream_records(records(spark, tables), stream))
    return r.withColumn("bytes", F.octet_length("data").cast("long") + 1)


# ---- sources and JSON -------------------------------------------------------

def kinesis_source(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes of every shard of the telemetry stream, from the oldest record."""
    return kinesis_envelopes(records(spark, tables), TELEMETRY)


def json_invalid_policy(spark: SparkSession, tables: str, mode: str = "quarantine",
                        quarantine: str | None = None) -> DataFrame:
    """Per record: ``ok`` with the parsed object, or ``quarantined`` (value NULL).

    Quarantined records are written to the new folder ``quarantine`` with their
    original bytes and the reason.  ``null_literal`` writes the text ``null`` for invalid records; ``fail``
    stops the job at the first one.
    """
    m = messages(spark, tables)
    obj = J.parse_object_bytes(F.col("data"))
    ok = obj.isNotNull()
    value = J.to_text(obj)
    if mode == "null_literal":
        value = F.when(ok, value).otherwise(F.lit("null"))
    elif mode == "fail":
        value = F.when(ok, value).otherwise(F.raise_error(F.lit("invalid JSON object message")))
    elif mode == "quarantine":
        rejected = apply_transform(m, "data", JsonAppend({}), mode).quarantined
        (rejected.select("shard_id", "sequence_number", "data", "reason")
         .write.parquet(quarantine or new_work_dir(spark, "invalid-json")))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return m.select("shard_id", "sequence_number",
                    F.when(ok, F.lit("ok")).otherwise(F.lit("quarantined")).alias("outcome"),
                    value.alias("value"))


def json_append_const(spark: SparkSession, tables: str) -> DataFrame:
    """Valid objects with ``archived_by`` and ``schema_v`` set."""
    t = apply_transform(messages(spark, tables), "data", JsonAppend(TELEMETRY_FIELDS), "quarantine")
    return t.delivered.select("shard_id", "sequence_number", "value")


def json_html_escape(spark: SparkSession, tables: str) -> DataFrame:
    """Valid objects re-serialised with <, >, &, U+2028 and U+2029 escaped."""
    t = apply_transform(messages(spark, tables), "data", JsonAppend({}, escape_html=True), "quarantine")
    return t.delivered.select("shard_id", "sequence_number", "value")


def flow_transform(spark: SparkSession, tables: str) -> DataFrame:
    """The audit retention append, one output per record; value NULL when it failed."""
    m = messages(spark, tables, AUDIT)
    value, error = JsonAppend(AUDIT_FIELDS).apply(F.col("data"))
    return m.select("shard_id", "sequence_number", error.isNotNull().alias("failed"),
                    F.when(error.isNull(), value).alias("value"))


def ordered_flow_per_partition(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Deliver envelopes so each shard's messages reach the sink in ``seq`` order.

    Each source partition goes to one task, sorted by ``seq``; the sink (a
    recording client) notes the position at which it received each message.
    """
    out = out or new_work_dir(spark, "ordered-flow")
    env = kinesis_envelopes(records(spark, tables), TELEMETRY)
    ordered = env.repartition("source_partition").sortWithinPartitions("source_partition", "seq")
    sink = Sink("table", {"value": F.col("value")}, Recorder(out, position_by="source_partition"))
    run_delivery(ordered, sink, ["source_partition", "seq"], out + "-outcomes", "fail")
    got = spark.read.parquet(out)
    return got.select("source_partition", "seq", "received_pos", "value")


# ---- rolling and archive ------------------------------------------------------

def roll_by_size(spark: SparkSession, tables: str, max_bytes: int = 2048) -> DataFrame:
    r = roll(messages(spark, tables), ["shard_id"], ["seq_key"], "sequence_number",
             "approximate_arrival_ts", "bytes", RollLimits(max_bytes, None))
    return r.segments.select("shard_id", "segment_id", "n_messages", "n_bytes",
                             F.col("first_id").alias("first_sequence"), F.col("last_id").alias("last_sequence"))


def roll_by_time(spark: SparkSession, tables: str, minutes: int = 60) -> DataFrame:
    w = roll_by_window(messages(spark, tables), ["shard_id"], "approximate_arrival_ts", "bytes",
                       timedelta(minutes=minutes))
    return w.select("shard_id", "window_start", "commit_ts", "n_messages", "n_bytes",
                    object_key(TELEMETRY_FOLDER, F.col("commit_ts")).alias("object_key"))


def _report_segments(spark: SparkSession, tables: str) -> DataFrame:
    return roll(messages(spark, tables), ["shard_id"], ["seq_key"], "sequence_number",
                "approximate_arrival_ts", "bytes", REPORT_LIMITS).segments


def roll_by_size_or_time(spark: SparkSession, tables: str) -> DataFrame:
    s = _report_segments(spark, tables)
    return s.select("shard_id", "segment_id", "n_messages", "n_bytes", "commit_ts", "reason",
                    F.col("first_id").alias("first_sequence"), F.col("last_id").alias("last_sequence"))


def archive_hot_shard_rolling(spark: SparkSession, tables: str, stream: str = "store-clicks",
                              chunks: int | None = None) -> DataFrame:
    """Segments of a stream whose busiest shard never pauses, at 8 KB or 5 minutes; no task rolls all of a shard."""
    bursts = with_sequence_key(stream_records(read_table(spark, tables, "burst_records"), stream))
    bursts = bursts.withColumn("bytes", F.octet_length("data").cast("long") + 1)
    s = roll(bursts, ["shard_id"], ["seq_key"], "sequence_number", "approximate_arrival_ts", "bytes",
             RollLimits(8192, timedelta(minutes=5)), max_partition_rows=0, chunks=chunks).segments
    return s.select("shard_id", "segment_id", "n_messages", "n_bytes", "commit_ts", "reason",
                    F.col("first_id").alias("first_sequence"), F.col("last_id").alias("last_sequence"))


def archive_object_keys(spark: SparkSession, tables: str) -> DataFrame:
    s = with_object_keys(_report_segments(spark, tables), TELEMETRY_FOLDER + "/")
    return s.select("shard_id", "segment_id", "day", "object_key")


def archive_publish(spark: SparkSession, tables: str, instant: datetime = PUBLISH_AT,
                    published_path: str | None = None) -> DataFrame:
    """Segments published at ``instant``.

    They are added to the published set in ``published_path`` (a fresh folder by
    default); a later call on the same set publishes only what is new.
    """
    published_path = published_path or new_work_dir(spark, "published")
    s = with_object_keys(_report_segments(spark, tables), TELEMETRY_FOLDER)
    s = s.withColumnRenamed("shard_id", "source_partition")
    published = None
    try:
        published = spark.read.parquet(published_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable set must not count as an empty one
    due = to_publish(s, instant, published)
    # A cached plan would be worked out again once the published set has grown, and come out empty.
    due = due.select("source_partition", "segment_id", "object_key", "n_messages").checkpoint()
    due.write.mode("append").parquet(published_path)
    return due.select(F.col("source_partition").alias("shard_id"), "segment_id", "object_key", "n_messages")


def archive_readback_daily(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Archive the raw telemetry payloads, then count objects, lines and bytes per day folder."""
    root = root or new_work_dir(spark, "archive-readback")
    m = messages(spark, tables)
    spec = ArchiveSpec(TELEMETRY_FOLDER, REPORT_LIMITS, transformer=RAW_PAYLOAD)
    run = plan_archive(m, spec, ["shard_id"], ["seq_key"], "sequence_number", "data",
                       "approximate_arrival_ts", with_labels=True)
    write_archive(run, root, ["shard_id"], "sequence_number", [numeric_key(F.col("sequence_number"))])
    return readback_daily(read_archive(spark, root)).select(
        "day", "n_objects", "n_lines", "n_bytes")


def lossless_archive(spark: SparkSession, tables: str, root: str, streams=(TELEMETRY, AUDIT)) -> DataFrame:
    """Write distinct records as Parquet partitioned by arrival day; reruns replace, never add."""
    r = distinct_records(records(spark, tables).filter(F.col("stream_name").isin(list(streams))))
    out = r.select("stream_name", "shard_id", "sequence_number",
                   F.to_date("approximate_arrival_ts").alias("day"), "partition_key", "data")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(root))
    return spark.read.parquet(root).select("stream_name", "shard_id", "sequence_number", "day",
                                           "partition_key", "data")


def archive_parquet_lossless(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "lossless")
    return lossless_archive(spark, tables, root)


def archive_reconcile(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Per shard: source records, archived rows, missing and duplicated records."""
    root = root or new_work_dir(spark, "lossless")
    archived = lossless_archive(spark, tables, root, streams=(TELEMETRY,))
    return reconcile(stream_records(records(spark, tables), TELEMETRY), archived)


def reconcile(source: DataFrame, archived: DataFrame) -> DataFrame:
    key = ["shard_id", "sequence_number"]
    a = archived.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    s = source.select(*key).withColumn("_src", F.lit(1))
    j = s.join(a, key, "full")
    return (j.groupBy("shard_id")
            .agg(F.count("_src").alias("n_source"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_archived"),
                 F.count(F.when(F.col("_n").isNull(), 1)).alias("n_missing"),
                 F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("long")
                 .alias("n_duplicated")))


def archive_line_split_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.line_split_report(messages(spark, tables))


def _stream_archive(spark, tables, stream, spec, root, write=True, arrival_range=None):
    m = messages(spark, tables, stream)
    if arrival_range is not None:
        lo, hi = arrival_range
        m = m.filter((F.col("approximate_arrival_ts") >= F.lit(lo)) & (F.col("approximate_arrival_ts") < F.lit(hi)))
    run = plan_archive(m, spec, ["shard_id"], ["seq_key"], "sequence_number", "data",
                       "approximate_arrival_ts", with_labels=write)
    if write:
        write_archive(run, root, ["shard_id"], "sequence_number", [numeric_key(F.col("sequence_number"))])
    return run


def kinesis_archive(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Telemetry archive: append two fields, roll at 4 MB or 5 minutes, manifest and quarantine."""
    root = root or new_work_dir(spark, "telemetry-archive")
    run = _stream_archive(spark, tables, TELEMETRY, ArchiveSpec(TELEMETRY_FOLDER, TELEMETRY_LIMITS, TELEMETRY_FIELDS),
                          root)
    return run.manifest.select("shard_id", "segment_id", "n_messages", "n_bytes", "commit_ts", "reason", "object_key")


def archive_replay_to_kinesis(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Put every line of the telemetry archive on its stream again, to refill a lost stream.

    Lines are read from the archive's objects and put in order per shard,
    keyed by their device; the run's totals are logged.  One row per put.
    """
    from .lines import device_key
    root = root or new_work_dir(spark, "telemetry-replay")
    kinesis_archive(spark, tables, f"{root}/archive")
    manifest = spark.read.parquet(f"{root}/archive/manifest").select("shard_id", "segment_id", "object")
    lines = numbered_lines(spark, f"{root}/archive/objects", manifest).repartition("shard_id")
    place = ["shard_id", "segment_id", "line_no"]
    sink = KinesisSink(TELEMETRY, device_key(F.col("line")), F.col("line"), Recorder(f"{root}/puts"))
    run_delivery(lines.sortWithinPartitions(*place), sink, place, f"{root}/outcomes", "fail")
    return spark.read.parquet(f"{root}/puts").select(*place, "stream_name", "partition_key",
                                                     F.col("data").cast("string").alias("data"))


def archive_compact_days(spark: SparkSession, tables: str, root: str | None = None,
                         min_bytes: int = 8192) -> DataFrame:
    """Archive raw telemetry payloads, then merge each day folder's small objects.

    A merged object takes whole objects of a shard and day, in order, until it
    holds ``min_bytes``.  The compacted archive is its own manifest with new
    objects; the originals stay in storage, unlisted by it.
    """
    root = root or new_work_dir(spark, "archive-compaction")
    spec = ArchiveSpec(TELEMETRY_FOLDER, REPORT_LIMITS, transformer=RAW_PAYLOAD)
    _stream_archive(spark, tables, TELEMETRY, spec, f"{root}/archive")
    manifest = spark.read.parquet(f"{root}/archive/manifest")
    return compact_days(spark, f"{root}/archive/objects", manifest, f"{root}/compacted", min_bytes)


def audit_archive(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Audit archive: append the retention object, roll at 16 MB or 60 minutes under ``audit``."""
    root = root or new_work_dir(spark, "audit-archive")
    run = _stream_archive(spark, tables, AUDIT, ArchiveSpec(AUDIT_FOLDER, AUDIT_LIMITS, AUDIT_FIELDS), root)
    return run.manifest.select("shard_id", "segment_id", "n_messages", "commit_ts", "reason", "object_key")


def archive_erase_accounts(spark: SparkSession, tables: str, root: str | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """Archive the audit trail, then erase all messages that hold one of ``accounts`` (column ``account``).

    By default the accounts are the trail's partition keys that end in 3, a stand-in for erasure
    requests.  The cleaned archive lies under ``root/cleaned``; one row per object of the original.
    """
    root = root or new_work_dir(spark, "audit-erasure")
    audit_archive(spark, tables, f"{root}/archive")
    if accounts is None:
        trail = records(spark, tables).filter(F.col("stream_name") == AUDIT)
        accounts = trail.filter(F.col("partition_key").endswith("3")).select(F.col("partition_key").alias("account"))
    return erase_accounts(spark, f"{root}/archive", accounts, f"{root}/cleaned")


BACKFILL_FROM = datetime(2024, 6, 3, tzinfo=timezone.utc)
BACKFILL_TO = datetime(2024, 6, 10, tzinfo=timezone.utc)


def archive_backfill(spark: SparkSession, tables: str, root: str | None = None,
                     start: datetime = BACKFILL_FROM, end: datetime = BACKFILL_TO) -> DataFrame:
    """Rebuild both streams' archive objects for ``[start, end)``, replacing only those days."""
    root = root or new_work_dir(spark, "backfill")
    out = []
    for stream, spec in ((TELEMETRY, ArchiveSpec(TELEMETRY_FOLDER, TELEMETRY_LIMITS, TELEMETRY_FIELDS)),
                         (AUDIT, ArchiveSpec(AUDIT_FOLDER, AUDIT_LIMITS, AUDIT_FIELDS))):
        run = _stream_archive(spark, tables, stream, spec, f"{root}/{stream}", arrival_range=(start, end))
        out.append(run.manifest.select(F.lit(stream).alias("stream_name"), "shard_id", "segment_id", "n_messages",
                                       "commit_ts", "reason", "object_key"))
    return out[0].unionByName(out[1])


def archive_sink(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Audit payloads written as lines into ``audit/<yyyy-MM-dd>/`` objects (no rolling) and read back."""
    root = root or new_work_dir(spark, "audit-lines")
    m = messages(spark, tables, AUDIT).withColumn("day", F.to_date("approximate_arrival_ts"))
    named = day_objects(m, "audit", "day", "shard_id", "sequence_number").withColumn("line", F.col("data"))
    write_objects(named, root, [numeric_key(F.col("sequence_number"))]).write.mode("overwrite").parquet(
        f"{root}-written")
    back = read_objects(spark, f"{root}/audit")
    return back.select("day", "line")


def rabbitmq_sink(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish each audit record to exchange ``audit`` with key ``audit.write``; what the broker got."""
    out = out or new_work_dir(spark, "amqp-received")
    m = messages(spark, tables, AUDIT)
    sink = RabbitMQSink("audit", "audit.write", F.col("data"), Recorder(out))
    run_delivery(m, sink, ["shard_id", "sequence_number"], out + "-outcomes", "fail")
    return spark.read.parquet(out).select("shard_id", "sequence_number", "exchange", "routing_key", "content_type",
                                          "mandatory", "immediate", "body")


def kinesis_consume_to_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Consume every telemetry shard from its oldest record into newline-terminated text files.

    Runs as a stream (``relay_kinesis``) with progress in the checkpoint, so
    a restart neither loses nor repeats lines; within a shard lines are
    written in sequence order and child shards after their parents.  One row
    per line read back from the files: its record, 1-based line number and text.
    """
    from .streams import export_lines
    lines = export_lines(spark, tables, out or new_work_dir(spark, "exports"))
    return lines.select(F.col("source_partition").alias("shard_id"), "sequence_number", F.col("line_no").cast("int").alias("line_no"),
                        decode_utf8(F.col("line")).alias("line"))


# ---- landing table checks and reports ----------------------------------------

def landing_validation(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Counts of each landed shard; its invalid records go to the new folder ``quarantine``."""
    report, invalid = shards.landing_validation(records(spark, tables), shard_map(spark, tables))
    invalid.write.parquet(quarantine or new_work_dir(spark, "invalid-landings"))
    return report


def landing_exactly_once(spark: SparkSession, tables: str, out: str | None = None,
                         earlier: str | None = None) -> DataFrame:
    """One row per record, written to the new folder ``out``.

    ``earlier`` is the folder of a run over landings that came before these;
    its records are merged in, and their landings are added up.
    """
    out = out or new_work_dir(spark, "landed-once")
    landed = records(spark, tables)
    once = merge_landings(spark.read.parquet(earlier), landed) if earlier else exactly_once(landed)
    once.write.parquet(out)
    return spark.read.parquet(out)


def kinesis_shard_lineage_order(spark: SparkSession, tables: str) -> DataFrame:
    return shards.lineage_order(records(spark, tables), shard_map(spark, tables))


def kinesis_hash_routing_check(spark: SparkSession, tables: str) -> DataFrame:
    return shards.hash_routing_check(records(spark, tables), shard_map(spark, tables))


def kinesis_checkpoint_positions(spark: SparkSession, tables: str) -> DataFrame:
    return shards.checkpoint_positions(records(spark, tables), shard_map(spark, tables))


def kinesis_reshard_plan(spark: SparkSession, tables: str, stream: str = "store-clicks", n_shards: int = 16) -> DataFrame:
    """Hash-key ranges that would spread the bytes of a load test evenly over ``n_shards`` shards."""
    return shards.balanced_ranges(stream_records(read_table(spark, tables, "burst_records"), stream), n_shards)


def kinesis_retry_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return retry_marks(distinct_records(records(spark, tables)))


def landing_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.latency_quantiles(records(spark, tables))


def partition_key_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    return reports.key_cardinality(records(spark, tables))


def hot_partition_keys(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hot_keys(distinct_records(records(spark, tables).select(
        "stream_name", "shard_id", "sequence_number", "partition_key")))


def late_landing_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_landings(records(spark, tables))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

LANDING_VALIDATION_SQL = """
WITH per_record AS (
  SELECT stream_name, shard_id, sequence_number, count(*) AS n
  FROM kinesis_records GROUP BY stream_name, shard_id, sequence_number),
checked AS (
  SELECT p.*, s.shard_id IS NOT NULL AS known, s.starting_sequence, s.ending_sequence
  FROM per_record p LEFT JOIN kinesis_shards s
    ON p.stream_name = s.stream_name AND p.shard_id = s.shard_id)
SELECT stream_name, shard_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_records,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE NOT known
         OR NOT regexp_full_match(sequence_number, '[0-9]+')
         OR lpad(sequence_number, 100, '0') < lpad(starting_sequence, 100, '0')
         OR (ending_sequence IS NOT NULL
             AND lpad(sequence_number, 100, '0') >= lpad(ending_sequence, 100, '0'))) AS n_invalid
FROM checked GROUP BY stream_name, shard_id
"""

HOT_PARTITION_KEYS_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key FROM kinesis_records),
c AS (SELECT stream_name, partition_key, count(*) AS n_records FROM r GROUP BY stream_name, partition_key),
t AS (SELECT stream_name, count(*) AS total FROM r GROUP BY stream_name),
k AS (SELECT *, row_number() OVER (PARTITION BY stream_name ORDER BY n_records DESC, partition_key) AS rk FROM c)
SELECT k.stream_name, CAST(rk AS INTEGER) AS rank, partition_key, n_records, n_records / total AS share
FROM k JOIN t ON k.stream_name = t.stream_name WHERE rk <= 5
"""

LATE_LANDING_REPORT_SQL = """
WITH r AS (
  SELECT stream_name, shard_id, sequence_number,
         min(approximate_arrival_ts) AS arrival, min(landed_ts) AS landed
  FROM kinesis_records GROUP BY stream_name, shard_id, sequence_number)
SELECT stream_name, CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (WHERE epoch_us(landed) - epoch_us(arrival) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(landed) - epoch_us(arrival)) / 1000000) AS BIGINT) AS max_delay_s
FROM r GROUP BY ALL
"""

KINESIS_CHECKPOINT_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM kinesis_records),
a AS (SELECT stream_name, shard_id, count(*) AS n,
             arg_max(sequence_number, lpad(sequence_number, 100, '0')) AS last_sequence
      FROM r GROUP BY stream_name, shard_id)
SELECT s.stream_name, s.shard_id, coalesce(a.n, 0) AS n_records, a.last_sequence,
       s.ending_sequence IS NOT NULL AS finished
FROM kinesis_shards s LEFT JOIN a ON s.stream_name = a.stream_name AND s.shard_id = a.shard_id
"""

ROLL_BY_TIME_SQL = """
WITH r AS (
  SELECT DISTINCT shard_id, sequence_number, approximate_arrival_ts AS ts, octet_length(data) + 1 AS b
  FROM kinesis_records WHERE stream_name = 'telemetry-ingest'),
w AS (SELECT shard_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, b FROM r)
SELECT shard_id, window_start, window_start + INTERVAL 1 HOUR AS commit_ts, count(*) AS n_messages,
       CAST(sum(b) AS BIGINT) AS n_bytes,
       'telemetry/raw/' || strftime((window_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%Y-%m-%d/%H%M%S')
         || '.000000000' AS object_key
FROM w GROUP BY shard_id, window_start
"""


# Size-or-time rolling as a recursive CTE: one message per shard per step,
# carrying the open segment's id, count, bytes and t0 (microseconds).
ROLLING_SQL_TEMPLATE = """
WITH RECURSIVE msgs AS (
  SELECT shard_id, sequence_number, epoch_us(approximate_arrival_ts) AS t, octet_length(data) + 1 AS b,
         row_number() OVER (PARTITION BY shard_id
                            ORDER BY length(ltrim(sequence_number, '0')), ltrim(sequence_number, '0')) AS rn
  FROM (SELECT DISTINCT shard_id, sequence_number, approximate_arrival_ts, data
        FROM kinesis_records WHERE stream_name = '{stream}')),
steps AS (
  -- state after each message: seg (open segment id), n, nb, t0; and what the message closed
  SELECT shard_id, rn, t, b, sequence_number,
         0 AS msg_seg, FALSE AS closed_prev, NULL::BIGINT AS prev_commit,
         (b >= {S}) OR (t >= t + {D}) AS closed_own,
         CASE WHEN b >= {S} THEN 'size' WHEN t >= t + {D} THEN 'idle' END AS own_reason,
         CASE WHEN b >= {S} THEN 1 ELSE 0 END AS seg,
         CASE WHEN b >= {S} THEN 0 ELSE 1 END AS n,
         CASE WHEN b >= {S} THEN 0 ELSE b END AS nb,
         t AS t0
  FROM msgs WHERE rn = 1
  UNION ALL
  SELECT m.shard_id, m.rn, m.t, m.b, m.sequence_number,
         x.seg1 AS msg_seg, x.tc AS closed_prev, CASE WHEN x.tc THEN s.t0 + {D} END AS prev_commit,
         x.sc OR x.ic AS closed_own,
         CASE WHEN x.sc THEN 'size' WHEN x.ic THEN 'idle' END AS own_reason,
         CASE WHEN x.sc OR x.ic THEN x.seg1 + 1 ELSE x.seg1 END AS seg,
         CASE WHEN x.sc OR x.ic THEN 0 ELSE x.n1 + 1 END AS n,
         CASE WHEN x.sc OR x.ic THEN 0 ELSE x.nb1 + m.b END AS nb,
         CASE WHEN x.sc OR x.ic THEN m.t ELSE x.t01 END AS t0
  FROM steps s
  JOIN msgs m ON m.shard_id = s.shard_id AND m.rn = s.rn + 1
  CROSS JOIN LATERAL (
    SELECT tc, seg1, t01, n1, nb1,
           nb1 + m.b >= {S} AS sc,
           NOT (nb1 + m.b >= {S}) AND m.t >= t01 + {D} AS ic
    FROM (SELECT s.n > 0 AND m.t >= s.t0 + {D} AS tc) a,
    LATERAL (SELECT CASE WHEN tc THEN s.seg + 1 ELSE s.seg END AS seg1,
                    CASE WHEN tc THEN s.t0 + {D} ELSE s.t0 END AS t01,
                    CASE WHEN tc THEN 0 ELSE s.n END AS n1,
                    CASE WHEN tc THEN 0 ELSE s.nb END AS nb1) c
  ) x),
segs AS (
  SELECT shard_id, msg_seg AS segment_id, count(*) AS n_messages, CAST(sum(b) AS BIGINT) AS n_bytes,
         arg_min(sequence_number, rn) AS first_sequence, arg_max(sequence_number, rn) AS last_sequence,
         max(rn) AS last_rn
  FROM steps GROUP BY shard_id, msg_seg),
ends AS (
  SELECT g.*, l.closed_own, l.own_reason, l.t AS last_t, nx.prev_commit
  FROM segs g
  JOIN steps l ON l.shard_id = g.shard_id AND l.rn = g.last_rn
  LEFT JOIN steps nx ON nx.shard_id = g.shard_id AND nx.rn = g.last_rn + 1)
SELECT shard_id, segment_id, n_messages, n_bytes,
       make_timestamptz(CASE WHEN closed_own THEN last_t WHEN prev_commit IS NOT NULL THEN prev_commit ELSE last_t END)
         AS commit_ts,
       CASE WHEN closed_own THEN own_reason WHEN prev_commit IS NOT NULL THEN 'time' ELSE 'flush' END AS reason,
       first_sequence, last_sequence
FROM ends
"""


def rolling_sql(stream: str, max_bytes: int, max_age_us: int) -> str:
    return ROLLING_SQL_TEMPLATE.format(stream=stream, S=max_bytes, D=max_age_us)


ROLL_BY_SIZE_OR_TIME_SQL = rolling_sql(TELEMETRY, 2048, 3_600_000_000)

# No duration: a limit no gap reaches.
ROLL_BY_SIZE_SQL = ("SELECT shard_id, segment_id, n_messages, n_bytes, first_sequence, last_sequence FROM ("
                    + rolling_sql(TELEMETRY, 2048, 10**18) + ")")

ARCHIVE_OBJECT_KEYS_SQL = (
    "SELECT shard_id, segment_id, CAST(commit_ts AT TIME ZONE 'UTC' AS DATE) AS day, "
    "'telemetry/raw/' || strftime(commit_ts AT TIME ZONE 'UTC', '%Y-%m-%d/%H%M%S.%f') || '000' AS object_key "
    "FROM (" + ROLL_BY_SIZE_OR_TIME_SQL + ")")

ARCHIVE_PUBLISH_SQL = (
    "SELECT shard_id, segment_id, object_key, n_messages FROM (SELECT k.*, r.n_messages, r.commit_ts FROM ("
    + ARCHIVE_OBJECT_KEYS_SQL + ") k JOIN (" + ROLL_BY_SIZE_OR_TIME_SQL + ") r USING (shard_id, segment_id)) "
    "WHERE commit_ts <= TIMESTAMPTZ '2024-06-15 00:00:00+00'")

LANDING_EXACTLY_ONCE_SQL = """
SELECT stream_name, shard_id, sequence_number, any_value(approximate_arrival_ts) AS approximate_arrival_ts,
       any_value(partition_key) AS partition_key, any_value(data) AS data,
       any_value(encryption_type) AS encryption_type, any_value(landed_ts) AS landed_ts, count(*) AS n_landings
FROM kinesis_records GROUP BY stream_name, shard_id, sequence_number
"""

KINESIS_RETRY_DEDUP_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data, approximate_arrival_ts
           FROM kinesis_records),
o AS (SELECT *, lag(epoch_ms(approximate_arrival_ts)) OVER (
        PARTITION BY stream_name, partition_key, data
        ORDER BY approximate_arrival_ts, length(ltrim(sequence_number, '0')), ltrim(sequence_number, '0')) AS prev_ms
      FROM r)
SELECT stream_name, shard_id, sequence_number,
       coalesce(epoch_ms(approximate_arrival_ts) - prev_ms <= 1000, false) AS is_retry
FROM o
"""
