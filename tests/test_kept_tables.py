"""Jobs keep what they reject, publish and count, not only what they return."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sparkrelay.jobs import kinesis


def keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_invalid_json_is_kept_with_its_bytes(spark, odd, tmp_path):
    out = kinesis.json_invalid_policy(spark, odd, quarantine=f"{tmp_path}/q")
    kept = spark.read.parquet(f"{tmp_path}/q")
    ident = ("shard_id", "sequence_number")
    assert keys(kept, *ident) == keys(out.filter("outcome = 'quarantined'"), *ident) != []
    assert kept.filter("reason is null").isEmpty()
    landed = kinesis.messages(spark, odd).select(*ident, "data")
    assert kept.select(*ident, "data").exceptAll(landed).isEmpty()


def test_invalid_landings_are_kept(spark, odd, tmp_path):
    report = kinesis.landing_validation(spark, odd, quarantine=f"{tmp_path}/q")
    assert spark.read.parquet(f"{tmp_path}/q").count() == report.agg(F.sum("n_invalid")).first()[0]


def test_clean_records_merge_with_an_earlier_table(spark, sf001, tmp_path):
    once = kinesis.landing_exactly_once(spark, sf001, out=f"{tmp_path}/first")
    merged = kinesis.landing_exactly_once(spark, sf001, out=f"{tmp_path}/second", earlier=f"{tmp_path}/first")
    key = ("stream_name", "shard_id", "sequence_number")
    assert keys(merged, *key, "n_landings") == keys(once.withColumn("n_landings", F.col("n_landings") * 2),
                                                    *key, "n_landings")


def test_later_publication_adds_only_new_segments(spark, sf001, tmp_path):
    instant = datetime(2024, 6, 10, tzinfo=timezone.utc)
    runs = [keys(kinesis.archive_publish(spark, sf001, t, f"{tmp_path}/published"), "shard_id", "segment_id")
            for t in (instant, instant, instant + timedelta(days=5))]
    assert runs[0] and not runs[1] and runs[2]
    fresh = kinesis.archive_publish(spark, sf001, instant + timedelta(days=5))
    assert sorted(runs[0] + runs[2]) == keys(fresh, "shard_id", "segment_id")
