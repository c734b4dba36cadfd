import tempfile

import pytest
from pyspark.sql import functions as F

from sparkrelay.plans.transform import PythonTransformer, apply_transform


def upper_or_fail(p):
    text = p.cast("string")
    bad = text == F.lit("m2")
    return F.when(~bad, F.upper(text)).otherwise(F.lit("")), F.when(bad, F.lit("cannot transform"))


def reject_m4(row):
    return "rejected" if row.value == "M4" else None


def test_python_transformer(spark):
    def shout(s):
        if len(s) > 3:
            raise ValueError("too long")
        return s.upper()
    df = spark.createDataFrame([(b"ab",), (b"abcd",)], "p binary")
    rows = sorted(apply_transform(df, "p", PythonTransformer(shout), "forward").delivered.collect(),
                  key=lambda r: bytes(r.p))
    assert [(r.value, r.failed) for r in rows] == [("AB", False), ("", True)]


def test_ordered_delivery(spark, sf01):
    from sparkrelay.jobs.kinesis import ordered_flow_per_partition
    rows = ordered_flow_per_partition(spark, sf01).collect()
    assert rows and all(r.received_pos == r.seq for r in rows)
