from pyspark.sql import functions as F

from sparkrelay.functions.text import decode_utf8, newline_count, split_lines


def test_message_framing_and_counts(spark):
    df = spark.createDataFrame([(b"a\nb\n",), (b"",), (b"\xc3(\n\x00",)], "p binary")
    rows = df.select(split_lines(F.col("p")).alias("s"), newline_count(F.col("p")).alias("n"),
                     decode_utf8(F.col("p")).alias("t")).collect()
    assert [bytes(x) for x in rows[0].s] == [b"a", b"b", b""] and rows[0].n == 2
    assert [bytes(x) for x in rows[1].s] == [b""] and rows[1].n == 0
    assert [bytes(x) for x in rows[2].s] == [b"\xc3(", b"\x00"] and rows[2].n == 1
    assert rows[2].t == b"\xc3(\n\x00".decode("utf-8", "replace")
