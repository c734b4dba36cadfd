"""Comparing job results with reference SQL that DuckDB runs over the same tables."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

DATA = os.environ["TEST_DATA_DIR"]

TABLES = ("kinesis_records", "kinesis_shards", "amqp_deliveries", "feed_frames", "feeds", "line_blobs", "flows",
          "events", "documents", "conversations")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return Counter(tuple(norm(v) for v in r) for r in res)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got, want = rows_of(df, cols), sql_rows(con, sql, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
