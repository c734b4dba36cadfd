"""A catalog of the fields that JSON messages hold."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.json_walk import type_name, values


def _batch_fields(batches):
    for pdf in batches:
        found = {}
        for source, ts, payload in pdf.itertuples(index=False, name=None):
            for path, kind in {(path, type_name(v)) for path, v in values(payload)}:
                n, first, last = found.get((source, path, kind), (0, ts, ts))
                found[source, path, kind] = n + 1, min(first, ts), max(last, ts)
        # A single surrogate in a key has no UTF-8 form.
        rows = [(source, path.encode("utf-8", "replace").decode(), kind, *seen) for (source, path, kind), seen in found.items()]
        yield pd.DataFrame(rows, columns=["source", "path", "type", "n", "first_us", "last_us"])


def field_catalog(messages: DataFrame) -> DataFrame:
    """One row per ``source``, path and type: how many of its ``messages`` hold such a value, and since when until when.

    Messages (``source``, ``payload``, ``ts``) that aren't JSON objects don't count.
    Counts are added up within batches first, so little is shuffled.
    """
    valid = messages.filter(J.parse_object_bytes(F.col("payload")).isNotNull()).select("source", F.unix_micros("ts").alias("ts"), "payload")
    found = valid.mapInPandas(_batch_fields, "source string, path string, type string, n long, first_us long, last_us long")
    return found.groupBy("source", "path", "type").agg(
        F.sum("n").alias("n_messages"), F.timestamp_micros(F.min("first_us")).alias("first_ts"),
        F.timestamp_micros(F.max("last_us")).alias("last_ts"))
