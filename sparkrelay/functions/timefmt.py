"""UTC time formats used in archive keys and appended fields.

The session is pinned to UTC (:func:`sparkrelay.session.use_utc`), so
``date_format`` renders UTC.  Spark keeps microseconds, so the nine fraction
digits of an object key always end in ``000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object name inside a day folder: day folder, then time of commit.
OBJECT_TIME_FORMAT = "yyyy-MM-dd/HHmmss.SSSSSSSSS"
# Per-message time appended to JSON messages (RFC 3339, microseconds, Z).
RFC3339_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def clean_folder(folder: str) -> str:
    """Drop trailing slashes so that a folder joins keys with one slash."""
    return folder.rstrip("/")


def object_key(folder: str, commit_ts: Column) -> Column:
    """``folder/yyyy-MM-dd/HHmmss.nnnnnnnnn`` of the commit time."""
    return F.concat(F.lit(clean_folder(folder) + "/"), F.date_format(commit_ts, OBJECT_TIME_FORMAT))


def object_key_col(folder: Column, commit_ts: Column) -> Column:
    """As :func:`object_key`, with the folder taken from a column."""
    return F.concat(F.regexp_replace(folder, "/+$", ""), F.lit("/"),
                    F.date_format(commit_ts, OBJECT_TIME_FORMAT))


def rfc3339_micros(ts: Column) -> Column:
    return F.date_format(ts, RFC3339_MICROS_FORMAT)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)
