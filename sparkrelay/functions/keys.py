"""Order and compare decimal texts that do not fit in 64 or 128 bits.

Kinesis sequence numbers have 56 digits, more than ``DECIMAL(38)`` holds.  A
digit string is ordered numerically by (number of significant digits, digits),
which Spark compares as a struct, so the key sorts, range-partitions and
compares without any arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_digits(s: Column) -> Column:
    return F.coalesce(s.rlike(r"^[0-9]+$"), F.lit(False))


def numeric_key(s: Column) -> Column:
    """Struct key that orders all-digit strings as integers."""
    significant = F.regexp_replace(s, r"^0+(?=[0-9])", "")
    return F.struct(F.length(significant).alias("n_digits"), significant.alias("digits"))
