"""Kinesis hash keys: MD5 of the partition key as an unsigned 128-bit integer.

Spark's ``md5`` gives 32 lower-case hex digits, which order like the integer.
Shard ranges are stored as decimal text of up to 39 digits, beyond
``DECIMAL(38)``; :func:`decimal_to_hex128` rewrites them in the same 32-digit
hex form so that range checks are plain string comparisons.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def hash_key_hex(partition_key: Column) -> Column:
    """MD5 of the key's UTF-8 bytes as 32 lower-case hex digits."""
    return F.md5(partition_key)


@pandas_udf(StringType())
def decimal_to_hex128(s: pd.Series) -> pd.Series:
    """Decimal text of a 128-bit unsigned integer as 32 hex digits (NULL if not one)."""
    def conv(x):
        if not isinstance(x, str) or not (x.isascii() and x.isdigit()):
            return None
        v = int(x)
        return f"{v:032x}" if v < (1 << 128) else None
    return s.map(conv)
