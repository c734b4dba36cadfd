"""Byte-exact text helpers for opaque message payloads.

Payloads are binary.  Spark's ``cast(binary as string)`` keeps the bytes as
they are, ``octet_length`` and ``replace`` work on bytes, but ``split`` goes
through Java strings and would turn invalid UTF-8 into U+FFFD.  These helpers
keep every byte where exactness matters and decode only where a text column is
wanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEWLINE = "\n"


def raw_string(b: Column) -> Column:
    """The payload bytes viewed as a Spark string, without any decoding."""
    return b.cast("string")


def is_utf8(b: Column) -> Column:
    """True when the payload bytes are valid UTF-8."""
    return F.is_valid_utf8(raw_string(b))


def decode_utf8(b: Column) -> Column:
    """Decode as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw_string(b))


def byte_length(c: Column) -> Column:
    return F.octet_length(c).cast("long")


def newline_count(b: Column) -> Column:
    """Number of newline bytes (0x0A) in a binary or string column."""
    s = raw_string(b)
    return (F.octet_length(s) - F.octet_length(F.replace(s, F.lit(NEWLINE), F.lit("")))).cast("long")


def split_lines(b: Column, keep_trailing_empty: bool = True) -> Column:
    """Cut a binary payload at every newline byte; the pieces are binary.

    With ``keep_trailing_empty`` every newline starts a new piece, so a
    payload with k newline bytes gives k+1 pieces (the message framing of a
    text archive read back).  Without it, content ending in a newline gives no
    extra empty piece and empty content gives none (file framing).

    Valid UTF-8 is split on the JVM string; other payloads go through their hex
    spelling, where every byte is two characters followed by a comma, so
    ``0A,`` can only match a whole newline byte.
    """
    s = raw_string(b)
    as_text = F.transform(F.split(s, F.lit(NEWLINE), -1), lambda x: x.cast("binary"))
    spaced = F.regexp_replace(F.hex(b), "(..)", "$1,")
    as_hex = F.transform(F.split(spaced, F.lit("0A,"), -1),
                         lambda x: F.unhex(F.replace(x, F.lit(","), F.lit(""))))
    pieces = F.when(F.is_valid_utf8(s), as_text).otherwise(as_hex)
    if keep_trailing_empty:
        return pieces
    ends_nl = F.endswith(s, F.lit(NEWLINE))
    n = F.size(pieces)
    return (F.when(F.octet_length(b) == 0, F.array().cast("array<binary>"))
            .when(ends_nl, F.slice(pieces, 1, n - 1))
            .otherwise(pieces))
