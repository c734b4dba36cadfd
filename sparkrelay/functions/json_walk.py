"""Values inside JSON messages at every depth, for code that runs on Arrow batches.

Column expressions can't descend to a depth they don't know, so these helpers walk
messages in Python.  Of repeated keys the last wins.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_NUMBER = re.compile(r"-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?)0*(\d+))?")


class Number(str):
    """A JSON number as it is spelled."""

    def is_whole(self) -> bool:
        whole, fraction, sign, exponent = _NUMBER.fullmatch(self).groups(default="")
        digits = (whole + fraction).rstrip("0")
        # The last digit other than 0 must not stand behind the point once the exponent has moved it.
        return not digits.strip("0") or len(digits) <= len(whole) + int(sign + (exponent[:20] or "0"))  # no text has 10**19 digits


def parse(message: str | bytes):
    return json.loads(message, parse_int=Number, parse_float=Number)


def values(message: str | bytes) -> Iterator[tuple[str, object]]:
    """``(path, value)`` of everything inside a message; the message itself is left out.

    A path has ``/key`` for each step into an object, with ``~`` as ``~0`` and ``/`` as
    ``~1``, and ``/~*`` for a step into an array.
    """
    waiting = [("", parse(message))]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, value
        if isinstance(value, dict):
            waiting += ((f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items())
        elif isinstance(value, list):
            waiting += ((f"{path}/~*", v) for v in value)


def type_name(value) -> str:
    if isinstance(value, Number):
        return "integer" if value.is_whole() else "fraction"
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}[type(value)]
