"""JSON message functions as Column expressions, all evaluated in the JVM.

A message is a *valid JSON object* when its bytes are valid UTF-8 and form
exactly one RFC 8259 object with only JSON whitespace (space, tab, CR, LF)
around it.  Repeated keys are allowed and the last one wins
(``spark.sql.variant.allowDuplicateKeys``, set by :func:`sparkrelay.session.use_utc`).

``try_parse_json`` stops after the first value and ignores what follows, so
``{"a":1} x`` would pass.  We therefore parse ``[<payload>,"<sentinel>"]`` and
require exactly two elements, the second being the sentinel.  Trailing text,
a second value or an attempt to close the array early all break that shape.

Parsed objects are VARIANT values; their keys are kept sorted at every depth,
so ``to_json`` of a VARIANT is already the compact, key-sorted spelling.
Setting fields is shallow and case-sensitive: a key of exactly that name is
replaced whole and every other key is kept; ``a.b`` is a literal key.

VARIANT can't hold every JSON value: numbers beyond 38 digits or the range of a
double lose digits, single surrogates become ``?``, and keys are ordered by UTF-16
units.  :func:`_held` therefore writes such values as marked strings before the
parser sees them, and :func:`to_text` turns them back into what they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import raw_string

# Sentinel placed after the payload inside the guard array (any fixed text a
# producer cannot guess works; it must contain no JSON escapes).
GUARD = "relay.guard.7Qe2Xv9LpZ4rTb8WmK3s"

JSON_WS = " \t\n\r"

# Reasons, in the order they are tested.
EMPTY, NOT_UTF8, NOT_OBJECT, NOT_JSON = "empty", "not_utf8", "not_object", "not_json"


# Marks are code points that never stand for characters; messages that hold them are parsed as they are.
_BACKSLASH, _QUOTE, _NUMBER, _SURROGATE = "\ufdd0", "\ufdd1", "\ufdd2", "\ufdd3"
# Sorts after all characters below the surrogates and before these; nothing is assigned to it.
_HIGH = "\ud7ff"
_MARKS = f"[{_BACKSLASH}{_QUOTE}{_NUMBER}{_SURROGATE}{_HIGH}]"
# Numbers of 38 digits or more, of 16 with an exponent, or with an exponent of three digits.
_BIG = r"(?=-?[0-9.]{38}|-?[0-9.]{16,}[eE]|-?[0-9.]+[eE][+-]?[0-9]{3})"
_BIG_NUMBER = rf"(?<![0-9.eE+-]){_BIG}-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-]|\s*:)"
_ONE_SURROGATE = (r"\\u([dD][89abAB][0-9a-fA-F]{2})(?!\\u[dD][c-fC-F])"
                  r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})")
_HIGH_CHARACTER = r"(\\u[eEfF][0-9a-fA-F]{3}|[\x{E000}-\x{FDCF}\x{FDF0}-\x{FFFF}])"


def _held(text: Column) -> Column:
    """Message text in which VARIANT loses nothing; as valid, or invalid, as it was."""
    apart = F.split(F.replace(F.replace(text, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE)), '"', -1)
    # Every other part lies inside a string.
    parts = F.transform(apart, lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, _BIG_NUMBER, f'"{_NUMBER}$0"')).otherwise(
        F.regexp_replace(F.regexp_replace(part, _ONE_SURROGATE, f"{_SURROGATE}$1$2"), _HIGH_CHARACTER, f"{_HIGH}$1")))
    held = F.replace(F.replace(F.array_join(parts, '"'), F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))
    rare = (text.rlike(r"[0-9.]{38}|[0-9.]{16}[eE]|[0-9.]{16}[0-9.]+[eE]|[0-9][eE][+-]?[0-9]{3}|\\u[dD][89a-fA-F]")
            | text.rlike(r"[\x{10000}-\x{10FFFF}]") & text.rlike(_HIGH_CHARACTER))
    return F.when(rare & ~text.rlike(_MARKS), held).otherwise(text)


def released(json_text: Column) -> Column:
    """Text with the marks of :func:`_held` turned back."""
    numbers = F.regexp_replace(json_text, f'"{_NUMBER}([^"]*)"', "$1")
    surrogates = F.regexp_replace(numbers, f"{_SURROGATE}([0-9a-fA-F]{{4}})", r"\\u$1")
    return F.when(json_text.rlike(_MARKS), F.replace(surrogates, F.lit(_HIGH), F.lit(""))).otherwise(json_text)


def _guarded(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), _held(text), F.lit(f',"{GUARD}"]')))


def _guard_holds(g: Column) -> Column:
    return (F.coalesce(F.try_variant_get(g, "$[1]", "string") == F.lit(GUARD), F.lit(False))
            & F.try_variant_get(g, "$[2]", "variant").isNull())


def _opens_object(text: Column) -> Column:
    return F.startswith(F.ltrim(text, F.lit(JSON_WS)), F.lit("{"))


def parse_object(text: Column) -> Column:
    """The VARIANT object of a valid message text, else NULL.

    ``text`` must already be known to be valid UTF-8 (see :func:`parse_object_bytes`).
    """
    g = _guarded(text)
    return F.when(_guard_holds(g) & _opens_object(text), F.try_variant_get(g, "$[0]", "variant"))


def parse_object_bytes(payload: Column) -> Column:
    """The VARIANT object of a valid binary payload, else NULL."""
    s = raw_string(payload)
    return F.when(F.is_valid_utf8(s), parse_object(s))


def invalid_reason(payload: Column) -> Column:
    """Why a payload is not a valid JSON object, or NULL when it is one.

    First match wins: ``empty`` (no bytes or only JSON whitespace),
    ``not_utf8``, ``not_object`` (one JSON value that is not an object),
    ``not_json`` (anything else).  ``payload`` may be binary or string.
    """
    s = raw_string(payload)
    g = _guarded(s)
    one_value = _guard_holds(g)
    return (F.when(payload.isNull() | (F.octet_length(F.btrim(s, F.lit(JSON_WS))) == 0), F.lit(EMPTY))
            .when(~F.is_valid_utf8(s), F.lit(NOT_UTF8))
            .when(one_value & ~_opens_object(s), F.lit(NOT_OBJECT))
            .when(~one_value, F.lit(NOT_JSON)))


def guard_parse(payload: Column) -> Column:
    """The one parse a message needs: the guard array of valid UTF-8 payloads, else NULL.

    Put it in a column of its own and derive the object and the reason from
    that column (:func:`object_of`, :func:`reason_of`), so each message is
    parsed once.
    """
    s = raw_string(payload)
    return F.when(F.is_valid_utf8(s), _guarded(s))


def object_of(guard: Column, payload: Column) -> Column:
    """The VARIANT object from a :func:`guard_parse` column, else NULL."""
    return F.when(_guard_holds(guard) & _opens_object(raw_string(payload)), F.try_variant_get(guard, "$[0]", "variant"))


def reason_of(guard: Column, payload: Column) -> Column:
    """:func:`invalid_reason` from a :func:`guard_parse` column."""
    s = raw_string(payload)
    one_value = _guard_holds(guard)
    return (F.when(payload.isNull() | (F.octet_length(F.btrim(s, F.lit(JSON_WS))) == 0), F.lit(EMPTY))
            .when(~F.is_valid_utf8(s), F.lit(NOT_UTF8))
            .when(one_value & ~_opens_object(s), F.lit(NOT_OBJECT))
            .when(~one_value, F.lit(NOT_JSON)))


def json_literal(json_text: str) -> Column:
    """A constant JSON value given as JSON text, as VARIANT (folded once)."""
    return F.parse_json(F.lit(json_text))


def as_variant(c: Column) -> Column:
    """A scalar column as a VARIANT value (strings stay strings)."""
    return c.cast("variant")


def set_fields(obj: Column, fields: Mapping[str, Column]) -> Column:
    """Set top-level keys of a VARIANT object to VARIANT values.

    Keys of exactly these names are replaced whole; all others stay, JSON
    nulls included.  A NULL object stays NULL.
    """
    if not fields:
        return obj
    keys = list(fields)
    as_map = F.try_variant_get(obj, "$", "map<string,variant>")
    high = any(c >= "\ue000" for k in keys for c in k)
    kept = F.map_filter(as_map, lambda k, v: ~(F.replace(k, F.lit(_HIGH), F.lit("")) if high else k).isin(keys))
    added = F.create_map(*[x for k in keys for x in (F.lit(k), fields[k])])
    return F.when(obj.isNotNull(), F.to_variant_object(F.map_concat(kept, added)))


def to_text(obj: Column) -> Column:
    """Compact JSON text with keys in the order of their code points at every depth."""
    return released(F.to_json(obj))


def html_escape(json_text: Column) -> Column:
    """Escape <, >, &, U+2028 and U+2029 as \\u sequences.

    In JSON text these characters can only occur inside strings, so replacing
    them in the serialised text keeps every string's value.
    """
    out = json_text
    for ch, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"),
                    ("\u2028", "\\u2028"), ("\u2029", "\\u2029")):
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return out


def top_level_string(obj: Column, key: str) -> Column:
    """The value of a top-level key when it is a JSON string, else NULL."""
    v = F.try_variant_get(obj, "$", "map<string,variant>")[F.lit(key)]
    text = F.replace(F.try_variant_get(v, "$", "string"), F.lit(_HIGH), F.lit(""))
    return F.when((F.schema_of_variant(v) == F.lit("STRING")) & ~text.startswith(_NUMBER), text)
