"""Strict parsing of JSON car records into (car, attr) with Spark's JSON reader.

A line is a *valid* record when, trimmed of surrounding whitespace, it is
exactly one JSON object: double quotes only, no bare ``NaN``, and nothing after
the closing brace.  For a valid record, ``car`` and ``attr`` are the values of
those exact (case-sensitive) keys, the last one winning when a key repeats:

* a string gives its content unchanged (no trimming);
* a number or boolean gives its JSON text;
* an explicit ``null`` gives null;
* an absent key gives the empty string ``''``.

Invalid lines (null, empty, truncated, single-quoted, ``null``, ``[7]``,
``key=value`` text, text after the closing brace) give ``valid = false`` and
null fields.

Spark's ``from_json`` stops reading after the first complete value, so on its
own it would accept ``{...} trailing``.  The line is therefore read twice, and
both readings must succeed.  Inside brackets it must be exactly one element,
which gives the top-level keys and so tells an absent key from an explicit
null.  Inside a wrapper object, ``{"record": <line>, "end_of_record": 0}``,
trailing text swallows the end marker or breaks the wrapper; this reading
gives the values, with bare numbers quoted first so that they keep their text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import WHITESPACE_CHARS

END_MARKER = "end_of_record"

_RECORD_SCHEMA = (
    "record STRUCT<car: STRING, attr: STRING>, "
    f"{END_MARKER} INT"
)
_KEYS_SCHEMA = "ARRAY<MAP<STRING, STRING>>"

#: A bare number after text and strings that hold none.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def trimmed(line: Column) -> Column:
    """The line without surrounding whitespace (the same set that splits tokens)."""
    return F.trim(line, F.lit(WHITESPACE_CHARS))


def _object(line: Column) -> Column:
    """The trimmed line if it looks like an object, else null."""
    t = trimmed(line)
    return F.when(t.startswith("{") & t.endswith("}"), t)


def _wrapped(record: Column) -> Column:
    quoted = F.regexp_replace(record, _NUMBER, '$1"$2"')
    return F.concat(F.lit('{"record":'), quoted, F.lit(f',"{END_MARKER}":0}}'))


def with_car_record(df: DataFrame, line: str = "json_line") -> DataFrame:
    """Add ``valid``, ``car``, ``attr`` and ``keys`` (top-level keys in order,
    repeats kept; null for invalid lines) to ``df``.

    The two parses come out of a one-element ``inline`` generator.  Catalyst
    cannot push a filter below a generator's outputs, so a later filter on
    the fields (or one it infers for a join key) reads the parsed values
    instead of copying the JSON parse into itself; each line is parsed once
    per schema.
    """
    wrapped = df.select("*", _object(F.col(line)).alias("_line"))
    w = F.col("_line")
    parsed = wrapped.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.inline(F.array(F.struct(
            F.from_json(_wrapped(w), _RECORD_SCHEMA, _JSON_OPTIONS).alias("_record"),
            F.from_json(F.concat(F.lit("["), w, F.lit("]")), _KEYS_SCHEMA, _JSON_OPTIONS).alias("_keyed"),
        ))),
    )
    rec, keyed = F.col("_record"), F.col("_keyed")
    valid = F.coalesce(
        (F.size(keyed) == 1) & F.get(keyed, 0).isNotNull() & rec["record"].isNotNull() & rec[END_MARKER].isNotNull(), F.lit(False)
    )
    keys = F.map_keys(F.get(keyed, 0))

    def field(name: str) -> Column:
        return F.when(~valid, F.lit(None)).when(F.array_contains(keys, name), rec["record"][name]).otherwise(F.lit(""))

    return parsed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        valid.alias("valid"),
        field("car").alias("car"),
        field("attr").alias("attr"),
        F.when(valid, keys).alias("keys"),
    )


def key_set(keys: Column) -> Column:
    """Distinct keys sorted by code point and joined with ','; null stays null."""
    return F.array_join(F.array_sort(F.array_distinct(keys)), ",")


def parse_car_line(line: str | None) -> tuple[str | None, str | None]:
    """Plain-Python statement of the rule, for row functions: (car, attr).

    Invalid lines give ``(None, None)``.  Numbers keep their JSON text exactly
    as written.
    """
    if line is None:
        return (None, None)

    def reject_constant(name):
        raise ValueError(name)

    try:
        pairs = json.loads(
            line.strip(WHITESPACE_CHARS),
            object_pairs_hook=_Object,
            parse_float=str,
            parse_int=str,
            parse_constant=reject_constant,
        )
    except (ValueError, RecursionError):
        return (None, None)
    if not isinstance(pairs, _Object):
        return (None, None)
    found = {}
    for key, value in pairs:
        found[key] = value
    return (_as_text(found, "car"), _as_text(found, "attr"))


def _as_text(found: dict, key: str) -> str | None:
    if key not in found:
        return ""
    value = found[key]
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, list):
        return json.dumps(_plain(value), separators=(",", ":"), ensure_ascii=False)
    return value.encode("utf-8", "replace").decode()  # half a surrogate pair is no text


class _Object(list):
    """Key/value pairs of one decoded JSON object, in order, repeats kept."""


def _plain(value):
    if isinstance(value, _Object):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value
