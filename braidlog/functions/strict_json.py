"""Strict JSON parsing.

By default, ``from_json`` ignores content after the first value, coerces the number 7 to the string
"7", and returns partial results on error. None of these cases should count as a valid payload.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON grammar as non-backtracking regular expressions.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SHORT_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"

# For each supported field type: a pattern for values guaranteed to have that type, and a pattern
# for all potentially compatible variant types.
_FAST_PATH_PATTERNS = {"string": _STRING, "bigint": _SHORT_INTEGER, "double": _NUMBER}
_VARIANT_TYPES = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_json_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the named fields into a struct; return null unless ``text`` is exactly one JSON object.

    Supported types are string, bigint and double. A field with a type mismatch is null.
    """
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in field_types.items())
    # Most payloads are simple enough to validate with a regex, at a third of the cost.
    fast_path = F.when(
        text.rlike(_simple_object_pattern(field_types)),
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return fast_path.otherwise(_parse_via_variant(text, field_types))


def parse_json_nested_map(text: Column) -> Column:
    """Parse exactly one JSON object of objects of strings into a nested map, or return null."""
    pattern = _anchor_pattern(
        _object_pattern(
            _member_pattern(_STRING, _object_pattern(_member_pattern(_STRING, _STRING)))
        )
    )
    return F.when(
        text.rlike(pattern), F.from_json(text, "map<string, map<string, string>>")
    )


def _simple_object_pattern(field_types: Mapping[str, str]) -> str:
    """Build a regex for an object with ``field_types`` whose other fields nest at most one level."""
    known_members = [
        _member_pattern(f'"{re.escape(name)}"', _FAST_PATH_PATTERNS[dtype])
        for name, dtype in field_types.items()
    ]
    names = "|".join(map(re.escape, field_types))
    unknown_member = _member_pattern(
        rf'"(?!(?:{names})")\w++"',
        f"{_SCALAR}|{_object_pattern(_member_pattern(_STRING, _SCALAR))}",
    )
    return _anchor_pattern(_object_pattern("|".join([*known_members, unknown_member])))


def _parse_via_variant(text: Column, field_types: Mapping[str, str]) -> Column:
    # Wrap the text in an array that ends with its hash, a sentinel that trailing bytes cannot
    # forge. Variants preserve the type of each value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"end_mark":"'), sentinel, F.lit('"}]}')
    )
    fields = ", ".join(f"`{name}`: variant" for name in field_types)
    schema = f"items array<struct<{fields}, end_mark: string>>, fault string"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    )

    def cast_if_compatible(value: Column, dtype: str) -> Column:
        return F.when(
            F.schema_of_variant(value).rlike(_VARIANT_TYPES[dtype]),
            value.try_cast(dtype),
        )

    def extract_if_valid(wrapper: Column) -> Column:
        payload, trailer = (F.get(wrapper["items"], index) for index in (0, 1))
        values = (
            cast_if_compatible(payload[name], dtype).alias(name)
            for name, dtype in field_types.items()
        )
        return F.when(
            wrapper["fault"].isNull() & (trailer["end_mark"] == sentinel),
            F.struct(*values),
        )

    return F.transform(F.array(parsed), extract_if_valid)[0]


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{_WHITESPACE}{pattern}{_WHITESPACE}\z"


def _object_pattern(member: str) -> str:
    separator = rf'(?:,{_WHITESPACE}(?=")|(?=\}}))'
    return rf"\{{{_WHITESPACE}(?:(?:{member}){_WHITESPACE}{separator})*+\}}"


def _member_pattern(key: str, value: str) -> str:
    return f"{key}{_WHITESPACE}:{_WHITESPACE}(?:{value})"
