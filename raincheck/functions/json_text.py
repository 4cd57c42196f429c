"""Expressions for validating and modifying JSON strings."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that disable Spark's extensions to the JSON grammar.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Numbers that exceed double precision. Spark parses numbers as doubles before returning them as strings.
_LONG_NUMBER_PATTERN = r"[0-9.]{17,}+"
# Random suffix for wrapper field names, so they cannot collide with fields in the input JSON.
SENTINEL_TOKEN = secrets.token_hex(4)


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string
    is embedded in a wrapper document ending in a sentinel field. The parser reaches the sentinel
    only if the string is valid both as an object member and as an array element.
    """
    sentinel_field = f"_end_{SENTINEL_TOKEN}"
    wrapped_json = F.concat(
        F.lit('{"member":'),
        text,
        F.lit(',"element":['),
        text,
        F.lit(f'],"{sentinel_field}":true}}'),
    )
    return F.from_json(wrapped_json, f"{sentinel_field} boolean", STRICT_JSON_OPTIONS)[
        sentinel_field
    ].isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON object."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def has_double_rounding_risk(text: Column) -> Column:
    """Whether a double could lift a number in the text onto a half, like 1.0049999999999999 to 1.005.

    Only a run of nines comes that close from below, and it is far cheaper to find than a pattern.
    """
    return text.contains("9999")


def quote_long_numbers(json_text: Column) -> Column:
    """Quote long numbers to preserve their precision. Existing strings are left unchanged."""
    string_pattern = r'"((?:[^"\\]++|\\.)*+)"'
    number_pattern = rf"(?<![\w.+-])(-?{_LONG_NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)?)"
    return F.regexp_replace(json_text, f"{string_pattern}|{number_pattern}", '"$1$2"')


def append_json_field(json_object: Column, field_name: str, value: Column) -> Column:
    """Append a struct as the last field of a JSON object, preserving existing fields verbatim."""
    json_prefix = F.regexp_replace(json_object, r"\}\s*\z", "")
    separator = F.when(json_prefix.rlike(r"\A\s*\{\s*\z"), "").otherwise(", ")
    value_json = F.to_json(value, {"ignoreNullFields": "false"})
    return F.concat(
        json_prefix, separator, F.lit(f'"{field_name}": '), value_json, F.lit("}")
    )
