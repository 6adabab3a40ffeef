"""Strict JSON handling for string columns.

Spark's JSON functions stop reading after the first value, so they accept `{"a": 1} junk`, and
its variant type rejects objects with duplicate keys. Documents are therefore kept as strings. To
validate one, it is parsed inside an envelope with a trailing sentinel, which only appears at the
expected position if the text is exactly one well-formed value. The sentinel key is generated
randomly in each process, so input cannot spoof it.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    contains,
    flatten,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

_SENTINEL = f"s{secrets.token_hex(8)}"

# Matches JSON numbers that may lose precision as a double: many digits or a three-digit exponent.
_PRECISION_SENSITIVE_NUMBER = (
    r"(?=[-.\d]{17}|[-.\d]++[eE][+-]?\d{3})"
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[ \t\r\n]*+[,\]}])"
)


def _quote_precision_sensitive_numbers(text: Column | str) -> Column:
    """Wrap precision-sensitive numbers in sentinel-tagged strings so Spark keeps them verbatim."""
    skip_pattern = rf'(?:"{_STRING_CONTENT}"|[^-"\d]++|(?!{_PRECISION_SENSITIVE_NUMBER})[-+.\deE]++)*+'
    quoted = regexp_replace(
        text,
        rf"\G({skip_pattern})({_PRECISION_SENSITIVE_NUMBER})",
        f'$1"{_SENTINEL}$2{_SENTINEL}"',
    )
    may_need_quoting = regexp_like(text, lit(r"\d(?:[.\d]{15}|[eE][+-]?\d{3})"))
    return coalesce(when(may_need_quoting, quoted), text)


def _unquote_numbers(text: Column) -> Column:
    unquoted = regexp_replace(text, f'"?{_SENTINEL}"?', "")
    return when(text.contains(_SENTINEL), unquoted).otherwise(text)


def _parse_with_sentinel(text: Column | str, fields: Iterable[str] | None) -> Column:
    """Return an array whose first element is the parsed value, or null if the text is malformed.

    With `fields`, such as "name: string", the value must be an object. Without, it is read as text.
    """
    value_type = (
        "string"
        if fields is None
        else f"struct<{', '.join([*fields, f'{_SENTINEL}: int'])}>"
    )
    sentinel_json = f'{{"{_SENTINEL}":1}}'
    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    schema = f"{_SENTINEL} array<{value_type}>, damage string"
    parsed = from_json(
        envelope, schema, _STRICT | {"columnNameOfCorruptRecord": "damage"}
    )

    def is_well_formed(record: Column) -> Column:
        second = get(record[_SENTINEL], 1)
        is_sentinel = (
            second == sentinel_json if fields is None else second[_SENTINEL] == 1
        )
        return record["damage"].isNull() & is_sentinel

    return get(F.filter(array(parsed), is_well_formed), 0)[_SENTINEL]


def _is_single_json_value(text: Column | str, fields: Iterable[str] | None) -> Column:
    return _parse_with_sentinel(text, fields).isNotNull()


def _starts_with_object(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\A[ \t\r\n]*+\{"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace."""
    return regexp_like(text, lit(r"\A\s*+\z"))


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object, without deserializing its values."""
    return when(_starts_with_object(text), _is_single_json_value(text, [])).otherwise(
        False
    )


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value of any type. Returns false for null."""
    is_valid_object = _is_single_json_value(text, [])
    is_valid_value = _is_single_json_value(text, None)
    return when(_starts_with_object(text), is_valid_object).otherwise(is_valid_value)


def extract_text_fields(document: Column | str, field_names: Iterable[str]) -> Column:
    """Extract top-level fields as a struct; null unless the document is exactly one JSON object.

    Strings return their value, other types their JSON text, and JSON nulls or missing fields null.
    A single parse both validates the document and reads all the fields.
    """
    field_names = list(field_names)

    def restore_numbers(fields: Column) -> Column:
        return struct(
            *(_unquote_numbers(fields[name]).alias(name) for name in field_names)
        )

    quoted = _quote_precision_sensitive_numbers(document)
    values = _parse_with_sentinel(quoted, [f"`{name}`: string" for name in field_names])
    return get(transform(F.slice(values, 1, 1), restore_numbers), 0)


def extract_text_array(document: Column | str, field_name: str) -> Column:
    """Extract a top-level field as an array of strings, or null if it is not an array."""
    return from_json(document, f"`{field_name}` array<string>", _STRICT)[field_name]


def extract_first_object(text: Column | str, field_name: str) -> Column:
    """Return a top-level array field's first element as JSON text if it is an object, else null.

    Requires valid JSON. Read as text, an object is indistinguishable from a string containing one.
    A second parse disambiguates them, but only runs if some string may start with a brace.
    """
    quoted = _quote_precision_sensitive_numbers(text)
    elements = get(_parse_with_sentinel(quoted, [f"`{field_name}`: array<string>"]), 0)[
        field_name
    ]
    may_be_string = contains(text, lit('"{')) | contains(text, lit('"\\u007'))
    is_not_string = ~may_be_string | extract_text_fields(text, [field_name])[
        field_name
    ].startswith("[{")
    first = F.filter(
        F.slice(elements, 1, 1), lambda x: x.startswith("{") & is_not_string
    )
    return get(transform(first, _unquote_numbers), 0)


def count_fields(document: Column | str) -> Column:
    """Count the distinct top-level keys."""
    return size(array_distinct(json_object_keys(document)))


def infer_field_types(document: Column | str) -> Column:
    """Return an array of (field_name, json_type), using the last value of each top-level key.

    Read as text, "12" and 12 are indistinguishable. Every string is therefore prefixed with `s`,
    so that a value's first character identifies its type.
    """
    tagged = regexp_replace(document, f'"({_STRING_CONTENT})"', '"s$1"')
    reversed_entries = reverse(
        map_entries(from_json(tagged, "map<string,string>", _STRICT))
    )

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda x, i: array_position(keys, x["key"]) == i + 1
        )
        return when(size(array_distinct(keys)) < size(entries), deduplicated).otherwise(
            entries
        )

    def infer_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        field_name = substr(entry["key"], lit(2))
        return struct(field_name.alias("field_name"), json_type.alias("json_type"))

    return transform(
        flatten(transform(array(reversed_entries), deduplicate_keys)), infer_type
    )


def format_with_spaces(compact_json: Column) -> Column:
    """Reformat compact JSON with a space after each `,` and `:` separator and minimal escaping."""

    def format_token(token: Column) -> Column:
        normalized_string = to_json(try_parse_json(token))
        with_spaces = regexp_replace(token, "([,:])", "$1 ")
        return when(token.startswith('"'), normalized_string).otherwise(with_spaces)

    tokens = regexp_extract_all(compact_json, lit(f'"{_STRING_CONTENT}"|[^"]++'), 0)
    return array_join(transform(tokens, format_token), "")


def remove_line_breaks(document: Column | str) -> Column:
    """Remove line breaks. The value is unchanged because valid JSON has none inside strings."""
    return replace(replace(document, lit("\n")), lit("\r"))
