"""Strict string parsers. Input in an unexpected format returns null and never raises.

Spark's built-in casts are too lenient for ingestion: they trim whitespace and accept "2018" as a
timestamp and "NaN" or "1d" as numbers. Each parser therefore checks the whole string's format first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"Z|[+-]\d\d:\d\d"
_CLOCK_TIME = rf"\A({_DATE}(?:\z|{_TIME}))(?:{_OFFSET})?\z"
_COMMON_OFFSETS = ["", "Z", *(f"{hours:+03d}:00" for hours in range(-12, 15))]
_DECIMAL = r"\A([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"
_INTEGER = r"\A([+-]?\d++)\z"


def _extract_and_cast(text: Column | str, pattern: str, data_type: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast(data_type)


def parse_clock_time(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or datetime as TIMESTAMP_NTZ. Any UTC offset is discarded, not applied.

    `other_formats` are fallback datetime patterns, such as "MMMM d, yyyy", for non-ISO input.
    """
    iso = _extract_and_cast(text, _CLOCK_TIME, "timestamp_ntz")
    return coalesce(
        iso, *(_parse_with_format(text, lit(pattern)) for pattern in other_formats)
    )


def parse_clock_time_fast(text: str) -> Column:
    """Fast path of `parse_clock_time` for whole seconds and whole-hour offsets; null otherwise.

    With the separators in the expected positions, the cast only succeeds if digits lie between
    them. Separators are checked by byte offset, which avoids scanning the string.
    """
    raw_bytes = col(text).cast("binary")

    def bytes_at(position: int, length: int = 1) -> Column:
        return substring(raw_bytes, position, length)

    has_separators = (
        (bytes_at(5) == b"-")
        & (bytes_at(11) == b"T")
        & (bytes_at(14) == b":")
        & (bytes_at(17) == b":")
    )
    has_valid_ends = (bytes_at(1) >= b"1") & bytes_at(19).between(b"0", b"9")
    is_common_format = (
        has_separators
        & has_valid_ends
        & bytes_at(20, 7).cast("string").isin(_COMMON_OFFSETS)
    )
    return when(
        is_common_format, bytes_at(1, 19).cast("string").try_cast("timestamp_ntz")
    )


def _parse_with_format(text: Column | str, pattern: Column) -> Column:
    matches_format = try_to_timestamp(text, pattern).isNotNull()
    return when(matches_format, to_timestamp_ntz(text, pattern))


def parse_decimal(text: Column | str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return _extract_and_cast(text, _DECIMAL, "double")


def parse_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _extract_and_cast(text, _INTEGER, "int")
