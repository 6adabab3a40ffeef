"""Sanitize text for use as a field in an unquoted, delimited file."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    when,
)

# Characters that would corrupt a staging line, mapped to their replacements.
REPLACEMENTS = {"\\": "", "\t": ". ", "\n": ". ", "\r": "", ";": ","}


def has_non_ascii(text: Column | str) -> Column:
    """Check whether the text contains a multi-byte character (above U+007F)."""
    return octet_length(text) != length(text)


def has_special_character(text: Column | str) -> Column:
    """Check whether the text contains any character in `REPLACEMENTS`."""
    return reduce(or_, (contains(text, lit(character)) for character in REPLACEMENTS))


def clean_text(text: Column | str) -> Column:
    """Remove non-ASCII characters and apply `REPLACEMENTS`, without trimming or changing case.

    Most values need no change, so each rule is guarded by a much cheaper check. If a character
    is absent, `replace` gets an empty search string and returns immediately.
    """
    value = col(text) if isinstance(text, str) else text
    ascii_only = regexp_replace(value, r"([\x00-\x7F]*)[^\x00-\x7F]*", "$1")
    cleaned = when(has_non_ascii(value), ascii_only).otherwise(value)
    for character, replacement in REPLACEMENTS.items():
        search = when(value.contains(character), character).otherwise("")
        cleaned = replace(cleaned, search, lit(replacement))
    return cleaned


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of the letters a-z, preserving order."""
    return array_remove(split(lower(text), "[^a-z]+"), "")
