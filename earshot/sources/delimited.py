"""The staging line format: positional, `;`-delimited, unquoted fields, with `\\N` for null.

Spark's CSV reader skips empty lines and reads empty strings as null. Both must be preserved
here, so lines are read as text and split with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from earshot.functions.parsing import parse_clock_time, parse_decimal
from earshot.operators.projection import with_column_evaluated_once
from earshot.schemas import TableSpec

DELIMITER = ";"
NULL_MARKER = "\\N"

# Maps each non-string type to its parser and the rejection reason used when parsing fails.
_TYPED_FIELDS = {
    "double": (parse_decimal, "bad_rating"),
    "timestamp_ntz": (parse_clock_time, "bad_time"),
}


def format_line(spec: TableSpec) -> Column:
    """Serialize a cleaned row as a delimited line that round-trips through `parse_lines`."""

    def format_field(name: str) -> Column:
        text = col(name).cast("string")
        if spec.types[name] == "double":
            # The format only supports decimal numbers; 1e999 overflows back to infinity on read.
            text = replace(text, lit("Infinity"), lit("1e999"))
        return coalesce(text, lit(NULL_MARKER))

    return concat_ws(DELIMITER, *map(format_field, spec.supplied_columns))


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse `line_text`, adding the table's columns, `field_count` and a rejection `reason`.

    The reason is the first failed check among `field_count`, `null_key`, `bad_rating` and
    `bad_time`, or null for a valid line.
    """
    column_names = spec.supplied_columns
    field_count = size("fields")
    raw_fields = {
        name: get("fields", position) for position, name in enumerate(column_names)
    }

    reason = when(field_count != len(column_names), "field_count")
    for name in column_names:
        if name in spec.required:
            reason = reason.when(raw_fields[name] == NULL_MARKER, "null_key")

    parsed_columns = []
    for name, raw_value in raw_fields.items():
        if spec.types[name] in _TYPED_FIELDS:
            parse, failure_reason = _TYPED_FIELDS[spec.types[name]]
            value = parse(raw_value)
            reason = reason.when(
                (raw_value != NULL_MARKER) & value.isNull(), failure_reason
            )
        else:
            value = when(raw_value != NULL_MARKER, raw_value)
        parsed_columns.append(value.alias(name))

    return with_column_evaluated_once(
        lines_df, "fields", split("line_text", DELIMITER)
    ).select(
        *lines_df.columns,
        *parsed_columns,
        field_count.alias("field_count"),
        reason.alias("reason"),
    )
