"""Helpers for adding columns where a plain `withColumn` is not enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    concat_ws,
    explode,
)

from earshot.functions.text import words
from earshot.operators.sizes import estimate_partition_count

# Sentinel that is never a real term. `explode_terms` can add it to every row to count rows too.
ALL_ROWS_TERM = "***"

_RANGE_BLOCK = 100_000


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, such as a parse or split, that is evaluated once however often it is used.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It never inlines generator output, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, explode(array(value)))


def explode_terms(df: DataFrame, *text_cols: str, every_row: bool = False) -> DataFrame:
    """Explode each row into one row per distinct `term` (a word of 3+ bytes) in `text_cols`."""
    terms = array_distinct(words(concat_ws(" ", *text_cols)))
    if every_row:
        terms = array_append(terms, ALL_ROWS_TERM)
    return df.withColumn("term", explode(terms)).filter("octet_length(term) >= 3")


def explode_range(df: DataFrame, name: str, upto: str) -> DataFrame:
    """Explode each row with `name` from 1 to column `upto`, splitting long ranges across tasks."""
    blocks = df.filter(f"{upto} >= 1").selectExpr(
        "*", f"explode(sequence(1L, {upto}, {_RANGE_BLOCK})) AS _first"
    )
    range_expr = f"explode(sequence(_first, least({upto}, _first + {_RANGE_BLOCK} - 1))) AS {name}"
    repartitioned = blocks.repartition(estimate_partition_count(df), *blocks.columns)
    return repartitioned.selectExpr(*df.columns, range_expr)
