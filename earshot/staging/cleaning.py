"""Cleaning rules applied to every source row before staging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from earshot.functions.parsing import parse_clock_time, parse_clock_time_fast
from earshot.functions.text import clean_text
from earshot.operators.projection import with_column_evaluated_once
from earshot.operators.sizes import repartition_small_input
from earshot.schemas import TableSpec
from earshot.sources.tables import read_source

TIME_COLUMNS = ("created_at",)


@cache
def _clean_text_column(name: str, nullable: bool) -> Column:
    # Unless Spark knows a join key is non-nullable, it cleans the key again for a null check.
    return clean_text(name) if nullable else coalesce(clean_text(name), lit(""))


@cache
def _parse_time_column(name: str, formats: tuple[str, ...]) -> Column:
    return coalesce(
        parse_clock_time_fast(name), parse_clock_time(clean_text(name), formats)
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or NaN values."""
    null_checks = [f"`{name}` IS NOT NULL" for name in df.columns]
    nan_checks = [
        f"NOT isnan(`{name}`)"
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    ]
    return expr(" AND ".join(null_checks + nan_checks))


def _normalize_columns(
    df: DataFrame,
    time_columns: Sequence[str],
    nullable: bool,
    formats: Sequence[str] = (),
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    columns_to_parse = [name for name in string_columns if name in time_columns]
    for name in columns_to_parse:
        df = with_column_evaluated_once(
            df, name, _parse_time_column(name, tuple(formats))
        )
    return df.withColumns(
        {
            name: _clean_text_column(name, nullable)
            for name in string_columns
            if name not in columns_to_parse
        }
    )


def normalize_columns(
    df: DataFrame, time_columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Clean every string column, then parse those in `time_columns`. No rows are dropped."""
    return _normalize_columns(df, time_columns, nullable=True)


def clean_table(
    df: DataFrame,
    time_columns: Sequence[str] = TIME_COLUMNS,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Normalize the columns and drop rows with a null, a NaN or an unparseable timestamp.

    `time_formats` lists patterns to accept in addition to ISO timestamps. Text cleaning never
    produces nulls, so the null filter runs first, where it can be pushed down to the scan.
    """
    present_time_columns = [name for name in time_columns if name in df.columns]
    normalized_df = _normalize_columns(
        df.filter(is_complete(df)),
        present_time_columns,
        nullable=False,
        formats=time_formats,
    )
    return (
        normalized_df.dropna(subset=present_time_columns)
        if present_time_columns
        else normalized_df
    )


def read_clean(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a source table and clean it for staging."""
    return clean_table(repartition_small_input(read_source(spark, data_dir, spec)))
