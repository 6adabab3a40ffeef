"""Date helpers for TIMESTAMP_NTZ columns. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring, trunc


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def month_label(timestamp_col: str) -> Column:
    """Format the timestamp as yyyy-MM."""
    return substring(day_of(timestamp_col).cast("string"), 1, 7)


def time_bucket_of(timestamp_col: str, minutes: int) -> Column:
    """Return the timestamp's bucket index, for fixed-width buckets of `minutes` minutes."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {minutes} MINUTES"
    )
