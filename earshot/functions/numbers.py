"""Predicates on floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Check whether the number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")
