"""Checks for NOT NULL and primary key constraints, which Parquet tables don't enforce."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earshot.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table. No rows are published."""


class KeyRange(NamedTuple):
    """Minimum and maximum key values. Both are None if the table has no key or no rows."""

    lowest: Any = None
    highest: Any = None


def check_constraints(df: DataFrame, spec: TableSpec) -> KeyRange:
    """Raise `ConstraintViolation` for a null in a required column or a duplicate key.

    A single pass over the constrained columns runs both checks and computes the returned key range.
    """
    checks = {f"null {name}": f"count_if({name} IS NULL)" for name in spec.required}
    key, group_cols = spec.key or "NULL", []
    if spec.generated_key:
        # Generated keys form consecutive runs, so shuffle only one 64-bit mask per 64 keys.
        group_cols = [expr(f"shiftright({key}, 6)")]
        distinct_count_expr = f"bit_count(bit_or(shiftleft(1L, int({key} & 63))))"
        checks[f"repeated {key}"] = f"count({key}) - {distinct_count_expr}"
    elif spec.key:
        group_cols = [key]
        checks[f"repeated {key}"] = "count(*) - 1"

    group_stats = df.groupBy(*group_cols).agg(
        expr(f"min({key}) AS lowest"),
        expr(f"max({key}) AS highest"),
        *(expr(f"{count_expr} AS `{check}`") for check, count_expr in checks.items()),
    )
    (stats,) = group_stats.selectExpr(
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        *(f"sum(`{check}`) AS `{check}`" for check in checks),
    ).collect()

    violations = [
        f"{stats[check]} rows with {check}" for check in checks if stats[check]
    ]
    if violations:
        raise ConstraintViolation(f"{spec.name}: {', '.join(violations)}")
    return KeyRange(stats["lowest"], stats["highest"])
