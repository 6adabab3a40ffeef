"""Build small DataFrames from literal values without starting Python workers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_empty_dataframe(
    spark: SparkSession, column_types: Mapping[str, str]
) -> DataFrame:
    """Create an empty DataFrame with the given column names and SQL types."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return spark.sql(f"SELECT {null_columns_sql} WHERE false")


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from `rows` with the given column names and SQL types."""
    if not rows:
        return create_empty_dataframe(spark, column_types)
    df = spark.createDataFrame(pa.table(dict(zip(column_types, zip(*rows)))))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )
