"""Raw input profiling: missing values, cleaning impact, schema drift and delivery delays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline

from earshot import schemas
from earshot.functions.calendar import month_of
from earshot.functions.json_text import infer_field_types
from earshot.functions.text import clean_text, has_non_ascii, has_special_character
from earshot.operators.sizes import repartition_small_input
from earshot.schemas import TableSpec
from earshot.sources.literal import create_literal_dataframe
from earshot.sources.tables import read_source
from earshot.staging.cleaning import read_clean
from earshot.staging.delimited_load import TARGETS
from earshot.staging.documents import read_documents

_PROFILED_TABLES = (schemas.REVIEWS, schemas.PODCASTS, schemas.CATEGORIES)
_DELAY_THRESHOLDS_HOURS = (12, 24, 3 * 24, 7 * 24, 30 * 24, 365 * 24)


def profile_missing_values(
    df: DataFrame, required_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Count null/NaN values and empty strings per column and check required ones, in one pass."""

    def build_metrics_sql(name: str, dtype: str) -> str:
        is_missing = f"`{name}` IS NULL" + (
            f" OR isnan(`{name}`)" if dtype == "double" else ""
        )
        is_empty = f"`{name}` = ''" if dtype == "string" else "false"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count_if({is_missing}) AS missing_count, count_if({is_empty}) AS empty_count,"
            f" {name in required_columns} AS is_required)"
        )

    metrics_sql = ", ".join(build_metrics_sql(name, dtype) for name, dtype in df.dtypes)
    return (
        df.selectExpr(f"array({metrics_sql}) AS columns")
        .selectExpr("inline(columns)")
        .selectExpr("*", "NOT (is_required AND missing_count > 0) AS passed")
    )


def profile_cleaning_impact(df: DataFrame) -> DataFrame:
    """Count the values and characters that cleaning changes per string column, in one pass."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Add one null per column so that an empty table still reports zero counts.
    placeholders_df = create_literal_dataframe(
        df.sparkSession,
        [(name, None) for name in string_columns],
        {"column_name": "string", "value": "string"},
    )
    unpivoted_df = (
        repartition_small_input(df)
        .unpivot([], string_columns, "column_name", "value")
        .union(placeholders_df)
    )
    return (
        unpivoted_df.withColumn("cleaned", clean_text("value"))
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            count_if(has_non_ascii("value")).alias("non_ascii_count"),
            count_if(has_special_character("value")).alias("special_count"),
            expr("count_if(cleaned != value) AS changed_count"),
            expr("count_if(cleaned = '' AND value != '') AS emptied_count"),
            expr("coalesce(sum(length(value)), 0) AS chars_before"),
            expr("coalesce(sum(length(cleaned)), 0) AS chars_after"),
        )
    )


def profile_document_fields(documents_df: DataFrame) -> DataFrame:
    """Return the count and share of documents for each top-level field and JSON type."""
    total_count = documents_df.select(count("*")).scalar()
    return (
        repartition_small_input(documents_df)
        .select(inline(infer_field_types("metadata")))
        .groupBy("field_name", "json_type")
        .agg(count("*").alias("document_count"))
        .withColumn("share", col("document_count") / total_count)
    )


def profile_delivery_delays(
    deliveries_df: DataFrame, thresholds_hours: Sequence[int] = _DELAY_THRESHOLDS_HOURS
) -> DataFrame:
    """Count the cleaned deliveries that are late, per arrival month and lateness threshold."""
    late_counts_sql = ", ".join(
        f"struct({hours} AS limit_hours,"
        f" count_if(received_at - created_at > INTERVAL {hours} HOURS) AS late_count)"
        for hours in thresholds_hours
    )
    return (
        deliveries_df.groupBy(month_of("received_at").alias("received_month"))
        .agg(
            expr("count(*) AS delivery_count"),
            expr(f"array({late_counts_sql}) AS limits"),
        )
        .selectExpr("received_month", "delivery_count", "inline(limits)")
        .selectExpr("*", "late_count / delivery_count AS late_share")
    )


def _profile_each_source(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    report_dfs = [
        profile_fn(read_source(spark, data_dir, spec), spec).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in _PROFILED_TABLES
    ]
    return reduce(DataFrame.union, report_dfs)


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every source column and check NOT NULL constraints."""
    return _profile_each_source(
        spark,
        data_dir,
        lambda df, spec: profile_missing_values(df, TARGETS[spec.name].required),
    )


def text_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text the cleaning rules change or remove in each source column."""
    return _profile_each_source(
        spark, data_dir, lambda df, _: profile_cleaning_impact(df)
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document fields and types to detect schema drift before it breaks a load."""
    return profile_document_fields(read_documents(spark, data_dir))


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many deliveries exceed each lateness threshold, to help tune a stream."""
    return profile_delivery_delays(read_clean(spark, data_dir, schemas.REVIEW_FEED))
