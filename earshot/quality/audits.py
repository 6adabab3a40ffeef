"""Key and row audits that detect join fan-out, dropped rows and double counting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from earshot import schemas
from earshot.operators.joins import fingerprint, skew_join
from earshot.schemas import PARSED_REVIEW, TableSpec
from earshot.sources.tables import read_source
from earshot.staging.cleaning import normalize_columns, is_complete, read_clean
from earshot.staging.documents import read_document_files, with_fields
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import Table

ORPHAN_REVIEWS = TableSpec("orphan_reviews", PARSED_REVIEW | {"reason": "string"})


def find_duplicate_keys(dfs_by_key_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null values that occur more than once in each DataFrame's key column."""
    key_dfs = [
        df.selectExpr(f"'{column}' AS check_name", f"{column} AS key_value")
        for column, df in dfs_by_key_column.items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("check_name", "key_value")
        .agg(count("key_value").alias("row_count"))
        .filter("row_count > 1")
    )


def _count_staged_listings(raw_catalog_df: DataFrame) -> DataFrame:
    """Count the raw catalog rows that reach staging for each normalized podcast id."""
    return (
        normalize_columns(
            raw_catalog_df.select(
                "podcast_id", is_complete(raw_catalog_df).alias("complete")
            )
        )
        .groupBy("podcast_id")
        .agg(count_if("complete").alias("listings"))
    )


def find_orphan_reviews(reviews_df: DataFrame, raw_catalog_df: DataFrame) -> DataFrame:
    """Return cleaned reviews with no staged podcast, noting whether it was dropped or unknown."""
    return (
        skew_join(
            reviews_df, _count_staged_listings(raw_catalog_df), "podcast_id", "left"
        )
        .filter("coalesce(listings, 0) = 0")
        .selectExpr(
            *reviews_df.columns,
            "if(listings IS NULL, 'podcast_unknown', 'podcast_dropped') AS reason",
        )
    )


def reconcile_review_counts(
    raw_reviews_df: DataFrame, raw_catalog_df: DataFrame
) -> DataFrame:
    """Return a single row reconciling review counts from the source to the fact table."""
    podcast_counts_df = (
        normalize_columns(
            raw_reviews_df.withColumn("complete", is_complete(raw_reviews_df))
        )
        .groupBy("podcast_id")
        .agg(
            F.expr("count(*) AS raw"),
            F.expr("count_if(complete) AS complete"),
            F.expr("count_if(complete AND created_at IS NOT NULL) AS staged"),
        )
        .join(_count_staged_listings(raw_catalog_df), "podcast_id", "left")
        .fillna(0, "listings")
    )
    metrics = {
        "source_rows": "raw",
        "dropped_missing": "raw - complete",
        "dropped_bad_time": "complete - staged",
        "staged_rows": "staged",
        "orphan_rows": "if(listings = 0, staged, 0)",
        "multiplied_rows": "staged * greatest(listings - 1, 0)",
        "fact_rows": "staged * listings",
    }
    return podcast_counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )


def find_duplicate_reviews(reviews_df: DataFrame) -> DataFrame:
    """Count exact duplicates and versions for authors with multiple cleaned reviews of a podcast."""
    text_fingerprint = fingerprint(reviews_df, ["title", "content"])
    versions_df = reviews_df.groupBy(
        "podcast_id", "author_id", text_fingerprint, "rating", "created_at"
    ).count()
    return (
        versions_df.groupBy("podcast_id", "author_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS version_count"),
            F.expr("sum(count) - count(*) AS exact_repeats"),
            F.expr("min(created_at) AS first_review_at"),
            F.expr("max(created_at) AS last_review_at"),
            F.expr("min(rating) != max(rating) AS rating_changed"),
        )
        .filter("row_count > 1")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that would fan out fact rows or violate the dimension's unique key."""
    catalog_df = read_clean(spark, data_dir, schemas.PODCASTS)
    documents_df = with_fields(
        read_document_files(spark, data_dir), "metadata", "collection_id"
    )
    return find_duplicate_keys(
        {
            "podcast_id": catalog_df,
            "itunes_id": catalog_df,
            "collection_id": documents_df,
        }
    )


def orphan_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reviews that the fact load would silently drop, with the reason for each."""
    orphans_df = find_orphan_reviews(
        read_clean(spark, data_dir, schemas.REVIEWS),
        read_source(spark, data_dir, schemas.PODCASTS),
    )
    return Table(spark, resolve_output_location(spark, output), ORPHAN_REVIEWS).replace(
        orphans_df
    )


def review_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source review count with dropped, orphaned, loaded and fanned-out rows."""
    return reconcile_review_counts(
        read_source(spark, data_dir, schemas.REVIEWS),
        read_source(spark, data_dir, schemas.PODCASTS),
    )


def repeated_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with multiple reviews of a podcast, separating duplicate loads from edits."""
    return find_duplicate_reviews(read_clean(spark, data_dir, schemas.REVIEWS))
