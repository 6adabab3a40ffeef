"""Review author profiles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, months_between

from earshot.functions.calendar import month_of
from earshot.warehouse.star import (
    StarSchema,
    average_rating,
    read_clean_reviews,
    open_star_schema,
    review_count,
    compute_review_totals,
)


def build_author_profiles(star: StarSchema) -> DataFrame:
    """Return each author's activity, average rating and most reviewed genre.

    Rolls up from podcast to genre to author level, with partial aggregation before each shuffle.
    """
    reviews = star.fact_with(
        itunes_id=star.dimension.select("itunes_id", "primary_genre")
    )
    time_range_aggs = (
        F.min("first_review_at").alias("first_review_at"),
        F.max("last_review_at").alias("last_review_at"),
    )
    author_genre_totals = (
        compute_review_totals(reviews, "author_id", "primary_genre", "itunes_id")
        .groupBy("author_id", "primary_genre")
        .agg(
            review_count(),
            count("*").alias("podcast_count"),
            F.sum("rating_sum").alias("rating_sum"),
            *time_range_aggs,
        )
    )
    favourite_genre = expr(
        "min_by(primary_genre, struct(-review_count, primary_genre))"
        " FILTER (WHERE primary_genre IS NOT NULL)"
    )
    return author_genre_totals.groupBy("author_id").agg(
        review_count(),
        F.sum("podcast_count").alias("podcast_count"),
        average_rating(),
        *time_range_aggs,
        favourite_genre.alias("favourite_genre"),
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of first review."""
    active_months = reviews.select(
        "author_id", month_of("created_at").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("author_id"))
    months_since = months_between("month", "cohort_month").cast("int")
    cohort_counts = (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_reviewers"))
    )
    # Every author is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_reviewers / cohort_size AS retention"
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's activity, average rating and favourite genre."""
    return build_author_profiles(open_star_schema(spark, data_dir))


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author retention by first-review cohort."""
    return compute_cohort_retention(read_clean_reviews(spark, data_dir))
