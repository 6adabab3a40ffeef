"""Daily review time series for each podcast.

Windows run over one row per podcast and day, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    unix_date,
)
from pyspark.sql.window import WindowSpec

from earshot.functions.calendar import day_of
from earshot.warehouse.star import StarSchema, open_star_schema


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-podcast window from `start` to `end` days relative to the current row's date."""
    podcast_window = Window.partitionBy("itunes_id").orderBy(unix_date("review_date"))
    return podcast_window.rangeBetween(start, end)


def compute_rolling_ratings(star: StarSchema) -> DataFrame:
    """Compute trailing 30-day and cumulative ratings for each podcast and day with reviews."""
    window_30d = _day_range_window(-29, 0)
    lifetime_window = _day_range_window(Window.unboundedPreceding, 0)
    total_reviews = F.sum("review_count")
    rating_sum = F.sum("rating_sum")
    return star.totals(review_date=day_of("created_at")).select(
        "itunes_id",
        "review_date",
        col("review_count").alias("day_count"),
        total_reviews.over(window_30d).alias("count_30d"),
        (rating_sum.over(window_30d) / total_reviews.over(window_30d)).alias(
            "rating_30d"
        ),
        (rating_sum.over(lifetime_window) / total_reviews.over(lifetime_window)).alias(
            "lifetime_rating"
        ),
    )


def detect_review_bursts(
    star: StarSchema, min_reviews: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days with at least `min_reviews` and `factor` times the trailing daily average."""
    daily_totals = star.fact.groupBy(
        "itunes_id", day_of("created_at").alias("review_date")
    ).agg(
        count("*").alias("day_count"),
        count_distinct("author_id").alias("reviewer_count"),
        F.sum("rating").alias("rating_sum"),
    )
    lookback_window = _day_range_window(-lookback_days, -1)
    prior_count = F.sum("day_count").over(lookback_window)
    return daily_totals.select(
        "itunes_id",
        "review_date",
        "day_count",
        coalesce(prior_count, lit(0)).alias("prior_count"),
        "reviewer_count",
        expr("rating_sum / day_count AS day_rating"),
        (F.sum("rating_sum").over(lookback_window) / prior_count).alias("prior_rating"),
    ).filter(
        f"day_count >= {min_reviews} AND {lookback_days} * day_count >= {factor} * prior_count"
    )


def podcast_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each podcast's trailing 30-day and cumulative average rating over time."""
    return compute_rolling_ratings(open_star_schema(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a podcast's daily review volume, which may indicate a rating campaign."""
    return detect_review_bursts(open_star_schema(spark, data_dir))
