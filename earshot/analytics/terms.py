"""Terms that distinguish positive reviews from negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from earshot.operators.projection import explode_terms
from earshot.operators.ranking import top_n_per_group
from earshot.warehouse.star import StarSchema, open_star_schema


def find_distinctive_terms(
    star: StarSchema, top_n: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Return each genre's top terms for positive (rating >= 4) and negative (<= 2) reviews.

    Terms are ranked by the smoothed ratio of their review counts in the two classes.
    """
    polarity_filter = "primary_genre IS NOT NULL AND (rating >= 4 OR rating <= 2)"
    reviews = star.spread().described_fact("primary_genre").filter(polarity_filter)
    term_counts = (
        explode_terms(reviews, "content")
        .groupBy("primary_genre", "term")
        .agg(
            expr("count_if(rating >= 4) AS good"), expr("count_if(rating <= 2) AS bad")
        )
    )
    polarity_counts = term_counts.selectExpr(
        "primary_genre",
        "term",
        "stack(2, 'praise', good, bad, 'complaint', bad, good)"
        " AS (side, review_count, opposite_count)",
    ).filter(f"review_count >= {min_reviews}")
    smoothed_ratio = expr("(review_count + 1) / (opposite_count + 1)")
    top_terms = top_n_per_group(
        polarity_counts,
        ["primary_genre", "side"],
        [smoothed_ratio.desc(), "term"],
        top_n,
    )
    return top_terms.select(
        "primary_genre", "side", "place", "term", "review_count", "opposite_count"
    )


def praise_and_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that distinguish positive from negative reviews in each genre."""
    return find_distinctive_terms(open_star_schema(spark, data_dir))
