"""Summaries and rankings by podcast, artist, genre and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, row_number

from earshot.operators.joins import skew_join
from earshot.operators.ranking import top_n_per_group
from earshot.storage.scratch import materialize_for_reuse
from earshot.warehouse.star import StarSchema, average_rating, open_star_schema

_MAX_CUTOFFS = 1_000_000


def build_scorecards(star: StarSchema) -> DataFrame:
    """Return review counts, rating statistics and the review time range for each dimension row.

    Grouping sets aggregate each podcast's reviews overall, by author and by rating in one pass.
    The median is exact and is computed from rating frequencies rather than individual reviews.
    """
    join_key = star.link
    grouped_stats = star.reviews.groupingSets(
        [[join_key], [join_key, "author_id"], [join_key, "rating"]],
        join_key,
        "author_id",
        "rating",
    ).agg(
        expr("grouping(author_id) = 0 AS of_author"),
        expr("grouping(rating) = 0 AS of_rating"),
        expr("count(*) AS reviews"),
        expr("avg(rating) AS mean"),
        expr("stddev_samp(rating) AS stddev"),
        expr("min(created_at) AS first_review_at"),
        expr("max(created_at) AS last_review_at"),
    )
    overall_filter = "FILTER (WHERE NOT of_author AND NOT of_rating)"
    scorecards = grouped_stats.groupBy(join_key).agg(
        expr("max(reviews) AS review_count"),
        expr("count_if(of_author) AS reviewer_count"),
        expr(f"max(mean) {overall_filter} AS average_rating"),
        expr(
            "percentile(rating, 0.5, reviews) FILTER (WHERE of_rating) AS median_rating"
        ),
        expr(f"max(stddev) {overall_filter} AS rating_stddev"),
        expr("min(first_review_at) AS first_review_at"),
        expr("max(last_review_at) AS last_review_at"),
    )
    return (
        star.dimension.join(scorecards, join_key, "left")
        .select("itunes_id", "title", *scorecards.columns[1:])
        .fillna(0, ["review_count", "reviewer_count"])
    )


def rank_podcasts_by_genre(
    star: StarSchema, top_n: int = 10, prior_weight: int = 20
) -> DataFrame:
    """Return the top podcasts per genre by Bayesian average rating.

    The prior is equivalent to `prior_weight` additional reviews at the genre's mean rating.
    """
    podcasts = star.described_totals("primary_genre", "title").filter(
        "primary_genre IS NOT NULL"
    )
    podcasts = materialize_for_reuse(podcasts, "totals")
    genre_means = podcasts.groupBy("primary_genre").agg(
        average_rating().alias("genre_mean")
    )
    weighted_ratings = skew_join(
        podcasts, genre_means, "primary_genre", "left"
    ).selectExpr(
        "primary_genre",
        "itunes_id",
        "title",
        "review_count",
        "rating_sum / review_count AS average_rating",
        f"(rating_sum + {prior_weight} * genre_mean) / (review_count + {prior_weight})"
        " AS weighted_rating",
    )
    order_by = [desc("weighted_rating"), desc("review_count"), "itunes_id"]
    rankings = top_n_per_group(weighted_ratings, ["primary_genre"], order_by, top_n)
    return rankings.select("primary_genre", "place", *weighted_ratings.columns[1:])


def aggregate_by_artist(star: StarSchema) -> DataFrame:
    """Return each artist's podcast, episode and review totals and most reviewed podcast."""
    podcasts = star.dimension.join(star.totals(), "itunes_id", "left")
    return podcasts.groupBy("artist_name").agg(
        count("*").alias("podcast_count"),
        F.sum("track_count").alias("total_tracks"),
        expr("coalesce(sum(review_count), 0) AS review_count"),
        average_rating(),
        expr(
            "min_by(itunes_id, struct(-review_count, itunes_id)) FILTER (WHERE review_count > 0)"
        ).alias("top_itunes_id"),
    )


def build_category_genre_crosswalk(star: StarSchema) -> DataFrame:
    """Compute each category's distribution of primary genres and flag the most common genre."""
    genres = star.dimension.select("podcast_id", "primary_genre").filter(
        "primary_genre IS NOT NULL"
    )
    pair_counts = (
        genres.groupBy("podcast_id", "primary_genre")
        .count()
        .join(star.categories.distinct(), "podcast_id")
        .groupBy("category", "primary_genre")
        .agg(F.sum("count").alias("podcast_count"))
    )
    category_window = Window.partitionBy("category")
    rank = row_number().over(
        category_window.orderBy(desc("podcast_count"), "primary_genre")
    )
    share = col("podcast_count") / F.sum("podcast_count").over(category_window)
    return pair_counts.withColumns({"share": share, "is_best": rank == 1})


def get_latest_reviews(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the latest `top_n` distinct reviews for each podcast.

    A first pass over ids and timestamps finds each podcast's cutoff, its `top_n`-th latest review
    time. Older reviews and duplicates are dropped in the scan stage, before any text is shuffled.
    Only the latest `_MAX_CUTOFFS` cutoffs are broadcast, which cover the most active podcasts.
    """
    review_times = star.fact.select(
        "itunes_id", col("created_at").alias("cutoff")
    ).distinct()
    cutoffs = (
        top_n_per_group(review_times, ["itunes_id"], [desc("cutoff")], top_n)
        .filter(col("place") == top_n)
        .orderBy(desc("cutoff"), "itunes_id")
        .limit(_MAX_CUTOFFS)
    )
    tie_breakers = ("author_id", "title", "content", "rating")
    reviews = (
        star.fact.join(broadcast(cutoffs), "itunes_id", "left")
        .filter("cutoff IS NULL OR created_at >= cutoff")
        .select("itunes_id", "created_at", *tie_breakers)
        .distinct()
    )
    latest = top_n_per_group(
        reviews, ["itunes_id"], [desc("created_at"), *tie_breakers], top_n
    )
    return latest.select("itunes_id", "place", "created_at", *tie_breakers)


def podcast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reviews of every podcast in the dimension."""
    return build_scorecards(open_star_schema(spark, data_dir))


def top_podcasts_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten podcasts per genre by Bayesian average rating, to discount small samples."""
    return rank_podcasts_by_genre(open_star_schema(spark, data_dir))


def artist_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll podcasts and their reviews up to the artist or network that publishes them."""
    return aggregate_by_artist(open_star_schema(spark, data_dir))


def category_genre_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source categories to the genres returned by the lookup service."""
    return build_category_genre_crosswalk(open_star_schema(spark, data_dir))


def latest_reviews_per_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest reviews of each podcast for its dashboard page."""
    return get_latest_reviews(open_star_schema(spark, data_dir))
