"""Predict a podcast's primary genre from its review text and source categories.

The naive Bayes model is stored as a DataFrame, so it scales with the vocabulary and is applied with
a join. Every review has the sentinel term `ALL_ROWS_TERM`, which provides the review count and
makes every genre a candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from earshot.operators.joins import skew_join
from earshot.operators.projection import ALL_ROWS_TERM, explode_terms
from earshot.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_for_broadcast,
)
from earshot.warehouse.star import StarSchema, open_star_schema

_CATEGORY_MARKER = "#"
_MIN_GAIN_PER_PODCAST = 0.05
_SMOOTHING_PODCASTS = 10


def _build_term_counts(star: StarSchema, training_labels: DataFrame) -> DataFrame:
    """Count the reviews or categories of each podcast that contain each term.

    Returns (itunes_id, genre, term, count). `genre` comes from `training_labels` and is null for
    podcasts that need a prediction.
    """
    reviews = star.spread().fact_with(itunes_id=training_labels)
    listings = star.totals(podcast_id=col("podcast_id"))
    categories = skew_join(listings, training_labels, "itunes_id", "left").join(
        star.categories.distinct(), "podcast_id"
    )
    review_terms = explode_terms(reviews, "title", "content", every_row=True)
    category_terms = explode_terms(categories, "category")
    return (
        review_terms.select("itunes_id", "genre", "term")
        .union(
            category_terms.selectExpr(
                "itunes_id", "genre", f"'{_CATEGORY_MARKER}' || term"
            )
        )
        .groupBy("itunes_id", "genre", "term")
        .count()
    )


def _fit(term_counts: DataFrame, num_training_podcasts: int) -> DataFrame:
    """Return (term, genre, prior, weight), smoothed towards the prior to downweight rare terms.

    Most terms follow the prior genre distribution, and their noise would outweigh the informative
    ones. A term is kept only if its information gain sufficiently exceeds that expected by chance.
    """
    counts = term_counts.groupBy("term", "genre").agg(count("*").alias("podcasts"))
    counts = materialize_for_broadcast(counts, "counts")
    priors = counts.filter(f"term = '{ALL_ROWS_TERM}'").selectExpr(
        "genre", f"podcasts / {num_training_podcasts} AS prior"
    )
    term_window = Window.partitionBy("term")
    gain = F.sum(expr("podcasts * ln(podcasts / (users * prior))")).over(term_window)
    chance_gain = (priors.select(count("*")).scalar() - 1) / 4
    is_informative = col("gain") - chance_gain > col("users") * _MIN_GAIN_PER_PODCAST
    weight = f"log1p(podcasts / ({_SMOOTHING_PODCASTS} * prior)) AS weight"
    return (
        skew_join(counts, priors, "genre", "left")
        .withColumn("users", F.sum("podcasts").over(term_window))
        .withColumn("gain", gain)
        .filter(is_informative | (col("term") == ALL_ROWS_TERM))
        .selectExpr("term", "genre", "prior", weight)
    )


def _select_best_genres(term_counts: DataFrame, model: DataFrame) -> DataFrame:
    terms = term_counts.selectExpr("itunes_id", "term", "1 + ln(count) AS emphasis")
    return (
        skew_join(terms, materialize_for_broadcast(model, "model"), "term")
        .groupBy("itunes_id", "genre")
        .agg(expr("ln(max(prior)) + sum(emphasis * weight) AS score"))
        .groupBy("itunes_id")
        .agg(expr("min_by(genre, struct(-round(score, 6), genre)) AS predicted_genre"))
    )


def predict_genres(star: StarSchema, learn_from_year: int = 2021) -> DataFrame:
    """Train on reviewed podcasts with a genre and a recent release, and predict the rest."""
    metadata = star.dimension.selectExpr(
        "itunes_id", "primary_genre AS genre", "release_date"
    )
    metadata = materialize(metadata, "known")
    training_labels = metadata.filter(f"year(release_date) >= {learn_from_year}").drop(
        "release_date"
    )
    term_counts, metrics = materialize_with_metrics(
        _build_term_counts(star, training_labels),
        "evidence",
        teachers=f"count_if(term = '{ALL_ROWS_TERM}' AND genre IS NOT NULL)",
    )
    model = _fit(term_counts.filter("genre IS NOT NULL"), max(metrics["teachers"], 1))
    unlabelled = term_counts.filter("genre IS NULL").drop("genre")
    return (
        unlabelled.filter(f"term = '{ALL_ROWS_TERM}'")
        .join(_select_best_genres(unlabelled, model), "itunes_id", "left")
        .join(metadata, "itunes_id", "left")
        .selectExpr(
            "itunes_id",
            "genre AS known_genre",
            "count AS review_count",
            "predicted_genre",
        )
    )


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre of podcasts with a missing genre or stale metadata."""
    return predict_genres(open_star_schema(spark, data_dir))
