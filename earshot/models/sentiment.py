"""Review sentiment classification using naive Bayes over hashed unigrams and bigrams.

Training is a single aggregation, and the model has at most one row per bucket regardless of
vocabulary size. More `buckets` mean fewer collisions on a large corpus, but a larger broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr, lit, xxhash64

from earshot.functions.text import words
from earshot.operators.projection import explode_range
from earshot.operators.sizes import repartition_small_input
from earshot.storage.scratch import materialize_with_metrics
from earshot.warehouse.star import read_clean_reviews

DEFAULT_BUCKETS = 1 << 22
_BIAS_FEATURE = -1

# Weights are fixed-point integers in this unit, so identical texts get exactly equal scores.
_WEIGHT_UNIT = 1e-6


def _extract_features(reviews: DataFrame, buckets: int, *keep_cols: str) -> DataFrame:
    """Return one row per hashed unigram and bigram, plus one bias row per review."""
    tokens = reviews.select(
        *keep_cols, words(concat_ws(" ", "title", "content")).alias("tokens")
    )
    return tokens.selectExpr(
        "*", "posexplode(array_append(tokens, NULL)) AS (position, word)"
    ).selectExpr(
        *keep_cols,
        f"""explode(array(
                if(word IS NULL, {_BIAS_FEATURE}, pmod(hash(word), {buckets})),
                pmod(hash(get(tokens, position - 1), ' ', word), {buckets})
            )) AS feature""",
    )


def _with_sentiment_label(reviews: DataFrame) -> DataFrame:
    return repartition_small_input(reviews).withColumn(
        "is_positive", col("rating") >= 4
    )


def fit_sentiment(reviews: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Return (feature, weight): each feature's contribution to the log-odds of a rating >= 4."""
    counts, totals = materialize_with_metrics(
        _extract_features(_with_sentiment_label(reviews), buckets, "is_positive")
        .groupBy("feature")
        .agg(
            expr("count_if(is_positive) AS good"),
            expr("count_if(NOT is_positive) AS bad"),
        ),
        "sentiment",
        good="1 + coalesce(sum(good), 0)",
        bad="1 + coalesce(sum(bad), 0)",
    )
    # Smooth in proportion to the class totals, so that an unseen feature has weight 0.
    positive_share = totals["good"] / (totals["good"] + totals["bad"])
    log_ratio = f"log1p(good / {2 * positive_share!r}d) - log1p(bad / {2 - 2 * positive_share!r}d)"
    log_odds = f"if(feature = {_BIAS_FEATURE}, log1p(good) - log1p(bad), {log_ratio})"
    return counts.selectExpr(
        "feature", f"bigint({log_odds} / {_WEIGHT_UNIT}) AS weight"
    )


def score_sentiment(
    reviews: DataFrame, model: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each review with `score`, the probability that it is positive given only its text.

    Features aren't independent, so their summed weight is divided by the square root of their
    count. `buckets` must match the value used to fit the model.
    """
    output_cols = ("podcast_id", "author_id", "created_at", "rating", "is_positive")
    labelled = _with_sentiment_label(reviews).withColumn(
        "text", xxhash64("title", lit(";"), "content")
    )
    is_bias = f"feature = {_BIAS_FEATURE}"
    # Safe to broadcast: the model has at most `buckets` + 1 rows of two numeric columns.
    weight_sums = (
        _extract_features(labelled, buckets, *output_cols, "text")
        .join(broadcast(model), "feature", "left")
        .groupBy(*output_cols, "text")
        .agg(
            expr(f"count_if({is_bias}) AS copies"),
            expr("count(*) AS features"),
            expr(f"coalesce(max(weight) FILTER (WHERE {is_bias}), 0) AS prior"),
            expr(f"coalesce(sum(weight) FILTER (WHERE NOT {is_bias}), 0) AS evidence"),
        )
    )
    log_odds = f"(prior + evidence / copies / sqrt(features / copies)) * {_WEIGHT_UNIT}"
    scored = weight_sums.selectExpr(
        *output_cols, f"1 / (1 + exp(-{log_odds})) AS score", "copies"
    )
    return explode_range(scored, "copy", upto="copies").select(*output_cols, "score")


def predict_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2021-01-01",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Train on reviews before `cutoff` and score the rest to find rating/text mismatches."""
    reviews = read_clean_reviews(spark, data_dir)
    is_training = col("created_at") < lit(cutoff).cast("timestamp_ntz")
    model = fit_sentiment(reviews.filter(is_training), buckets)
    return score_sentiment(reviews.filter(~is_training), model, buckets)
