"""Podcast ratings adjusted for reviewer bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from earshot.functions.numbers import is_finite
from earshot.network.graph import AudienceGraph
from earshot.network.solver import solve
from earshot.warehouse.star import read_clean_reviews


def compute_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5.0, absolute_error: float = 0.0005
) -> DataFrame:
    """Fit `rating = mean + podcast + author` and return the global mean plus each podcast's bias.

    The biases minimise squared error with L2 regularisation of strength `penalty`. Author biases
    are eliminated algebraically, leaving one equation per podcast. That system's inverse is
    non-negative, so residuals within `absolute_error` times each row sum guarantee the error bound.
    """
    edges = (
        reviews.filter(is_finite("rating"))
        .groupBy("podcast_id", "author_id")
        .agg(count("*").alias("weight"), F.sum("rating").alias("stars"))
    )
    coupling = f"1 / (author_weight + {penalty!r}d)"
    self_coupling = f"pow(weight, 2) * {coupling}"
    measures = {
        "review_count": "sum(weight)",
        "rating_sum": "sum(stars)",
        "diagonal": f"{penalty!r}d + sum(weight - if(author_degree = 1, {self_coupling}, 0))",
        "scale": f"{penalty!r}d + sum(weight - {self_coupling})",
        "net_stars": f"sum(stars - weight * {coupling} * author_stars)",
        "net_weight": f"sum(weight - weight * {coupling} * author_weight)",
    }
    aggregates = (expr(sql).alias(name) for name, sql in measures.items())
    with AudienceGraph(edges, *aggregates) as graph:
        (global_mean,) = graph.podcasts.selectExpr(
            "sum(rating_sum) / sum(review_count)"
        ).first()
        global_mean = lit(global_mean).cast("double")
        linear_system = graph.podcasts.withColumns(
            {
                "target": col("net_stars") - global_mean * col("net_weight"),
                "tolerance": (col("net_weight") + penalty) * absolute_error,
            }
        )
        podcast_biases = solve(graph, linear_system, coupling)
    return podcast_biases.join(graph.podcasts, "podcast").select(
        "podcast_id", "review_count", (global_mean + col("x")).alias("adjusted_rating")
    )


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return podcast ratings adjusted for reviewer bias."""
    return compute_adjusted_ratings(read_clean_reviews(spark, data_dir))
