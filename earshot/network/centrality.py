"""PageRank of podcasts in the network of shared authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.network.solver import solve
from earshot.warehouse.star import read_clean_reviews


def compute_audience_pagerank(
    reviews: DataFrame, teleport_prob: float = 0.15, relative_error: float = 0.01
) -> DataFrame:
    """Compute each podcast's PageRank: its stationary probability under a random walk.

    The walk jumps to a random podcast with probability `teleport_prob`, and otherwise moves to one
    of the podcast's authors and then to one of that author's podcasts. Normalized by audience size,
    the balance equations are symmetric, so conjugate gradient solves them in far fewer passes than
    power iteration. The inverse matrix is non-negative, so small relative residuals guarantee small
    relative errors.
    """
    coupling = f"{1 - teleport_prob!r}d / author_degree"
    aggregates = (
        expr(f"count(*) - sum(if(author_degree = 1, {coupling}, 0)) AS diagonal"),
        expr(f"count(*) - sum({coupling}) AS scale"),
    )
    with AudienceGraph(build_distinct_links(reviews), *aggregates) as graph:
        # Normalizing by the sum can double the error.
        tolerance = relative_error / (2 + relative_error)
        system = graph.podcasts.withColumns(
            {"target": lit(1.0), "tolerance": lit(tolerance)}
        )
        solution = solve(graph, system, coupling).join(graph.podcasts, "podcast")
    total = solution.select(expr("sum(x * audience)")).scalar()
    return solution.select(
        "podcast_id",
        col("audience").alias("reviewer_count"),
        (expr("x * audience") / total).alias("score"),
    )


def podcast_audience_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank podcasts by their centrality in the network of shared authors."""
    return compute_audience_pagerank(read_clean_reviews(spark, data_dir))
