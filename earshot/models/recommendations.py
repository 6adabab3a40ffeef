"""Community-based podcast recommendations.

Podcasts liked by the same authors are grouped into communities. A podcast's score is the
probability that it receives the author's next like: the author's smoothed share of likes in its
community, times the podcast's share of that community's likes.

All authors rank podcasts identically within a community, and podcasts in communities where an
author has no likes rank by overall popularity. The exact top N can therefore be retrieved from the
top of a few popularity rankings, without cross joining authors and podcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, expr, lit

from earshot.network.communities import propagate_labels
from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.operators.joins import skew_join
from earshot.operators.projection import explode_range
from earshot.operators.ranking import top_n_per_group
from earshot.operators.sequences import Sequences
from earshot.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_for_reuse,
)
from earshot.warehouse.star import read_clean_reviews

_OVERALL_RANKING_ID = -1
_SMOOTHING_LIKES = 3


def _build_popularity_rankings(likes: DataFrame) -> DataFrame:
    """Rank podcasts by likes, per community and overall: (chart, position, podcast_id, likes)."""
    with AudienceGraph(build_distinct_links(likes)) as graph:
        communities = propagate_labels(graph)
    entries = graph.podcasts.join(communities, "podcast", "left").selectExpr(
        f"explode(array_compact(array(label, {_OVERALL_RANKING_ID}))) AS chart",
        "podcast_id",
        "audience AS likes",
    )
    ranked = Sequences.of(entries, "chart", [desc("likes"), "podcast_id"])
    return materialize(ranked.with_running_total("position", lit(1)).rows(), "charts")


def _plan_candidate_retrieval(
    history: DataFrame,
    rankings: DataFrame,
    total_likes: int,
    top_n: int,
    min_likes: int,
) -> DataFrame:
    """Return the retrieval depth and score per like for each eligible author and relevant ranking."""
    ranking_totals = rankings.groupBy("chart").agg(F.sum("likes").alias("size"))
    interests = materialize(
        skew_join(history, rankings.select("podcast_id", "chart"), "podcast_id")
        .groupBy("author_id", "chart")
        .agg(count("*").alias("seen"), count_if("liked").alias("liked"))
        .filter("liked > 0"),
        "interests",
    )
    eligible_authors = interests.filter(
        f"chart = {_OVERALL_RANKING_ID} AND liked >= {min_likes}"
    )
    eligible_authors = eligible_authors.selectExpr("author_id", "liked AS all_liked")
    eligible_interests = skew_join(interests, eligible_authors, "author_id")
    community_affinity = f"if(chart = {_OVERALL_RANKING_ID}, 0, liked / size)"
    return skew_join(
        eligible_interests, ranking_totals, "chart", "left", keys_like=interests
    ).selectExpr(
        "author_id",
        "chart",
        f"seen + {top_n} AS depth",
        f"({community_affinity} + {_SMOOTHING_LIKES} / {total_likes}L)"
        f" / (all_liked + {_SMOOTHING_LIKES}) AS per_like",
    )


def suggestions(reviews: DataFrame, top_n: int = 10, min_likes: int = 3) -> DataFrame:
    """For each author with at least `min_likes` likes, return their `top_n` unreviewed podcasts."""
    history = reviews.groupBy("author_id", "podcast_id").agg(
        expr("max(rating) >= 4 AS liked")
    )
    history, metrics = materialize_with_metrics(
        history, "history", likes="count_if(liked)"
    )
    rankings = _build_popularity_rankings(history.filter("liked"))

    plan = _plan_candidate_retrieval(
        history, rankings, max(metrics["likes"], 1), top_n, min_likes
    )
    join_key = concat_ws(":", "chart", "position").alias("entry")
    positions = explode_range(
        materialize_for_reuse(plan, "readings"), "position", upto="depth"
    )
    candidates = skew_join(
        positions.select("author_id", "per_like", join_key),
        rankings.select("podcast_id", "likes", join_key),
        "entry",
    )
    unreviewed = (
        candidates.groupBy("author_id", "podcast_id")
        .agg(expr("max(per_like * likes) AS score"))
        .join(history, ["author_id", "podcast_id"], "left_anti")
    )
    recommended = top_n_per_group(
        unreviewed, ["author_id"], [desc("score"), "podcast_id"], top_n
    )
    return recommended.select("author_id", "place", "podcast_id", "score")


def recommend_podcasts(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01"
) -> DataFrame:
    """Recommend ten new podcasts to each eligible author, using reviews created before `cutoff`."""
    is_before_cutoff = col("created_at") < lit(cutoff).cast("timestamp_ntz")
    return suggestions(read_clean_reviews(spark, data_dir).filter(is_before_cutoff))
