"""The bipartite graph of authors and the podcasts they review.

Iterative jobs pass messages from podcasts to their authors and back. This costs one row per link,
whereas the podcast-to-podcast projection would be quadratic in each author's degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from earshot.operators.joins import skew_join
from earshot.storage.scratch import materialize, release


class AudienceGraph:
    """Bipartite graph built from `links`: one row per (`podcast_id`, `author_id`) with a `weight`.

    `edges` holds the links of authors with multiple podcasts, keyed by numeric node id; other
    authors connect no podcasts. `podcasts` holds the node id (`podcast`), `podcast_id`, link count
    (`audience`), edge count (`degree`) and any extra `aggregates`. These can reference the link
    columns, their per-author sums (`author_<name>`) and `author_degree`.

    Use as a context manager to release the materialized `edges` on exit; `podcasts` stays readable.
    """

    def __init__(self, links: DataFrame, *aggregates: Column):
        # Sorting makes equal ids adjacent, so the long ids compress well in files and shuffles.
        links = materialize(links.sortWithinPartitions("podcast_id"), "links")
        value_cols = [
            name for name in links.columns if name not in ("podcast_id", "author_id")
        ]
        authors = links.groupBy("author_id").agg(
            count("*").alias("author_degree"),
            *(F.sum(name).alias(f"author_{name}") for name in value_cols),
        )
        author_nodes = _assign_node_ids(authors.filter("author_degree > 1"), "author")
        enriched_links = skew_join(links, author_nodes, "author_id", "left").drop(
            "author_id"
        )
        enriched_links = materialize(
            enriched_links.sortWithinPartitions("podcast_id"), "connected"
        )
        links_with_defaults = enriched_links.fillna(1, "author_degree").withColumns(
            {f"author_{name}": coalesce(f"author_{name}", name) for name in value_cols}
        )
        podcasts = links_with_defaults.groupBy("podcast_id").agg(
            count("*").alias("audience"), count("author").alias("degree"), *aggregates
        )
        self.podcasts = _assign_node_ids(podcasts, "podcast")

        podcast_node_ids = self.podcasts.select("podcast_id", "podcast")
        shared_author_links = enriched_links.filter("author IS NOT NULL")
        edges = skew_join(shared_author_links, podcast_node_ids, "podcast_id", "left")
        self.edges = materialize(
            edges.select(
                "podcast", "author", "weight", "author_degree", "author_weight"
            ),
            "edges",
        )
        for intermediate in (links, author_nodes, enriched_links):
            release(intermediate)

    def __enter__(self) -> AudienceGraph:
        return self

    def __exit__(self, *_: object) -> None:
        release(self.edges)


def _assign_node_ids(nodes: DataFrame, id_col: str) -> DataFrame:
    """Assign each node a unique numeric id, materialized so it stays stable across retries."""
    return materialize(nodes.withColumn(id_col, monotonically_increasing_id()), id_col)


def build_distinct_links(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews into one link of weight 1 per podcast and author."""
    return (
        reviews.select("podcast_id", "author_id")
        .distinct()
        .withColumn("weight", lit(1))
    )
