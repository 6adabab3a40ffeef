"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from earshot.operators.joins import skew_join
from earshot.storage.scratch import materialize, release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in the two-column edge list `edges`.

    `root` is the smallest node in the component. Roots have no row of their own.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize(oriented_edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links, previous_links = materialize(step(links), "links"), links
            release(previous_links)
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return skew_join(links, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        skew_join(links, min_neighbours, "node", "left")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    has_extra_edges = expr("bool_or(is_leaf) AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("id").agg(has_extra_edges).filter("tangled").isEmpty()
