"""Community detection for podcasts with overlapping audiences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, xxhash64

from earshot.network.blocks import Blocks, choose_block_count
from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.network.solver import NotConverged
from earshot.operators.joins import skew_join
from earshot.storage.scratch import materialize, materialize_with_metrics, release
from earshot.warehouse.star import read_clean_reviews

# If all podcasts updated at once, two that share an audience would swap labels indefinitely.
_LABEL_UPDATE_PERCENT = 80
_VOTES_PER_STEP = 1 << 18
_VOTE_SCHEMA = "podcast bigint, option bigint, volume bigint, heard bigint"


def propagate_labels(
    graph: AudienceGraph,
    min_gain: float = 0.001,
    max_iterations: int = 200,
    votes_per_block: int = 1 << 24,
) -> DataFrame:
    """Run label propagation and return (podcast, label, degree) for podcasts sharing an author.

    Every podcast starts with a unique label. In each iteration, authors propagate all their
    podcasts' labels, and a podcast adopts the label whose votes most exceed those expected from
    the label's volume alone. This increases modularity and stops a very popular podcast from
    absorbing the rest. Iteration stops when the combined modularity gain of all candidate updates
    is below `min_gain`. Raises `NotConverged` if that doesn't happen within `max_iterations`.

    An iteration has one vote per link and distinct label of the link's author. That is too many to
    shuffle, so they are counted within blocks of podcasts. `votes_per_block` does not affect the
    result.
    """
    # `mark` is a positive hash of the podcast id, so it is deterministic across runs.
    initial_state = graph.podcasts.filter("degree > 0").selectExpr(
        "podcast", "degree", "shiftrightunsigned(xxhash64(podcast_id), 1) AS mark"
    )
    state, graph_metrics = materialize_with_metrics(
        initial_state.withColumn("label", col("mark")),
        "labels",
        edges="nvl(sum(degree), 0)",
    )
    with _build_vote_blocks(graph.edges, votes_per_block) as blocks:
        for iteration in range(max_iterations):
            should_update = (
                f"pmod(hash(mark, {iteration}), 100) < {_LABEL_UPDATE_PERCENT}"
            )
            updated = _with_best_label(
                blocks, state, graph_metrics["edges"]
            ).selectExpr(
                "podcast",
                "degree",
                "mark",
                f"if({should_update}, best, label) AS label",
                "gain",
            )
            previous_state = state
            state, metrics = materialize_with_metrics(
                updated, "labels", gain="sum(gain)"
            )
            release(previous_state)
            if (metrics["gain"] or 0) <= min_gain * graph_metrics["edges"]:
                return state.select("podcast", "label", "degree")
    raise NotConverged(f"labels still change after {max_iterations} iterations")


def _build_vote_blocks(edges: DataFrame, votes_per_block: int) -> Blocks:
    """Build a row per block and author, with all their `podcasts` and those in the block (`voted`).

    To avoid skew, the edges of a podcast that would fill much of a block are distributed across
    all blocks by author. There are at most four such hot podcasts per block.
    """
    ((total_votes,),) = edges.selectExpr("nvl(sum(author_degree), 0)").collect()
    block_count = choose_block_count(edges.sparkSession, total_votes, votes_per_block)
    votes_per_podcast = edges.groupBy("podcast").agg(
        F.sum("author_degree").alias("reach")
    )
    hot_podcasts = votes_per_podcast.filter(f"reach > {votes_per_block // 4}")
    block_expr = (
        f"int(pmod(xxhash64(if(reach IS NULL, podcast, author)), {block_count}))"
    )
    authors = (
        edges.join(broadcast(hot_podcasts), "podcast", "left")
        .selectExpr("author", "podcast", f"{block_expr} AS block")
        .repartition(block_count, "author")
        .groupBy("author")
        .agg(expr("collect_list(struct(podcast, block)) AS links"))
        .selectExpr("links", "explode(array_distinct(links.block)) AS block")
        .selectExpr(
            "block",
            "links.podcast AS podcasts",
            "filter(links, link -> link.block = block).podcast AS voted",
        )
    )
    return Blocks(authors, block_count, explode("podcasts"))


def _make_vote_counter(edge_count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a per-block vote counter. It is a closure, so executors don't need this package.

    Each author has one vote per podcast, split across their other podcasts. For a podcast with all
    its edges in the block, only its current and best labels (see `_with_best_label`) are returned.
    """

    def count_votes(authors: pa.Table, podcasts: pa.Table) -> pa.Table:
        def flatten_links(column: str) -> tuple[np.ndarray, np.ndarray]:
            lengths = pc.list_value_length(authors[column]).to_numpy()
            podcast_indices = pc.index_in(
                pc.list_flatten(authors[column]), podcasts["podcast"]
            )
            return (
                np.repeat(np.arange(len(authors)), lengths),
                podcast_indices.to_numpy(),
            )

        node_ids, degrees, labels, podcast_volumes = (
            podcasts[column].to_numpy()
            for column in ("podcast", "degree", "label", "volume")
        )
        candidates, first_indices, label_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        volumes = podcast_volumes[first_indices]
        label_count = len(candidates)

        author, podcast = flatten_links("podcasts")
        # Integer weights make the sums, and therefore ties, independent of row order.
        vote_weights = 1_000_000_000 // (np.bincount(author) - 1)
        author_labels, counts = np.unique(
            author * label_count + label_indices[podcast], return_counts=True
        )
        author_offsets = np.searchsorted(
            author_labels, np.arange(len(authors) + 1) * label_count
        )
        author_labels %= label_count

        author, podcast = flatten_links("voted")
        order = np.argsort(podcast)
        author = author[order]
        podcast = podcast[order].astype(np.int64)
        is_split = np.bincount(podcast, minlength=len(podcasts)) < degrees
        votes_per_edge = np.diff(author_offsets)[author]
        offsets = np.cumsum(votes_per_edge) - votes_per_edge
        batch_ids = offsets[np.searchsorted(podcast, podcast)] // _VOTES_PER_STEP

        results = []
        for edges in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            edge = np.repeat(edges, votes_per_edge[edges])
            voter, target = author[edge], podcast[edge]
            entry = (
                author_offsets[voter]
                + np.arange(len(edge))
                + offsets[edge[0]]
                - offsets[edge]
            )
            votes = vote_weights[voter] * (
                counts[entry] - (author_labels[entry] == label_indices[target])
            )
            pair_keys = target * label_count + author_labels[entry]
            order = np.argsort(pair_keys)
            starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
            vote_sums = np.add.reduceat(votes[order], starts)
            target, candidate = np.divmod(pair_keys[order[starts]], label_count)

            is_current = candidate == label_indices[target]
            degree = degrees[target]
            excess = vote_sums / 1e9 - degree * (
                (volumes[candidate] - is_current * degree) / edge_count
            )
            excess += 1e-9 * np.where(is_current, 1, candidates[candidate] / 2.0**63)
            starts = np.flatnonzero(np.diff(target, prepend=-1))
            best = np.maximum.reduceat(excess, starts).repeat(
                np.diff(starts, append=len(excess))
            )
            keep_mask = is_current | (excess == best) | is_split[target]
            target = target[keep_mask]
            candidate = candidate[keep_mask]
            results.append(
                (
                    node_ids[target],
                    candidates[candidate],
                    volumes[candidate],
                    vote_sums[keep_mask],
                )
            )
        columns = [np.concatenate(chunks) for chunks in zip(*results)]
        return pa.table(columns, ["podcast", "option", "volume", "heard"])

    return count_votes


def _with_best_label(blocks: Blocks, state: DataFrame, edge_count: int) -> DataFrame:
    """Add each podcast's `best` label to `state`, and the `gain` in excess votes from switching."""
    labels = state.select("podcast", "degree", "label")
    volumes = labels.groupBy("label").agg(expr("sum(degree) AS volume"))
    labels_with_volume = skew_join(labels, volumes, "label", "left")
    excess = (
        f"votes - degree * ((volume - if(option = label, degree, 0)) / {edge_count}L)"
    )
    tie_breaker = "1e-9 * if(option = label, 1, option / pow(2, 63))"
    return (
        blocks.apply(_make_vote_counter(edge_count), labels_with_volume, _VOTE_SCHEMA)
        .groupBy("podcast", "option", "volume")
        .agg(expr("sum(heard) / 1e9 AS votes"))
        .join(state, "podcast")
        .withColumn("excess", expr(f"{excess} + {tie_breaker}"))
        .groupBy("podcast", "degree", "mark", "label")
        .agg(
            expr("max_by(option, excess) AS best"),
            expr("max(excess) - sum(if(option = label, excess, 0)) AS gain"),
        )
    )


def _compute_cohesion(graph: AudienceGraph, state: DataFrame) -> DataFrame:
    """Compute each podcast's cohesion: the mean share of its authors' other podcasts with the
    same label. Returns (podcast, label, cohesion)."""
    labelled = skew_join(
        graph.edges, state.select("podcast", "label"), "podcast", "left"
    )
    author_label = xxhash64("author", "label").alias("author_label")
    counts = labelled.groupBy(author_label).count()
    return (
        skew_join(
            labelled.select("*", author_label),
            materialize(counts),
            "author_label",
            "left",
        )
        .groupBy("podcast", "label")
        .agg(expr("avg((count - 1) / (author_degree - 1)) AS cohesion"))
    )


def detect_communities(reviews: DataFrame) -> DataFrame:
    """Assign each podcast to a community, identified by its most reviewed member.

    `cohesion` is the fraction of the podcast's shared audience that stays within the community. A
    podcast that shares no author forms a singleton community with null cohesion.
    """
    with AudienceGraph(build_distinct_links(reviews)) as graph:
        labelled = _compute_cohesion(graph, propagate_labels(graph))
        members = materialize(
            graph.podcasts.join(labelled, "podcast", "left"), "members"
        )
    communities = (
        members.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            expr("min_by(podcast_id, struct(-audience, podcast_id)) AS flagship"),
            count("*").alias("size"),
        )
    )
    return skew_join(members, communities, "label", "left").selectExpr(
        "podcast_id",
        "coalesce(flagship, podcast_id) AS community_id",
        "coalesce(size, 1) AS community_size",
        "audience AS reviewer_count",
        "cohesion",
    )


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of podcasts that share authors, regardless of their official genres."""
    return detect_communities(read_clean_reviews(spark, data_dir))
