"""Tests that validate graph jobs against brute-force results and ground-truth communities."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from earshot.network import centrality, communities
from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.network.solver import NotConverged
from tests.support import (
    make_clustered_reviews,
    make_df,
    rows,
    run_sql,
    shuffle_meter,
)


def reference_pagerank(edges: list[tuple]) -> dict[str, float]:
    (podcasts, podcast), (_, author) = (
        np.unique(ids, return_inverse=True) for ids in zip(*edges)
    )
    scores = np.full(len(podcasts), 1 / len(podcasts))
    for _ in range(200):
        author_scores = np.bincount(author, (scores / np.bincount(podcast))[podcast])
        contributions = np.bincount(
            podcast, (author_scores / np.bincount(author))[author]
        )
        scores = 0.15 / len(podcasts) + 0.85 * contributions
    return dict(zip(podcasts.tolist(), scores))


def assert_matches_reference_pagerank(spark, source: str) -> None:
    edges = run_sql(
        source, "SELECT DISTINCT podcast_id, author_id FROM extract_reviews"
    )
    result = centrality.podcast_audience_rank(spark, source).collect()
    assert {podcast: count for podcast, count, _ in result} == Counter(
        p for p, _ in edges
    )
    scores = {podcast: score for podcast, _, score in result}
    assert scores == pytest.approx(reference_pagerank(edges), rel=0.01)
    assert sum(score for *_, score in result) == pytest.approx(1)


@pytest.mark.usefixtures("either_plan")
def test_detects_ground_truth_communities(spark):
    rng = random.Random(3)
    edges = [
        (f"{cluster}{podcast}", f"{cluster}-fan-{author}")
        for cluster in "abc"
        for author in range(60)
        for podcast in rng.sample(range(10), 4)
    ]
    edges += [(podcast, "everywhere") for podcast, _ in edges] + [
        ("lonely", "one-timer")
    ]
    result = communities.detect_communities(
        make_df(spark, "podcast_id string, author_id string", edges)
    )

    members = defaultdict(set)
    for podcast, community, size, _, cohesion in result.collect():
        members[community].add(podcast)
        assert (size, cohesion) == (1, None) if podcast == "lonely" else cohesion > 0.9
    expected = [{f"{cluster}{podcast}" for podcast in range(10)} for cluster in "abc"]
    assert sorted(members.values(), key=min) == [*expected, {"lonely"}]
    assert all(community in podcasts for community, podcasts in members.items())


def test_small_communities_are_not_merged_into_larger_ones_with_shared_authors(spark):
    rng = random.Random(4)
    large = [[f"large{cluster}-{i}" for i in range(6)] for cluster in range(8)]
    small = [[f"small{cluster}-{i}" for i in range(3)] for cluster in range(20)]
    histories = [rng.sample(podcasts, 4) for podcasts in large for _ in range(100)]
    histories += [
        podcasts
        + [p for cluster in rng.sample(large, 4) for p in rng.sample(cluster, 4)]
        for podcasts in small
        for _ in range(12)
    ]
    edges = [
        (podcast, f"fan{i}")
        for i, reviewed in enumerate(histories)
        for podcast in reviewed
    ]
    result = communities.detect_communities(
        make_df(spark, "podcast_id string, author_id string", edges)
    )

    members = defaultdict(set)
    for row in result.collect():
        members[row.community_id].add(row.podcast_id)
    assert sum(set(podcasts) in members.values() for podcasts in small) == len(small)
    assert all(set(podcasts) in members.values() for podcasts in large)


def test_separates_hundreds_of_sparsely_linked_communities(spark):
    members = defaultdict(set)
    for row in communities.detect_communities(make_clustered_reviews(spark)).collect():
        members[row.community_id].add(row.podcast_id)
    expected = [
        {f"{cluster}-{podcast}" for podcast in range(10)} for cluster in range(200)
    ]
    assert sum(detected in expected for detected in members.values()) >= 190


def test_label_propagation_raises_when_not_converged(spark):
    with AudienceGraph(build_distinct_links(make_clustered_reviews(spark))) as graph:
        with pytest.raises(NotConverged):
            communities.propagate_labels(graph, max_iterations=1)


def test_label_votes_from_high_degree_authors_are_not_shuffled(spark, tmp_path):
    edges = [
        (f"{author}{podcast}", author) for author in "ab" for podcast in range(500)
    ]
    reviews = make_df(spark, "podcast_id string, author_id string", edges)
    with shuffle_meter(spark, tmp_path) as shuffle_stats:
        result = communities.detect_communities(reviews).collect()
    assert len(result) == 1000 and all(
        row.community_id[0] == row.podcast_id[0] for row in result
    )
    assert 0 < shuffle_stats["rows"] < 500 * 500


def test_labels_are_unchanged_when_high_degree_podcasts_span_multiple_blocks(spark):
    rng = random.Random(8)
    edges = [
        (podcast, f"{cluster}-fan-{author}")
        for cluster in "abcdef"
        for author in range(30)
        for podcast in [
            "hit",
            *(f"{cluster}{i}" for i in rng.sample(range(20), author % 5)),
        ]
    ]
    reviews = make_df(spark, "podcast_id string, author_id string", edges)
    with AudienceGraph(build_distinct_links(reviews)) as graph:
        multi_block_labels = communities.propagate_labels(graph, votes_per_block=200)
        assert rows(multi_block_labels) == rows(communities.propagate_labels(graph))
