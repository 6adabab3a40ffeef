"""Tests for the linear solver against a dense NumPy reference solution."""

import random

import numpy as np
import pytest

from earshot.network.graph import AudienceGraph, build_distinct_links
from earshot.network.solver import solve
from tests.support import make_df, rows, shuffle_meter


@pytest.mark.usefixtures("large_data_plans")
def test_iterations_do_not_reshuffle_edges(spark, tmp_path):
    rng = random.Random(2)
    podcasts_by_author = [range(12), *(rng.sample(range(30), 4) for _ in range(3000))]
    edges = [
        (podcast, author)
        for author, podcasts in enumerate(podcasts_by_author)
        for podcast in podcasts
    ]
    adjacency = np.zeros((30, len(podcasts_by_author)))
    adjacency[tuple(zip(*edges))] = 1
    matrix = (
        np.diag(adjacency.sum(axis=1))
        - 0.5 * adjacency / adjacency.sum(axis=0) @ adjacency.T
    )

    reviews = make_df(spark, "podcast_id int, author_id int", edges)
    with AudienceGraph(build_distinct_links(reviews)) as graph:
        system = graph.podcasts.selectExpr(
            "podcast",
            "degree AS diagonal",
            "degree AS scale",
            "1d AS target",
            "1e-4 AS tolerance",
        )
        with shuffle_meter(spark, tmp_path) as shuffle_metrics:
            solution = solve(graph, system, "0.5d / author_degree")
    actual = dict(
        rows(solution.join(graph.podcasts, "podcast").select("podcast_id", "x"))
    )
    assert actual == pytest.approx(
        dict(enumerate(np.linalg.solve(matrix, np.ones(30)))), rel=1e-4
    )
    assert 0 < shuffle_metrics["rows"] < 1.5 * len(edges)
