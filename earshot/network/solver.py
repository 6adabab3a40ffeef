"""Solver for linear systems with one unknown per podcast, coupled through shared authors.

Uses the Chronopoulos and Gear (1989) variant of the preconditioned conjugate gradient method,
which needs only one global reduction per iteration. The vectors stay distributed; each iteration
is one pass over the edges and one write, which also truncates the lineage. Edges are partitioned
into blocks by author, so a pass shuffles one value per podcast and block in each direction
instead of one per edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from earshot.network.blocks import Blocks, choose_block_count
from earshot.network.graph import AudienceGraph
from earshot.operators.sizes import get_hot_key_threshold
from earshot.storage.scratch import materialize_with_metrics, release

_EDGES_PER_BLOCK = 1 << 21
_INPUT_COLUMNS = ("podcast", "diagonal", "scale", "tolerance")


class NotConverged(RuntimeError):
    """Raised when the iteration limit is reached before all residuals are within tolerance."""


def solve(
    graph: AudienceGraph, system: DataFrame, coupling: str, max_iterations: int = 1000
) -> DataFrame:
    """Return (podcast, x) rows that satisfy, within each podcast's `tolerance`,

        diagonal * x - sum over its edges of (weight * coupling * total) = target

    where `total` is the weighted sum of x over the podcasts of the edge's author. `coupling` is a
    SQL expression over an edge's author columns. `system` has the columns `podcast`, `diagonal`,
    `target`, `tolerance` and `scale` (the full coefficient of a podcast's own x, used as the
    Jacobi preconditioner). The system must be positive definite.
    """
    with _coupling_operator(graph.edges, coupling) as apply_coupling:
        return _iterate(system, apply_coupling, max_iterations)


def _iterate(
    system: DataFrame,
    apply_coupling: Callable[[DataFrame], DataFrame],
    max_iterations: int,
) -> DataFrame:
    state = system.selectExpr(
        *_INPUT_COLUMNS,
        "0d AS x",
        "target AS residual",
        "0d AS direction",
        "0d AS effect",
    )
    checkpoint = state
    alpha = None
    previous_norm = None
    for _ in range(max_iterations):
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, apply_coupling),
            "solver",
            norm="sum(residual * residual / scale)",
            curvature="sum(image * residual / scale)",
            unsettled="count_if(abs(residual) > tolerance)",
        )
        release(checkpoint)
        checkpoint = state
        if not metrics["unsettled"]:
            return state.select("podcast", "x")

        beta = metrics["norm"] / previous_norm if alpha else 0.0
        curvature = metrics["curvature"] - (
            beta * metrics["norm"] / alpha if alpha else 0.0
        )
        alpha = metrics["norm"] / curvature
        previous_norm = metrics["norm"]
        direction_expr = f"(residual / scale + {beta!r}d * direction)"
        effect_expr = f"(image + {beta!r}d * effect)"
        state = state.selectExpr(
            *_INPUT_COLUMNS,
            f"x + {alpha!r}d * {direction_expr} AS x",
            f"residual - {alpha!r}d * {effect_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{effect_expr} AS effect",
        )
    raise NotConverged(f"no solution within {max_iterations} iterations")


@contextmanager
def _coupling_operator(
    edges: DataFrame, coupling: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that maps each podcast's `value` to `coupled`, the edge sum in `solve`.

    The few authors with too many edges for one task are excluded from the blocks and handled with
    a join instead.
    """
    edges = edges.withColumn("factor", expr(f"double(weight * ({coupling}))"))
    is_hot_author = col("author_degree") > get_hot_key_threshold(edges.sparkSession)
    ((edge_count, hot_edge_count),) = edges.select(
        count("*"), count_if(is_hot_author)
    ).collect()
    num_blocks = choose_block_count(
        edges.sparkSession, edge_count - hot_edge_count, _EDGES_PER_BLOCK
    )
    block_expr = f"int(pmod(xxhash64(author), {num_blocks})) AS block"
    regular_edges = edges.filter(~is_hot_author).selectExpr(
        block_expr, "author", "podcast", "weight", "factor"
    )
    hot_edges = edges.filter(is_hot_author)

    def compute_block_sums(block_edges: pa.Table, values: pa.Table) -> pa.Table:
        podcast_idx = pc.index_in(block_edges["podcast"], values["podcast"]).to_numpy()
        author_idx = (
            block_edges["author"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        weighted = (
            block_edges["weight"].to_numpy() * values["value"].to_numpy()[podcast_idx]
        )
        contributions = (
            block_edges["factor"].to_numpy()
            * np.bincount(author_idx, weighted)[author_idx]
        )
        return pa.table(
            {
                "podcast": values["podcast"],
                "part": np.bincount(podcast_idx, contributions),
            }
        )

    def apply_coupling(values: DataFrame) -> DataFrame:
        partial_sums = blocks.apply(
            compute_block_sums, values, "podcast bigint, part double"
        )
        if hot_edge_count:
            edge_values = hot_edges.join(values, "podcast")
            author_totals = edge_values.groupBy("author").agg(
                expr("sum(weight * value) AS total")
            )
            edges_with_totals = hot_edges.join(broadcast(author_totals), "author")
            partial_sums = partial_sums.union(
                edges_with_totals.selectExpr("podcast", "factor * total")
            )
        return partial_sums.groupBy("podcast").agg(F.sum("part").alias("coupled"))

    with Blocks(regular_edges, num_blocks, col("podcast")) as blocks:
        yield apply_coupling


def _with_matvec_product(
    state: DataFrame, apply_coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `image`, the product of the system matrix and the preconditioned residual vector."""
    coupled = apply_coupling(state.selectExpr("podcast", "residual / scale AS value"))
    return state.join(coupled.hint("merge"), "podcast", "left").selectExpr(
        *state.columns, "diagonal * residual / scale - coalesce(coupled, 0) AS image"
    )
