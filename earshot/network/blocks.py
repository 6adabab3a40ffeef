"""Cached graph partitions for iterative jobs, so each iteration shuffles only podcast values."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode

from earshot.operators.joins import JoinIndex
from earshot.storage.scratch import materialize, release


def choose_block_count(
    spark: SparkSession, total_work: int, work_per_block: int
) -> int:
    """Return a block count that scales with the workload, with at least one block per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_work // work_per_block))


class Blocks:
    """Partitions `rows` once by `block`, an id below `count`, and caches the result.

    The `podcasts` expression selects the podcasts whose values a row needs. Each pass uses a
    routing table to shuffle a podcast's values once to each block that needs them, no matter how
    many of the block's rows do. Blocks lost to executor failure are recomputed from `rows`.

    Use as a context manager to release the cached and materialized data on exit.
    """

    def __init__(self, rows: DataFrame, count: int, podcasts: Column):
        self._count = count
        self._rows = (
            rows.repartitionById(count, "block").sortWithinPartitions("block").cache()
        )
        block_podcasts = self._rows.select(
            "block", podcasts.alias("podcast")
        ).distinct()
        routes = block_podcasts.groupBy("podcast").agg(
            collect_list("block").alias("blocks")
        )
        self._routes = materialize(routes, "routes")
        self._index = JoinIndex(self._routes, "podcast")

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._index.release()
        self._rows.unpersist()
        release(self._routes)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        values: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block's rows and the `values` they need (one row per `podcast`)."""
        routed = (
            self._index.join(values)
            .select(explode("blocks").alias("block"), *values.columns)
            .repartitionById(self._count, "block")
        )
        return (
            self._rows.groupBy("block")
            .cogroup(routed.groupBy("block"))
            .applyInArrow(func, schema)
        )
