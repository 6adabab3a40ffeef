"""Skew-tolerant window operations: previous value, running total and as-of join.

A Spark window processes each group in a single task. Here, large inputs are first range-partitioned
by key and sort order, which splits a hot key into chunks of consecutive rows. The window then runs
per chunk, and the carry-over from preceding chunks comes from a summary with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, spark_partition_id, struct

from earshot.operators.sizes import fits_in_one_task
from earshot.storage.scratch import materialize, materialize_for_reuse


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by a non-null `key` and totally ordered within each group."""

    _rows: DataFrame
    _key: str
    _order: Sequence[Column | str]
    _chunked: bool

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[Column | str]) -> Sequences:
        df = materialize_for_reuse(df, "sequences")
        if fits_in_one_task(df):
            return cls(df, key, order, False)
        # Range boundaries are sampled in a separate pass. Materialize the rows to keep them stable.
        partitioned = df.repartitionByRange(key, *order)
        chunks = materialize(
            partitioned.withColumn("_chunk", spark_partition_id()), "chunks"
        )
        return cls(chunks, key, order, True)

    def rows(self) -> DataFrame:
        return self._rows.drop("_chunk")

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add the last non-null `value` among the group's preceding rows."""

        def last_non_null(column: Column) -> Column:
            return last(column, ignorenulls=True)

        return self._with_prefix(name, value, last_non_null, coalesce, upto=-1)

    def with_running_total(self, name: str, value: Column) -> Sequences:
        """Add the group's cumulative sum of the non-null `value`, including the current row."""

        def add_carry_over(local_sum: Column, carry_over: Column) -> Column:
            return local_sum + coalesce(carry_over, lit(0))

        return self._with_prefix(
            name, value, F.sum, add_carry_over, upto=Window.currentRow
        )

    def _with_prefix(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        upto: int,
    ) -> Sequences:
        start = Window.unboundedPreceding
        partition_cols = [self._key, "_chunk"] if self._chunked else [self._key]
        chunk_window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        local_prefix = aggregate(value).over(chunk_window.rowsBetween(start, upto))
        if not self._chunked:
            return replace(self, _rows=self._rows.withColumn(name, local_prefix))

        chunk_agg = aggregate(value).over(
            chunk_window.rowsBetween(start, Window.unboundedFollowing)
        )
        preceding_chunks = (
            Window.partitionBy(self._key).orderBy("_chunk").rowsBetween(start, -1)
        )
        carry_over = (
            self._rows.select(*partition_cols, chunk_agg.alias("_whole"))
            .distinct()
            .select(
                *partition_cols,
                aggregate(col("_whole")).over(preceding_chunks).alias("_inherited"),
            )
            .filter("_inherited IS NOT NULL")
        )
        joined = self._rows.join(carry_over, partition_cols, "left")
        result = joined.withColumn(name, combine(local_prefix, col("_inherited")))
        return replace(self, _rows=result.drop("_inherited"))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Each order tuple names a time column and an integer tiebreaker. Unmatched events get nulls.
    Both sides are unioned into one timeline, so cost scales with the sum of their sizes rather
    than the product.
    """

    def to_timeline(
        df: DataFrame, order: tuple[str, str], name: str, side: int
    ) -> DataFrame:
        time_col, tiebreaker_col = order
        payload = struct(*(column for column in df.columns if column != key))
        return df.select(
            key,
            col(time_col).alias("_time"),
            lit(side).alias("_side"),
            col(tiebreaker_col).alias("_tie"),
            payload.alias(name),
        )

    timeline = to_timeline(versions, version_order, "_version", 0).unionByName(
        to_timeline(events, event_order, "_event", 1), allowMissingColumns=True
    )
    return (
        Sequences.of(timeline, key, ["_time", "_side", "_tie"])
        .with_previous("_match", col("_version"))
        .rows()
        .filter("_side = 1")
        .select(key, "_event.*", "_match.*")
    )
