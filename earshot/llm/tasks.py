"""Helpers for running NumPy code over a DataFrame's text column in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from earshot.llm.arrays import slice_by_weight
from earshot.llm.corpus import sanitized_text

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 256
_SUM_BLOCK_SIZE = 128


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Each batch is copied off-heap several times between the JVM and Python. At Spark's default
    batch size, those copies exceed an executor's typical memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about `slice_bytes` to bound memory use within a batch."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return slice_by_weight(sizes + _BYTES_PER_ROW, slice_bytes)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], slice_bytes)
    )


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`. `compute` maps a slice of texts to one array per column."""
    limit_arrow_batch_size(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    names = struct.names
    arrow_type = to_arrow_type(struct)

    @arrow_udf(struct)
    def compute_udf(texts: pa.Array) -> pa.Array:
        parts = (compute(texts[rows]) for rows in slice_texts(texts, slice_bytes))
        structs = [
            pa.StructArray.from_arrays(part, names).cast(arrow_type) for part in parts
        ]
        return pa.chunked_array(structs, arrow_type).combine_chunks()

    # Wrap the UDF in a generator so it runs only once, even if its output is filtered later.
    return docs.drop(*names).select("*", inline(array(compute_udf(sanitized_text()))))


def sum_over_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum the integer vectors of length `size` that `compute` returns for each slice of `df`.

    Each task aggregates its own slices, then the partial sums are shuffled in blocks, so the driver
    collects one vector regardless of the task count. Integers keep the sum order-independent.
    """
    limit_arrow_batch_size(df.sparkSession)
    num_blocks = -(-size // _SUM_BLOCK_SIZE)

    def to_block_batch(total: np.ndarray) -> pa.RecordBatch:
        nonzero_blocks = np.flatnonzero(total.any(axis=1))
        sums = pa.array(list(total[nonzero_blocks]), pa.list_(pa.int64()))
        return pa.record_batch([pa.array(nonzero_blocks), sums], ["block", "sums"])

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((num_blocks, _SUM_BLOCK_SIZE), np.int64)
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(-1, _SUM_BLOCK_SIZE)
            np.add.at(total, batch["block"].to_numpy(), sums)
        return total

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_blocks * _SUM_BLOCK_SIZE, np.int64)
        for batch in slice_batches(batches, slice_bytes):
            total[:size] += compute(batch)
        yield to_block_batch(total.reshape(num_blocks, _SUM_BLOCK_SIZE))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_block_batch(sum_blocks(batches))

    schema = "block bigint, sums array<bigint>"
    partial_sums = df.withColumn("text", sanitized_text()).mapInArrow(
        sum_partition, schema
    )
    totals = partial_sums.repartition("block").mapInArrow(merge_partial_sums, schema)
    return sum_blocks(totals.toArrow().to_batches()).ravel()[:size]


class PerWorker:
    """Lazily build an expensive object once per Python worker and cache it across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
