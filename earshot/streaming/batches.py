"""Helpers for processing all available micro-batches of a stream with exactly-once semantics.

Each job stores its checkpoint alongside its tables under one `output` location. Rerunning the job
with the same location resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from earshot.storage.table import Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_PARTITIONS = 64


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any settings the session hasn't configured.

    State that never expires outgrows the heap, so it is stored on disk in RocksDB. The state
    partition count is fixed on the first run, so it must not depend on the executors available then.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(_STATE_PARTITIONS),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream_df: DataFrame,
    output: str,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call `process_batch` with each available micro-batch and its batch number, then stop."""
    with _state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", f"{output}/_checkpoints/{job_name}"
            )
            .outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_once(table: Table, rows: DataFrame, batch_no: int) -> None:
    """Append a micro-batch idempotently, skipping committed batches replayed after a restart.

    Batch numbers are scoped to a checkpoint, so a table accepts only one streaming query.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    commit_notes = table.latest().notes
    if commit_notes.get("stream", query_id) != query_id:
        raise RuntimeError(f"{table.location} was filled under another checkpoint")
    if commit_notes.get("batch_no", -1) < batch_no:
        table.append(rows, stream=query_id, batch_no=batch_no)
    else:
        # Stateful operators only commit their state once the batch is fully consumed.
        rows.write.format("noop").mode("append").save()
