"""Readers for source tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import TableSpec
from earshot.storage.files import escape_glob


def read_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(
        f"{escape_glob(data_dir)}/{spec.name}.parquet"
    )


def stream_source(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream new files from a source table, up to `max_bytes_per_trigger` per micro-batch."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob = f"{escape_glob(data_dir)}/{{{spec.name}.parquet}}"
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(glob)
    )
