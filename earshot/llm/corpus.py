"""Corpus table readers and sampling of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from earshot.operators.ranking import first_per_group
from earshot.operators.sizes import estimate_input_bytes, is_read_by_few_tasks
from earshot.storage.files import escape_glob

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality bigint, toxic bigint"

_MIN_BYTES_PER_TASK = 512 << 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents.parquet` from `data_dir`, repartitioning if the scan has too few tasks."""
    docs = spark.read.schema(DOCUMENTS).parquet(
        f"{escape_glob(data_dir)}/documents.parquet"
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(docs) // _MIN_BYTES_PER_TASK,
    )
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and is_read_by_few_tasks(docs)
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `labels.parquet` from `data_dir`: 0/1 quality and toxicity labels for some documents."""
    return spark.read.schema(LABELS).parquet(f"{escape_glob(data_dir)}/labels.parquet")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for up to `max_rows` documents whose `label_col` is 0 or 1.

    Selects the ids with the smallest hashes, so the sample doesn't depend on partitioning.
    Conflicting labels resolve to 1, and a duplicate id contributes only one of its texts.
    """
    grouped_labels = labels.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        grouped_labels.agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return first_per_group(sampled_docs, ["doc_id"], ["text"])
