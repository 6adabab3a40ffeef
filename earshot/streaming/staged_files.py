"""Incrementally load delimited files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from earshot import schemas
from earshot.sources.lines import unpack_lines, stream_lines
from earshot.sources.tables import read_source
from earshot.staging import delimited_load
from earshot.storage.scratch import new_scratch_location
from earshot.storage.table import Table
from earshot.streaming.batches import append_once, process_available_batches


def load_arriving_files(
    spark: SparkSession, landing_dir: str, target: str, output: str
) -> DataFrame:
    """Load each new valid file for `target` into staging exactly once, and record rejected files.

    Returns the staging table, which includes each row's source `file_name`.
    """
    spec = delimited_load.TARGETS[target]
    table = Table(spark, output, spec).extended(file_name="string")
    rejected_files = delimited_load.get_rejected_files_table(table)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        append_once(
            rejected_files, delimited_load.find_invalid_files(lines, spec), batch_id
        )
        valid_rows = delimited_load.parse_accepted_files(
            lines, rejected_files.read(), spec
        )
        append_once(table, valid_rows, batch_id)

    process_available_batches(
        stream_lines(spark, landing_dir, delimited_load.file_pattern(target)),
        output,
        spec.name,
        process_batch,
    )
    return table.read()


def summarize_loaded_files(staged_reviews: DataFrame) -> DataFrame:
    """Compute review statistics for each loaded file."""
    return staged_reviews.groupBy("file_name").agg(
        count("*").alias("row_count"),
        count_distinct("podcast_id").alias("podcast_count"),
        avg("rating").alias("average_rating"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
    )


def stream_staged_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack delivered files in two groups, restarting the load for each, and summarize them."""
    archive = read_source(spark, data_dir, schemas.STAGED_LINES)
    work_dir = new_scratch_location(spark, "stream")
    in_first_group = F.hash("file_name") < 0
    for group_filter in (in_first_group, ~in_first_group):
        unpack_lines(archive.filter(group_filter), f"{work_dir}/watched")
        loaded = load_arriving_files(spark, f"{work_dir}/watched", "reviews", work_dir)
    return summarize_loaded_files(loaded)
