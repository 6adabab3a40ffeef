"""Bulk loading of delimited files into staging tables. Each file loads in full or is rejected."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    when,
)

from earshot import schemas
from earshot.operators.joins import skew_join
from earshot.schemas import TableSpec
from earshot.sources.delimited import parse_lines
from earshot.sources.lines import read_lines, unpack_lines
from earshot.sources.tables import read_source
from earshot.storage.scratch import resolve_output_location, new_scratch_location
from earshot.storage.table import Table

log = logging.getLogger(__name__)

# Maps a file name suffix (before ".csv") to its staging table.
TARGETS = {
    "reviews": schemas.STAGED_REVIEWS,
    "podcasts": schemas.STAGED_PODCASTS,
    "categories": schemas.STAGED_CATEGORIES,
}
LINE_REJECTS = TableSpec(
    "line_rejects",
    schemas.STAGED_LINES.types | {"field_count": "int", "reason": "string"},
)


def file_pattern(target: str) -> str:
    return f"*{target}.csv"


def get_rejected_files_table(table: Table) -> Table:
    """Return the sibling table that lists the files rejected from a staging table."""
    spec = TableSpec(
        f"{table.spec.name}_refused", {"file_name": "string", "bad_lines": "bigint"}
    )
    return Table(table.spark, table.root, spec)


def find_invalid_files(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return (file_name, bad_lines) for each file that fails validation against `spec`."""
    invalid_lines_df = parse_lines(lines_df, spec).filter("reason IS NOT NULL")
    return invalid_lines_df.groupBy("file_name").agg(count("*").alias("bad_lines"))


def parse_accepted_files(
    lines_df: DataFrame, rejected_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Parse the lines of every file not listed in `rejected_df`."""
    accepted_df = skew_join(
        lines_df, rejected_df.select("file_name"), "file_name", "left_anti"
    )
    return parse_lines(accepted_df, spec)


def load_files(
    table: Table, folder: str, pattern: str, columns: Sequence[str] | None = None
) -> None:
    """Append valid files matching `pattern` and record invalid ones in the rejected files table.

    `columns` lists the target columns in the file's field order; other columns are set to null.
    """
    file_spec = table.spec.narrowed(columns) if columns else table.spec
    omitted_columns = [
        name for name in table.spec.supplied_columns if name not in file_spec.types
    ]
    lines_df = read_lines(table.spark, folder, pattern)
    rejected_table = get_rejected_files_table(table)
    rejected_df = rejected_table.append(find_invalid_files(lines_df, file_spec))
    accepted_df = parse_accepted_files(lines_df, rejected_df, file_spec)
    table.append(accepted_df.withColumns(dict.fromkeys(omitted_columns, lit(None))))
    log.info(
        "Loaded %s/%s; refused files are listed in %s",
        folder,
        pattern,
        rejected_table.location,
    )


def parse_or_fail(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines expected to be valid in one pass; an invalid line fails the job that reads it."""
    error_message = concat_ws(" ", lit("Bad line in"), "file_name", lit("-"), "reason")
    return parse_lines(lines_df, spec).filter(
        assert_true(col("reason").isNull(), error_message).isNull()
    )


def _matches_target(target: str) -> Column:
    return col("file_name").endswith(f"{target}.csv")


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid (file_name, line_no, line_text) rows with their rejection reasons."""
    parsed_dfs = [
        parse_lines(lines_df.filter(_matches_target(target)), spec).select(
            *LINE_REJECTS.columns
        )
        for target, spec in TARGETS.items()
    ]
    return reduce(DataFrame.union, parsed_dfs).filter("reason IS NOT NULL")


def build_file_manifest(lines_df: DataFrame) -> DataFrame:
    """Return each file's target, line count, invalid line count and load status."""
    target = coalesce(*(when(_matches_target(name), name) for name in TARGETS))
    line_flags_df = lines_df.selectExpr("file_name", "1 AS line", "0 AS bad").union(
        find_invalid_lines(lines_df).selectExpr("file_name", "0 AS line", "1 AS bad")
    )
    file_stats_df = line_flags_df.groupBy("file_name").agg(
        F.sum("line").alias("line_count"), F.sum("bad").alias("bad")
    )
    return file_stats_df.withColumn("target", target).selectExpr(
        "file_name",
        "target",
        "line_count",
        "if(target IS NULL, NULL, bad) AS bad_lines",
        "CASE WHEN target IS NULL THEN 'ignored' WHEN bad > 0 THEN 'refused' ELSE 'loaded' END"
        " AS status",
    )


def _load_delivery(
    spark: SparkSession, data_dir: str, target: str, output: str | None
) -> DataFrame:
    delivery_dir = new_scratch_location(spark, "delivery")
    unpack_lines(read_source(spark, data_dir, schemas.STAGED_LINES), delivery_dir)
    table = Table(spark, resolve_output_location(spark, output), TARGETS[target])
    load_files(table, delivery_dir, file_pattern(target))
    return table.read()


def load_staged_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's review files, assign surrogate keys and return the staging table."""
    return _load_delivery(spark, data_dir, "reviews", output)


def load_staged_podcasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's catalog files and return the staging table."""
    return _load_delivery(spark, data_dir, "podcasts", output)


def load_staged_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's category files and return the staging table."""
    return _load_delivery(spark, data_dir, "categories", output)


def staging_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each file in a delivery to its table by name and report whether it would load."""
    return build_file_manifest(read_source(spark, data_dir, schemas.STAGED_LINES))


def staged_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine a delivery's invalid lines with rejection reasons so the files can be repaired."""
    quarantine_table = Table(
        spark, resolve_output_location(spark, output), LINE_REJECTS
    )
    return quarantine_table.replace(
        find_invalid_lines(read_source(spark, data_dir, schemas.STAGED_LINES))
    )
