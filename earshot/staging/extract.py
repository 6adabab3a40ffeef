"""Extract source tables to delimited staging files and stage the list of ids to look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode, url_encode

from earshot import schemas
from earshot.schemas import TableSpec
from earshot.sources.delimited import format_line, parse_lines
from earshot.sources.tables import read_source
from earshot.staging.cleaning import read_clean
from earshot.staging.delimited_load import TARGETS
from earshot.storage.line_file import LineFile
from earshot.storage.scratch import resolve_output_location


def get_extract_file(spark: SparkSession, staging: str, source: TableSpec) -> LineFile:
    """Return the staging file for a source table."""
    return LineFile(spark, staging, f"{source.name}.csv")


def extract_table(
    spark: SparkSession, data_dir: str, source: TableSpec, staging: str
) -> LineFile:
    """Write a source table's cleaned, complete rows as a headerless delimited file."""
    file = get_extract_file(spark, staging, source)
    file.replace(read_clean(spark, data_dir, source), format_line(TARGETS[source.name]))
    return file


def get_lookup_ids(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty store ids in a raw catalog, without cleaning them."""
    return catalog_df.select("itunes_id").filter("itunes_id != ''").distinct()


class LookupIdFile:
    """The staged list of ids to look up, one per line.

    Ids aren't cleaned, so they are percent-encoded: digits are unchanged, and an id containing a
    line break still occupies a single line.
    """

    def __init__(self, spark: SparkSession, staging: str):
        self.file = LineFile(spark, staging, "podcast_ids.csv")

    def replace(self, ids: DataFrame) -> None:
        self.file.replace(ids, url_encode("itunes_id"))

    def read(self) -> DataFrame:
        return self.file.read().select(url_decode("line_text").alias("itunes_id"))


def _extract_and_read_back(
    spark: SparkSession, data_dir: str, source: TableSpec, output: str | None
) -> DataFrame:
    target_spec = TARGETS[source.name]
    file = extract_table(
        spark, data_dir, source, resolve_output_location(spark, output)
    )
    return parse_lines(file.read(), target_spec).select(*target_spec.supplied_columns)


def extract_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the reviews with cleaned text and parsed timestamps, and return the staged rows."""
    return _extract_and_read_back(spark, data_dir, schemas.REVIEWS, output)


def extract_podcasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the catalog with cleaned text and return the staged rows."""
    return _extract_and_read_back(spark, data_dir, schemas.PODCASTS, output)


def extract_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the category assignments with cleaned text and return the staged rows."""
    return _extract_and_read_back(spark, data_dir, schemas.CATEGORIES, output)


def extract_lookup_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the store ids to look up and return the staged ids."""
    id_file = LookupIdFile(spark, resolve_output_location(spark, output))
    id_file.replace(get_lookup_ids(read_source(spark, data_dir, schemas.PODCASTS)))
    return id_file.read()
