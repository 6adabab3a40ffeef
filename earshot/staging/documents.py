"""Raw loading, field extraction and file compaction for JSON metadata documents."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit

from earshot import schemas
from earshot.functions import json_text
from earshot.operators.projection import with_column_evaluated_once
from earshot.operators.sizes import estimate_input_bytes
from earshot.schemas import TableSpec
from earshot.session import run_concurrently
from earshot.sources.tables import read_source
from earshot.storage.line_file import LineFile
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import Table

DOCUMENT_SUFFIX = ".json"

# Maps each output column to its source JSON field. Values are extracted as strings.
FIELDS = {
    "collection_id": "collectionId",
    "collection_name": "collectionName",
    "artist_name": "artistName",
    "price_text": "collectionPrice",
    "genres_text": "genres",
    "primary_genre": "primaryGenreName",
    "explicitness": "collectionExplicitness",
    "advisory_rating": "contentAdvisoryRating",
    "track_count_text": "trackCount",
    "country": "country",
    "release_date_text": "releaseDate",
}
REJECTED_DOCUMENTS = TableSpec("staged_documents_refused", schemas.METADATA_FILES.types)

_STORED_BYTES_PER_SHARD = 32 << 20


@cache
def _parse_fields(document: str, columns: tuple[str, ...]) -> Column:
    return json_text.extract_text_fields(
        document, [FIELDS[column] for column in columns]
    )


def with_fields(df: DataFrame, document: str, *columns: str) -> DataFrame:
    """Add `columns` (keys of `FIELDS`) by parsing the JSON in column `document` once.

    All added columns are null for invalid documents.
    """
    parsed_df = with_column_evaluated_once(
        df, "_fields", _parse_fields(document, columns)
    )
    field_exprs = [f"_fields.{FIELDS[column]} AS {column}" for column in columns]
    return parsed_df.selectExpr(*df.columns, *field_exprs)


@cache
def _is_valid_document() -> Column:
    return json_text.is_json_object("metadata")


def filter_valid_documents(files_df: DataFrame) -> DataFrame:
    """Return the (file_name, metadata) rows that contain exactly one JSON object."""
    return files_df.filter(_is_valid_document())


def filter_rejected_documents(files_df: DataFrame) -> DataFrame:
    """Return files that are not valid documents. Blank files are neither loaded nor rejected."""
    return files_df.filter(~json_text.is_blank("metadata") & ~_is_valid_document())


def read_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `*.json` files in the source document folder."""
    files_df = read_source(spark, data_dir, schemas.METADATA_FILES)
    return files_df.filter(col("file_name").endswith(DOCUMENT_SUFFIX))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid documents in the source document folder."""
    return filter_valid_documents(read_document_files(spark, data_dir))


def asked_id() -> Column:
    """Extract the store id from a document's file name."""
    return left("file_name", length("file_name") - len(DOCUMENT_SUFFIX)).alias(
        "itunes_id"
    )


def load_documents(table: Table, files_df: DataFrame) -> None:
    """Append valid documents to a staging table and rejected ones to a sibling table."""
    rejected_table = Table(table.spark, table.root, REJECTED_DOCUMENTS)
    run_concurrently(
        table.spark,
        lambda: table.append(filter_valid_documents(files_df)),
        lambda: rejected_table.append(filter_rejected_documents(files_df)),
    )


class FetchedDocuments:
    """Staged lookup results, stored as JSON Lines of the requested `itunes_id` and its `document`.

    The document is stored as a string to preserve the fetched text exactly.
    """

    def __init__(self, spark: SparkSession, staging: str):
        self.file = LineFile(spark, staging, f"documents{DOCUMENT_SUFFIX}")

    def replace(self, found: DataFrame) -> None:
        self.file.replace_records(found.select("itunes_id", "document"))

    def read(self, pattern: str = "*") -> DataFrame:
        return self.file.read_records("itunes_id string, document string", pattern)


def as_document_files(found: DataFrame) -> DataFrame:
    """Convert fetched documents to (file_name, metadata), naming each after its requested id."""
    file_name = concat("itunes_id", lit(DOCUMENT_SUFFIX))
    return found.select(file_name, "document").toDF(*schemas.METADATA_FILES.columns)


def get_shard_file(spark: SparkSession, staging: str) -> LineFile:
    """Return the newline-delimited JSON file for the compacted documents."""
    return LineFile(spark, staging, "documents.ndjson")


def write_shards(
    documents_df: DataFrame, file: LineFile, shards: int | None = None
) -> None:
    """Write one `metadata` value per line. `shards` defaults to a count based on input size."""
    shards = shards or 1 + estimate_input_bytes(documents_df) // _STORED_BYTES_PER_SHARD
    file.replace(
        documents_df.repartition(shards, "file_name"),
        json_text.remove_line_breaks("metadata"),
    )


def load_staged_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the document folder into a staging table that stores each document as raw JSON."""
    table = Table(
        spark, resolve_output_location(spark, output), schemas.STAGED_DOCUMENTS
    )
    load_documents(table, read_document_files(spark, data_dir))
    return with_fields(table.read(), "metadata", "collection_id", "artist_name")


def compact_metadata_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Compact single-document files into a few shards for bulk loading and read them back."""
    file = get_shard_file(spark, resolve_output_location(spark, output))
    write_shards(read_documents(spark, data_dir), file, shards)
    columns = ("collection_id", "collection_name", "artist_name")
    return with_fields(file.read(), "line_text", *columns).select(
        *columns,
        json_text.count_fields("line_text").alias("field_count"),
        col("line_text").alias("document"),
    )
