"""Build the podcast dimension: one typed row per store id, from its document and catalog row."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, translate, when

from earshot import schemas
from earshot.functions import json_text
from earshot.functions.parsing import parse_clock_time, parse_decimal, parse_integer
from earshot.operators.constraints import ConstraintViolation
from earshot.operators.joins import skew_join
from earshot.operators.projection import with_column_evaluated_once
from earshot.operators.sizes import repartition_small_input
from earshot.schemas import DIMENSION, TableSpec
from earshot.session import run_concurrently
from earshot.sources.literal import create_literal_dataframe
from earshot.staging.cleaning import read_clean
from earshot.staging.documents import asked_id, read_document_files, with_fields
from earshot.storage.scratch import (
    materialize,
    resolve_output_location,
    materialize_for_reuse,
    new_scratch_location,
)
from earshot.storage.table import Table

# Reject reasons and their predicates. `documents` and `listings` are row counts per store id.
REJECT_RULES = {
    "no_podcast": "listings = 0",
    "several_podcasts": "listings > 1",
    "duplicate_document": "documents > 1",
    "no_artist": "artist_name IS NULL",
    "bad_price": "price_text IS NOT NULL AND price IS NULL",
    "bad_track_count": "track_count_text IS NOT NULL AND track_count IS NULL",
    "bad_release_date": "release_date_text IS NOT NULL AND release_date IS NULL",
}
REJECTS = TableSpec(
    "dimension_rejects",
    dict.fromkeys(
        ("file_name", "reason", "itunes_id", "asked_id", "metadata"), "string"
    ),
)

_CATALOG_COLUMNS = ("podcast_id", "slug", "title")
_TEXT_FIELDS = (
    "artist_name",
    "primary_genre",
    "explicitness",
    "advisory_rating",
    "country",
)
_PARSERS = {
    "price": parse_decimal,
    "track_count": parse_integer,
    "release_date": parse_clock_time,
}
_UNPARSED_COLUMNS = tuple(f"{name}_text" for name in _PARSERS)


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Parse well-formed documents that have a store id into the dimension's column types."""
    return (
        with_fields(
            repartition_small_input(documents),
            "metadata",
            "collection_id",
            *_TEXT_FIELDS,
            *_UNPARSED_COLUMNS,
        )
        .filter("collection_id IS NOT NULL")
        .withColumnRenamed("collection_id", "itunes_id")
        .withColumns(
            {name: parse(f"{name}_text") for name, parse in _PARSERS.items()}
            | {"genres": json_text.extract_text_array("metadata", "genres")}
        )
    )


def _aggregate_by_store_id(
    parsed: DataFrame, catalog: DataFrame, *document_columns: str
) -> DataFrame:
    """Count documents and catalog rows per store id, and carry their column values through.

    A side's values are only meaningful when it has exactly one row. Aggregating the union of both
    sides takes one shuffle, and partial aggregation collapses duplicates before it.
    """
    columns = (*_CATALOG_COLUMNS, *document_columns)
    combined = parsed.selectExpr(
        "itunes_id", "true AS is_document", *document_columns
    ).unionByName(
        catalog.selectExpr("itunes_id", "false AS is_document", *_CATALOG_COLUMNS),
        allowMissingColumns=True,
    )
    return combined.groupBy("itunes_id").agg(
        expr("count_if(is_document) AS documents"),
        expr("count_if(NOT is_document) AS listings"),
        *(expr(f"max({name}) AS {name}") for name in columns),
    )


def _build_valid_rows(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    columns = (*_TEXT_FIELDS, *_UNPARSED_COLUMNS, *_PARSERS, "genres")
    reject_condition = " OR ".join(f"({rule})" for rule in REJECT_RULES.values())
    per_store_id = _aggregate_by_store_id(parsed, catalog, *columns)
    return per_store_id.filter(f"NOT ({reject_condition})").selectExpr(
        *DIMENSION.columns
    )


def _add_reject_reasons(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    reasons_sql = ", ".join(
        f"if({rule}, '{reason}', NULL)" for reason, rule in REJECT_RULES.items()
    )
    return skew_join(
        parsed, _aggregate_by_store_id(parsed, catalog), "itunes_id", "left"
    ).selectExpr(
        "file_name",
        "metadata",
        *DIMENSION.columns,
        f"array_compact(array({reasons_sql})) AS reasons",
    )


def build_dimension_rows(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build only the valid dimension rows, for callers that don't need the rejects."""
    return _build_valid_rows(_parse_documents(documents), catalog)


def validate_documents(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each document that has a store id, adding the dimension columns and `reasons`.

    `reasons` lists the `REJECT_RULES` the document violates, and is empty if it is accepted.
    """
    return _add_reject_reasons(
        materialize_for_reuse(_parse_documents(documents), "typed"), catalog
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("size(reasons) = 0")


def quarantine_rejects(validated: DataFrame, warehouse: str) -> DataFrame:
    """Write and return one row per rejected document and reason, with the requested store id."""
    rejects = validated.withColumn("reason", explode("reasons")).withColumn(
        "asked_id", asked_id()
    )
    return Table(validated.sparkSession, warehouse, REJECTS).replace(rejects)


def publish_dimension(
    documents: DataFrame, catalog: DataFrame, warehouse: str, strict: bool = False
) -> DataFrame:
    """Overwrite the dimension and quarantine rejects. If `strict`, any reject aborts the load."""
    spark = documents.sparkSession
    parsed = materialize_for_reuse(_parse_documents(documents), "typed")

    def write_rejects() -> None:
        rejects = quarantine_rejects(_add_reject_reasons(parsed, catalog), warehouse)
        if strict and not rejects.isEmpty():
            raise ConstraintViolation(
                f"documents were rejected; see {warehouse}/{REJECTS.name}"
            )

    def write_dimension() -> DataFrame:
        return Table(spark, warehouse, DIMENSION).replace(
            _build_valid_rows(parsed, catalog)
        )

    if strict:
        write_rejects()
        return write_dimension()
    return run_concurrently(spark, write_dimension, write_rejects)[0]


@dataclass(frozen=True)
class InsertResult:
    offered_count: int
    offender_count: int
    status: str
    rows_after: int


def insert_or_abort(table: Table, validated: DataFrame) -> InsertResult:
    """Append all documents, or none if any fails validation or has a key that already exists."""
    table.create()
    existing_keys = table.read().selectExpr("itunes_id", "true AS is_taken")
    ((input_count, violation_count),) = (
        skew_join(validated, existing_keys, "itunes_id", "left")
        .selectExpr("count(*)", "count_if(size(reasons) > 0 OR is_taken)")
        .collect()
    )
    if not violation_count:
        table.append(validated)
    status = "aborted" if violation_count else "committed"
    return InsertResult(input_count, violation_count, status, table.read().count())


def extract_legacy_genres(documents: DataFrame) -> DataFrame:
    """Extract genres for legacy consumers: strip the array text's brackets and split on commas.

    Elements keep their quotes and leading spaces, and genre names containing a comma are split.
    """
    fields = with_fields(
        repartition_small_input(documents), "metadata", "collection_id", "genres_text"
    )
    is_array = json_text.extract_text_array("metadata", "genres").isNotNull()
    raw_text = col("genres_text")
    text = when(is_array, json_text.format_with_spaces(raw_text)).otherwise(raw_text)
    return (
        with_column_evaluated_once(fields, "bare", translate(text, "[]", ""))
        .filter("collection_id IS NOT NULL")
        .selectExpr(
            "file_name",
            "collection_id AS itunes_id",
            "if(bare = '', array(), split(bare, ',')) AS genres",
        )
    )


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source document files and the cleaned catalog."""
    return read_document_files(spark, data_dir), read_clean(
        spark, data_dir, schemas.PODCASTS
    )


def build_podcast_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build and write the dimension table from the document directory and the catalog."""
    return publish_dimension(
        *read_inputs(spark, data_dir), resolve_output_location(spark, output), strict
    )


def dimension_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every document rejected from the dimension, with one row per violated rule."""
    validated = validate_documents(*read_inputs(spark, data_dir))
    return quarantine_rejects(validated, resolve_output_location(spark, output)).drop(
        "asked_id", "metadata"
    )


def strict_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three atomic inserts: all documents, the accepted ones, then those again."""
    validated = materialize(
        validate_documents(*read_inputs(spark, data_dir)).drop("metadata"), "judged"
    )
    table = Table(spark, new_scratch_location(spark, "warehouse"), DIMENSION)
    loads = (validated, filter_accepted(validated), filter_accepted(validated))
    return create_literal_dataframe(
        spark,
        [
            (load_no, *astuple(insert_or_abort(table, df)))
            for load_no, df in enumerate(loads, 1)
        ],
        {
            "load_no": "int",
            "offered_count": "bigint",
            "offender_count": "bigint",
            "status": "string",
            "rows_after": "bigint",
        },
    )


def genres_text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's genres in the legacy format, split from the JSON array text."""
    return extract_legacy_genres(read_document_files(spark, data_dir))
