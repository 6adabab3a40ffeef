"""Publish staging files for non-Spark loaders, at paths that are stable across cycles.

    <staging>/reviews.csv/, podcasts.csv/, categories.csv/   headerless, `;`-delimited `part-*.csv`
    <staging>/podcast_ids.csv/                               one percent-encoded store id per line
    <staging>/documents.json/                                `part-*.json` of {itunes_id, document}

Each cycle overwrites these five directories and leaves the rest of the location untouched.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get_json_object,
    lit,
    substring_index,
)

from earshot import schemas
from earshot.enrichment.lookup import look_up, load_recorded_service
from earshot.enrichment.services import LookupService
from earshot.schemas import TableSpec
from earshot.session import run_concurrently
from earshot.sources.delimited import DELIMITER, format_line
from earshot.sources.literal import create_literal_dataframe
from earshot.sources.tables import read_source
from earshot.staging.cleaning import read_clean
from earshot.staging.documents import FetchedDocuments
from earshot.staging.extract import (
    LookupIdFile,
    get_extract_file,
    extract_table,
    get_lookup_ids,
)
from earshot.storage.files import escape_glob
from earshot.storage.scratch import resolve_output_location

_EXTRACTED_TABLES = (schemas.REVIEWS, schemas.PODCASTS, schemas.CATEGORIES)
_RECORD_COUNT_TYPES = {
    "cycle_no": "int",
    "data_set": "string",
    "row_count": "bigint",
    "id_count": "bigint",
}


def publish_staging_files(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str,
    catalog_spec: TableSpec,
    service: LookupService,
) -> None:
    """Write all five datasets. `catalog_spec` selects which source catalog snapshot to use."""

    def publish_catalog() -> None:
        extract_file = get_extract_file(spark, staging_dir, schemas.PODCASTS)
        extract_file.replace(
            read_clean(spark, data_dir, catalog_spec),
            format_line(schemas.STAGED_PODCASTS),
        )

    def publish_ids_and_documents() -> None:
        id_file = LookupIdFile(spark, staging_dir)
        id_file.replace(get_lookup_ids(read_source(spark, data_dir, catalog_spec)))
        found_df = look_up(id_file.read(), service).filter("outcome = 'found'")
        FetchedDocuments(spark, staging_dir).replace(found_df)

    run_concurrently(
        spark,
        partial(extract_table, spark, data_dir, schemas.REVIEWS, staging_dir),
        partial(extract_table, spark, data_dir, schemas.CATEGORIES, staging_dir),
        publish_catalog,
        publish_ids_and_documents,
    )


def count_staged_records(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count each dataset's records and distinct ids across all data files under its path."""
    first_field = substring_index("value", DELIMITER, 1)
    datasets = {
        spec.name: (get_extract_file(spark, staging_dir, spec), first_field)
        for spec in _EXTRACTED_TABLES
    } | {
        "podcast_ids": (LookupIdFile(spark, staging_dir).file, col("value")),
        "documents": (
            FetchedDocuments(spark, staging_dir).file,
            get_json_object("value", "$.itunes_id"),
        ),
    }

    def count_records(name: str) -> DataFrame:
        file, record_id = datasets[name]
        lines_df = spark.read.text(
            escape_glob(file.location),
            lineSep="\n",
            pathGlobFilter=f"*.{file.name.rpartition('.')[2]}",
            recursiveFileLookup=True,
        )
        return lines_df.select(lit(name), count("*"), count_distinct(record_id))

    return reduce(DataFrame.union, map(count_records, datasets)).toDF(
        "data_set", "row_count", "id_count"
    )


def republish_staging_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Publish the staging files for each catalog snapshot and return record counts per cycle."""
    staging_dir = resolve_output_location(spark, output)
    service = service or load_recorded_service(spark, data_dir)
    counts = []
    for cycle_no, catalog_spec in enumerate(
        (schemas.PODCASTS, schemas.PODCASTS_NEXT), 1
    ):
        publish_staging_files(spark, data_dir, staging_dir, catalog_spec, service)
        counts += [
            (cycle_no, *row)
            for row in count_staged_records(spark, staging_dir).collect()
        ]
    return create_literal_dataframe(spark, counts, _RECORD_COUNT_TYPES)
