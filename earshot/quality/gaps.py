"""Diagnose why reviewed podcasts are missing from the dimension, and thus from most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode_outer, sort_array

from earshot.functions.json_text import is_json_object
from earshot.staging.documents import asked_id, read_document_files
from earshot.warehouse.dimension import validate_documents, read_inputs
from earshot.warehouse.star import SourceStarSchema


def find_metadata_gaps(
    totals_df: DataFrame, validated_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return the store ids that have reviews but no valid document, each with its `cause`.

    The cause is `rejected` if documents contain the id, and `reasons` then lists the failed rules.
    Otherwise it describes the file fetched for the id: `about_another` if it refers to a different
    podcast or to none, `unreadable` if it is not a JSON object, and `absent` if there is no file.
    """
    validation_results_df = (
        validated_df.select("itunes_id", explode_outer("reasons").alias("reason"))
        .groupBy("itunes_id")
        .agg(sort_array(collect_set("reason")).alias("reasons"))
    )
    file_status_df = files_df.select(
        asked_id(), is_json_object("metadata").alias("readable")
    )
    return (
        totals_df.join(validation_results_df, "itunes_id", "left")
        .filter("reasons IS NULL OR size(reasons) > 0")
        .join(file_status_df, "itunes_id", "left")
        .selectExpr(
            "itunes_id",
            "review_count",
            "last_review_at",
            "CASE WHEN reasons IS NOT NULL THEN 'rejected' WHEN readable THEN 'about_another'"
            " WHEN NOT readable THEN 'unreadable' ELSE 'absent' END AS cause",
            "array_join(reasons, ', ') AS reasons",
        )
    )


def missing_metadata_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviewed podcasts that lack metadata, with the cause and affected review count."""
    return find_metadata_gaps(
        SourceStarSchema(spark, data_dir).totals(),
        validate_documents(*read_inputs(spark, data_dir)),
        read_document_files(spark, data_dir),
    )
