"""Export the enriched dataset: every review with its podcast's metadata and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array

from earshot.schemas import FACT
from earshot.storage.files import Folder, escape_glob
from earshot.storage.line_file import safe_overwrite
from earshot.storage.scratch import resolve_output_location
from earshot.warehouse.star import StarSchema, open_star_schema

_METADATA_COLUMNS = ("artist_name", "primary_genre", "advisory_rating", "track_count")


def enrich_reviews(star: StarSchema) -> DataFrame:
    """Left-join podcast metadata and categories to the fact table, keeping one row per fact row."""
    metadata = star.dimension.selectExpr(
        "itunes_id",
        "true AS has_metadata",
        "title AS podcast_title",
        *_METADATA_COLUMNS,
    )
    categories = star.categories.groupBy("podcast_id").agg(
        sort_array(collect_set("category")).alias("categories")
    )
    reviews = star.spread().fact_with(itunes_id=metadata, podcast_id=categories)
    return reviews.selectExpr(
        *FACT.supplied_columns,
        "year(created_at) AS review_year",
        "has_metadata IS NOT NULL AS has_metadata",
        "podcast_title",
        *_METADATA_COLUMNS,
        "coalesce(categories, array()) AS categories",
    )


def publish_export(star: StarSchema, location: str) -> DataFrame:
    """Overwrite `<location>/enriched_reviews`, partitioned by `review_year`, and read it back."""
    enriched = enrich_reviews(star)
    export_dir = Folder(enriched.sparkSession, f"{location}/enriched_reviews")
    safe_overwrite(
        enriched.write.format("parquet").partitionBy("review_year"),
        export_dir,
        "review_year",
    )
    stored = enriched.sparkSession.read.schema(enriched.schema).parquet(
        escape_glob(export_dir.location)
    )
    return stored.select(*enriched.columns)


def export_enriched_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the enriched reviews as Parquet, partitioned by year."""
    return publish_export(
        open_star_schema(spark, data_dir), resolve_output_location(spark, output)
    )
