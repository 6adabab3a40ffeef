"""Build the review fact table: each staged review with its podcast's store id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.operators.joins import skew_join
from earshot.staging.cleaning import read_clean
from earshot.storage.scratch import resolve_output_location, materialize_for_broadcast
from earshot.storage.table import Table


def with_store_id(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the store id by inner-joining reviews to the catalog on `podcast_id`.

    Unmatched reviews are dropped, and reviews matching several catalog rows appear once per match.
    """
    catalog_ids = materialize_for_broadcast(
        catalog.select("podcast_id", "itunes_id"), "listings"
    )
    return skew_join(reviews, catalog_ids, "podcast_id")


def publish_fact(reviews: DataFrame, catalog: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite and return the fact table, assigning each row a new `review_id`."""
    table = Table(reviews.sparkSession, warehouse, schemas.FACT)
    return table.replace(with_store_id(reviews, catalog))


def build_review_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the fact table from the source reviews and the catalog."""
    return publish_fact(
        read_clean(spark, data_dir, schemas.REVIEWS),
        read_clean(spark, data_dir, schemas.PODCASTS),
        resolve_output_location(spark, output),
    )
