"""Entity resolution for podcasts relisted in the catalog under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from earshot import schemas
from earshot.operators.components import find_connected_components
from earshot.operators.joins import skew_join
from earshot.sources.tables import read_source
from earshot.storage.scratch import materialize_for_reuse


def resolve_identity_groups(catalog: DataFrame) -> DataFrame:
    """Map each podcast id to its group: the ids transitively connected by shared iTunes ids."""
    entries = catalog.select("podcast_id", "itunes_id").filter("podcast_id != ''")
    listings = entries.filter("itunes_id != ''")

    # Link each iTunes id's podcasts to their minimum podcast id to avoid generating all pairs.
    anchors = listings.groupBy("itunes_id").agg(F.min("podcast_id").alias("anchor"))
    edges = skew_join(listings, anchors, "itunes_id", "left").select(
        "podcast_id", "anchor"
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "podcast_id"
    )

    members = (
        entries.selectExpr("podcast_id", "0 AS store_ids")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("podcast_id")
        .agg(F.sum("store_ids").alias("store_ids"))
        .join(components, "podcast_id", "left")
        .withColumn("group_id", coalesce("root", "podcast_id"))
    )
    members = materialize_for_reuse(members, "members")
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("store_ids").alias("itunes_id_count")
    )
    return skew_join(members, groups, "group_id", "left").select(
        "podcast_id", "group_id", "group_size", "itunes_id_count"
    )


def podcast_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the entries of both catalog snapshots so that a relisted podcast is counted once."""
    catalog = read_source(spark, data_dir, schemas.PODCASTS)
    return resolve_identity_groups(
        catalog.union(read_source(spark, data_dir, schemas.PODCASTS_NEXT))
    )
