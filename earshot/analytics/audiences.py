"""Audience size estimates from fixed-size sketches that merge without rescanning the reviews.

Author ids are hashed before they are added to a sketch, because sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from earshot import schemas
from earshot.functions.calendar import month_label
from earshot.operators.joins import skew_join
from earshot.operators.projection import explode_range
from earshot.operators.sequences import Sequences
from earshot.schemas import TableSpec
from earshot.sources.tables import read_source
from earshot.storage.scratch import materialize, resolve_output_location
from earshot.storage.table import Table
from earshot.warehouse.star import (
    StarSchema,
    read_clean_reviews,
    open_star_schema,
    review_count,
)

# Sketches keep 2 ** 14 entries, for a standard error below 1%.
_HLL_LG_CONFIG_K = 14

MONTHLY_AUDIENCES = TableSpec(
    "monthly_audiences",
    {
        "primary_genre": "string",
        "month": "string",
        "review_count": "bigint",
        "authors": "binary",
    },
)


def build_monthly_audiences(star: StarSchema) -> DataFrame:
    """Return the review count and a HyperLogLog sketch of authors per genre and month."""
    return (
        star.described_fact("primary_genre")
        .groupBy("primary_genre", month_label("created_at").alias("month"))
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg(xxhash64("author_id"), _HLL_LG_CONFIG_K).alias("authors"),
        )
    )


def estimate_audiences_by_period(monthly_audiences: DataFrame) -> DataFrame:
    """Merge `build_monthly_audiences` sketches into monthly, yearly and all-time estimates."""
    return (
        monthly_audiences.withColumn(
            "period", expr("explode(array(month, left(month, 4), 'all'))")
        )
        .groupBy("primary_genre", "period")
        .agg(
            review_count(),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_reviewers"),
        )
    )


def estimate_audience_overlaps(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories.

    Each category is first aggregated to one theta sketch, so only one row is generated per pair.
    """
    category_authors = skew_join(
        reviews.select("podcast_id", xxhash64("author_id").alias("author")),
        categories.distinct(),
        "podcast_id",
    )
    sketch = theta_sketch_agg("author", _HLL_LG_CONFIG_K).alias("authors")
    sketches = materialize(
        category_authors.groupBy("category").agg(sketch), "audiences"
    )
    indexed_sketches = (
        Sequences.of(sketches.withColumn("all", lit(0)), "all", ["category"])
        .with_running_total("position", lit(1))
        .rows()
    )
    pair_bounds = indexed_sketches.selectExpr(
        "category AS category_b", "position - 1 AS earlier"
    )
    pairs = explode_range(pair_bounds, "position", upto="earlier")
    sketches_a = indexed_sketches.selectExpr(
        "position", "category AS category_a", "authors AS a"
    )
    sketches_b = sketches.toDF("category_b", "b")
    sketch_pairs = skew_join(
        skew_join(pairs, sketches_a, "position"),
        sketches_b,
        "category_b",
        keys_like=pairs,
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return sketch_pairs.withColumn("approx_shared", intersection_size).selectExpr(
        "category_a",
        "category_b",
        "theta_sketch_estimate(a) + theta_sketch_estimate(b) - approx_shared AS approx_union",
        "approx_shared",
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the values of `key` that account for at least `min_share` of its non-null rows.

    Each task builds a frequent-items sketch instead of shuffling a count per value. Counts are
    never underestimated, and the error is less than a tenth of `min_share`.
    """
    top_k = int(2 / min_share)
    max_tracked = int(40 / min_share)
    partial_sketches = (
        df.filter(col(key).isNotNull())
        .groupBy(spark_partition_id() % 256)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS sketch"),
        )
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
        )
        .filter(col("count") >= col("total") * min_share)
        .withColumnRenamed("item", key)
    )


def approx_reviewers_by_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each genre's distinct authors by month, year and overall, from stored sketches."""
    table = Table(spark, resolve_output_location(spark, output), MONTHLY_AUDIENCES)
    return estimate_audiences_by_period(
        table.replace(build_monthly_audiences(open_star_schema(spark, data_dir)))
    )


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many authors each pair of categories has in common."""
    return estimate_audience_overlaps(
        read_clean_reviews(spark, data_dir),
        open_star_schema(spark, data_dir).categories,
    )


def approx_most_reviewed_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the podcasts with about 0.5% or more of the raw reviews, which dominate averages."""
    reviews = read_source(spark, data_dir, schemas.REVIEWS)
    return find_heavy_hitters(reviews, "podcast_id", min_share=0.0048).toDF(
        "podcast_id", "approx_reviews", "total_reviews"
    )
