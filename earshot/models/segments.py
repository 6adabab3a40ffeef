"""K-means segmentation of podcasts by popularity, rating and episode count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from earshot.functions.numbers import is_finite
from earshot.storage.scratch import materialize_with_metrics
from earshot.warehouse.star import StarSchema, open_star_schema

_FEATURE_EXPRESSIONS = ("ln(review_count)", "average_rating", "log1p(track_count)")


def assign_peer_segments(
    star: StarSchema, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a zero-based segment to each rated podcast with a known episode count."""
    rating_totals = star.described_totals("track_count", finite=is_finite("rating"))
    podcasts, stats = materialize_with_metrics(
        rating_totals.filter("finite AND track_count >= 0").selectExpr(
            "itunes_id",
            "review_count",
            "rating_sum / review_count AS average_rating",
            "track_count",
        ),
        "podcasts",
        **{f"mean_{i}": f"avg({expr})" for i, expr in enumerate(_FEATURE_EXPRESSIONS)},
        **{
            f"spread_{i}": f"stddev_pop({expr})"
            for i, expr in enumerate(_FEATURE_EXPRESSIONS)
        },
    )
    if not any(stats[f"spread_{i}"] for i in range(len(_FEATURE_EXPRESSIONS))):
        return podcasts.withColumn("segment", lit(0))

    standardised = [
        (F.expr(expr) - stats[f"mean_{i}"]) / (stats[f"spread_{i}"] or float("inf"))
        for i, expr in enumerate(_FEATURE_EXPRESSIONS)
    ]
    features = podcasts.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")


def segment_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster podcasts into five segments for peer comparison."""
    return assign_peer_segments(open_star_schema(spark, data_dir))
