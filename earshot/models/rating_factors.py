"""Ridge regression of ratings on podcast metadata.

All reviews of a podcast share the same feature values, so the normal equations are aggregated from
one row per podcast. Only the resulting 31 sums are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earshot.functions.numbers import is_finite
from earshot.sources.literal import create_literal_dataframe, create_empty_dataframe
from earshot.warehouse.star import StarSchema, open_star_schema

TERMS = {
    "intercept": "1",
    "explicit": "advisory_rating = 'Explicit'",
    "paid": "price > 0",
    "log_tracks": "log1p(track_count)",
    "release_year": "year(release_date) - 2020",
}
_RESULT_TYPES = {"term": "string", "coefficient": "double", "review_count": "bigint"}


def fit_rating_factors(star: StarSchema, penalty: float = 1.0) -> DataFrame:
    """Return the ridge coefficient for each term in `TERMS`. The intercept is not penalised."""
    input_cols = ["advisory_rating", "price", "track_count", "release_date"]
    podcasts = (
        star.described_totals(*input_cols, finite=is_finite("rating"))
        .filter("finite AND track_count >= 0")
        .dropna(subset=input_cols)
        .selectExpr(
            "review_count",
            "rating_sum",
            *(f"double({expr}) AS {term}" for term, expr in TERMS.items()),
        )
    )
    review_count, *sums = podcasts.selectExpr(
        "sum(review_count)",
        *(f"sum(rating_sum * {term})" for term in TERMS),
        *(f"sum(review_count * {row} * {column})" for row in TERMS for column in TERMS),
    ).first()
    if not review_count:
        return create_empty_dataframe(podcasts.sparkSession, _RESULT_TYPES)

    moments, *gram = np.reshape(sums, (-1, len(TERMS)))
    ridge = np.diag([0.0 if term == "intercept" else penalty for term in TERMS])
    coefficients = np.linalg.solve(gram + ridge, moments).tolist()
    rows = [(term, value, review_count) for term, value in zip(TERMS, coefficients)]
    return create_literal_dataframe(podcasts.sparkSession, rows, _RESULT_TYPES)


def rating_drivers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial effects of advisory rating, price, episode count and release year."""
    return fit_rating_factors(open_star_schema(spark, data_dir))
