"""Tests that sketch estimates stay within their error bounds."""

import math

import pytest

from earshot.analytics import audiences
from earshot.enrichment.monitoring import approx_lookup_latency
from tests.support import run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_overlap_estimates_are_accurate_beyond_sketch_capacity(spark):
    reviews = spark.range(300_000).selectExpr(
        "string(id) AS author_id",
        "explode(array(string(id % 2), if(id % 3 = 0, 'x', NULL))) AS p",
    )
    reviews = reviews.filter("p IS NOT NULL").withColumnRenamed("p", "podcast_id")
    categories = reviews.selectExpr("podcast_id", "podcast_id AS category")
    exact = {
        ("0", "1"): (300_000, 0),
        ("0", "x"): (200_000, 50_000),
        ("1", "x"): (200_000, 50_000),
    }
    result = audiences.estimate_audience_overlaps(reviews, categories).collect()
    assert len(result) == len(exact)
    for a, b, *estimates in result:
        assert estimates == pytest.approx(exact[a, b], abs=0.03 * exact[a, b][0])


def test_most_reviewed_podcast_counts_are_within_error_bounds(spark, source):
    query = "SELECT podcast_id, count(*) FROM reviews WHERE podcast_id IS NOT NULL GROUP BY ALL"
    exact = dict(run_sql(source, query))
    total = sum(exact.values())
    result = audiences.approx_most_reviewed_podcasts(spark, source).collect()
    assert {row[0] for row in result} >= {
        key for key in exact if exact[key] >= 0.005 * total
    }
    for podcast, estimate, reported_total in result:
        assert exact[podcast] >= 0.004 * total and reported_total == total
        assert abs(estimate - exact[podcast]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN 'warm' ELSE string(id) END AS key"
    result = audiences.find_heavy_hitters(
        spark.range(300_000).selectExpr(key), "key", 0.005
    ).collect()
    expected = pytest.approx({"hot": 100_000, "warm": 2_000}, abs=150)
    assert {key: count for key, count, _ in result} == expected


def test_latency_quantiles_are_within_rank_error(spark, source):
    query = """
        SELECT fetched_at::DATE AS day, http_status, list(elapsed_ms ORDER BY elapsed_ms) AS times
        FROM lookup_responses WHERE elapsed_ms IS NOT NULL GROUP BY ALL
    """
    exact = {
        (day, status): latencies for day, status, latencies in run_sql(source, query)
    }
    result = approx_lookup_latency(spark, source).collect()
    assert len(result) == len(exact)
    for day, status, count, *estimates, max_latency in result:
        latencies = exact[day, status]
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in latencies[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )
