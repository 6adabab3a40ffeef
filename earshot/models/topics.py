"""Topic modelling of review text.

Individual reviews are so short that a model trained on them finds stock phrases instead of topics,
so each podcast's reviews are pooled into positive, neutral and negative documents (Mehrotra et al.,
SIGIR 2013). All pools and all terms except stop words are used. Terms are hashed into buckets,
which bounds the size of the model and of each pool's vector regardless of vocabulary size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from earshot.models.topic_model import fit_topics, with_topic_mixture
from earshot.operators.projection import ALL_ROWS_TERM, explode_terms
from earshot.operators.sizes import estimate_partition_count
from earshot.sources.literal import create_literal_dataframe
from earshot.storage.scratch import materialize, materialize_with_metrics
from earshot.warehouse.star import StarSchema, open_star_schema

_POOL_KEYS = ("itunes_id", "mood")


def _count_terms(star: StarSchema, buckets: int) -> DataFrame:
    """Count reviews and pick a term per pool and bucket. The null bucket counts all reviews."""
    sentiment = expr("CASE WHEN rating >= 4 THEN 1 WHEN rating <= 2 THEN -1 ELSE 0 END")
    reviews = star.spread().fact.withColumn("mood", sentiment)
    bucket = when(col("term") != ALL_ROWS_TERM, pmod(xxhash64("term"), lit(buckets)))
    # min() on strings forces a sort aggregate, which is fast with a selective leading numeric key.
    sort_key = shiftleft(F.hash(*_POOL_KEYS).cast("bigint"), 32).bitwiseXOR(
        expr("nvl(bucket, 0)")
    )
    return (
        explode_terms(reviews, "title", "content", every_row=True)
        .filter(~col("term").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .withColumn("bucket", bucket)
        .groupBy(sort_key.alias("place"), *_POOL_KEYS, "bucket")
        .agg(
            F.min("term").alias("term"),
            F.count("*").alias("reviews"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("place")
    )


def _build_vocabulary(term_counts: DataFrame, pool_count: int) -> pa.Table:
    """Return each used bucket with its id (`number`), most frequent `term` and IDF (`rarity`)."""
    vocab = (
        term_counts.filter("bucket IS NOT NULL")
        .groupBy("bucket", "term")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(term, struct(count, term)) AS term"),
            expr(f"ln({pool_count + 1} / least(sum(count), {pool_count})) AS rarity"),
        )
        .toArrow()
    )
    return vocab.sort_by("bucket").append_column(
        "number", [np.arange(len(vocab), dtype=np.int32)]
    )


def _build_pool_vectors(term_counts: DataFrame, vocab: pa.Table) -> DataFrame:
    """Return each pool's `reviews`, `rating_sum` and sparse TF-IDF vector (`numbers`, `weights`).

    Term frequency is log-scaled so that no single podcast dominates the topics.
    """
    vocab_df = term_counts.sparkSession.createDataFrame(vocab.drop_columns("term"))
    entry = "struct(number, float(log1p(reviews) * rarity) AS weight)"
    entries = f"sort_array(collect_list({entry}) FILTER (WHERE number >= 0))"
    return (
        term_counts.join(broadcast(vocab_df), "bucket", "left")
        .repartition(estimate_partition_count(term_counts), *_POOL_KEYS)
        .groupBy(*_POOL_KEYS)
        .agg(
            expr("sum(reviews) FILTER (WHERE number IS NULL) AS reviews"),
            expr("sum(rating_sum) FILTER (WHERE number IS NULL) AS rating_sum"),
            expr(f"{entries}.number AS numbers"),
            expr(f"{entries}.weight AS weights"),
        )
    )


def _get_top_terms(
    term_topic: np.ndarray, terms: list[str], count: int = 10
) -> list[list[str]]:
    """Return each topic's top terms, ranked by contribution to KL divergence from the corpus."""
    p_topic = (term_topic / term_topic.sum(axis=0)).T
    p_corpus = term_topic.sum(axis=1) / term_topic.sum()
    top_term_ids = np.argsort(-p_topic * np.log(p_topic / p_corpus))[:, :count]
    return [[terms[term_id] for term_id in term_ids] for term_ids in top_term_ids]


def compute_topic_distribution(
    star: StarSchema, topics: int = 16, buckets: int = 1 << 18
) -> DataFrame:
    """Return one row per topic and genre, with the topic's top terms and estimated review count.

    Every fact row counts once, split across its pool's topic mixture. Podcasts without a genre
    get a null genre, and pools containing only stop words get a null topic.
    """
    term_counts, metrics = materialize_with_metrics(
        _count_terms(star, buckets), "terms", pools="count_if(bucket IS NULL)"
    )
    vocab = _build_vocabulary(term_counts, metrics["pools"])
    pools = materialize(_build_pool_vectors(term_counts, vocab), "pools")
    if len(vocab):
        term_topic = fit_topics(pools, len(vocab), topics)
        mixtures = with_topic_mixture(pools, term_topic)
        top_terms = list(
            enumerate(_get_top_terms(term_topic, vocab["term"].to_pylist()))
        )
    else:
        mixtures = pools.withColumn("mix", array(lit(0.0)))
        top_terms = []

    terms_df = create_literal_dataframe(
        pools.sparkSession, top_terms, {"topic": "int", "top_terms": "array<string>"}
    )
    stats = _aggregate_by_topic_and_genre(mixtures, star.dimension)
    return stats.join(terms_df, "topic", "left").select(
        *terms_df.columns, *stats.columns[1:]
    )


def _aggregate_by_topic_and_genre(
    mixtures: DataFrame, dimension: DataFrame
) -> DataFrame:
    genre_total = F.sum("estimated_reviews").over(Window.partitionBy("primary_genre"))
    return (
        mixtures.join(
            dimension.select("itunes_id", "primary_genre"), "itunes_id", "left"
        )
        .selectExpr(
            "*", "posexplode_outer(if(array_max(mix) > 0, mix, NULL)) AS (topic, part)"
        )
        .fillna(1.0, "part")
        .groupBy("topic", "primary_genre")
        .agg(
            expr("sum(part * reviews) AS estimated_reviews"),
            expr("sum(part * rating_sum) / sum(part * reviews) AS average_rating"),
            expr(
                "sum(part * reviews * int(mood = 1)) / sum(part * reviews) AS positive_share"
            ),
        )
        .withColumn("genre_share", col("estimated_reviews") / genre_total)
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover review topics and their distribution across genres and ratings."""
    return compute_topic_distribution(open_star_schema(spark, data_dir))
