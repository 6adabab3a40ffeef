"""Tests that validate models against exact solutions and held-out data."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from earshot.jobs import JOBS
from earshot.models import genres, recommendations, sentiment, topics
from earshot.warehouse.star import (
    SourceStarSchema,
    StoredStarSchema,
    read_clean_reviews,
)
from tests.support import make_clustered_reviews, make_review, rows, write_tables


@pytest.fixture(params=["data_dir", "awkward_dir"])
def source(request):
    """Provide the sample dataset, then the edge-case dataset with large-data plans enabled."""
    if request.param == "awkward_dir":
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(request.param)


def test_sentiment_score_depends_only_on_text(spark, awkward_dir, tmp_path):
    texts = ("warm and lively", "tedious", "", "unheard-of words")
    reviews = [
        make_review(text, author, rating, title="", content=text)
        for text in texts
        for author, rating in (("a1", 1.0), ("a2", 5.0), ("a2", 5.0), ("a2", 5.0))
    ]
    model = sentiment.fit_sentiment(read_clean_reviews(spark, awkward_dir))
    unscored = read_clean_reviews(spark, write_tables(tmp_path, reviews=reviews))
    scored = rows(
        sentiment.score_sentiment(unscored, model).select("podcast_id", "score")
    )
    assert (len(scored), len(set(scored))) == (len(reviews), len(texts))
    assert dict(scored)["warm and lively"] > dict(scored)[""] > dict(scored)["tedious"]


def test_genre_prediction_has_no_label_leakage(spark, awkward_dir):
    star = SourceStarSchema(spark, awkward_dir)
    masked_genre = expr("if(year(release_date) >= 2021, primary_genre, 'Hidden')")
    dimension = star.dimension.withColumn("primary_genre", masked_genre)
    masked = StoredStarSchema(star.fact, dimension, star.categories)
    expected, actual = (
        rows(genres.predict_genres(s).drop("known_genre")) for s in (star, masked)
    )
    assert expected == actual


def test_predicted_genre_is_null_without_training_data(spark, awkward_dir):
    predictions = genres.predict_genres(
        SourceStarSchema(spark, awkward_dir), learn_from_year=3000
    )
    assert set(rows(predictions.select("predicted_genre"))) == {(None,)}


def test_top_recommendations_come_from_author_cluster(spark):
    recs = (
        recommendations.suggestions(make_clustered_reviews(spark))
        .where("place = 1")
        .collect()
    )
    in_cluster = [
        rec.author_id.split("-")[0] == rec.podcast_id.split("-")[0] for rec in recs
    ]
    assert len(in_cluster) == 6000 and np.mean(in_cluster) > 0.95


def write_source_with_metadata(
    folder, reviews: list[tuple], genre_by_id: dict[str, str]
) -> str:
    """Write a source folder with a catalog row and a metadata document for each podcast."""
    documents = {
        name: {
            "collectionId": name,
            "artistName": "",
            "trackCount": 3,
            "primaryGenreName": genre,
        }
        for name, genre in genre_by_id.items()
    }
    return write_tables(
        folder,
        reviews=reviews,
        podcasts=[(podcast, podcast, "", "", "") for podcast in genre_by_id],
        metadata_files=[
            (f"{name}.json", json.dumps(doc)) for name, doc in documents.items()
        ],
    )


@pytest.mark.parametrize("count", [1, 7])
def test_identical_podcasts_share_a_segment(spark, tmp_path, count):
    podcast_ids = [f"p{i}" for i in range(count)]
    reviews = [make_review(podcast_id, "a1", 4.1) for podcast_id in podcast_ids]
    source = write_source_with_metadata(
        tmp_path, reviews, dict.fromkeys(podcast_ids, "Sea Tales")
    )
    segments = rows(JOBS["segment_podcasts"](spark, source).select("segment"))
    assert (len(segments), len(set(segments))) == (count, 1)


def test_topic_model_recovers_ground_truth_topics(spark, tmp_path):
    terms = {
        "Sea": ["anchor", "harbour", "mast", "tide", "whale"],
        "Food": ["basil", "dough", "ladle", "oven", "yeast"],
    }
    rng = random.Random(4)
    genre_by_id = {f"{genre}{i}": genre for genre in terms for i in range(15)}
    reviews = [
        make_review(
            podcast,
            "a1",
            title="The show",
            content=" and ".join(rng.sample(terms[genre], 3)),
        )
        for podcast, genre in list(genre_by_id.items()) * 6
    ]
    star = SourceStarSchema(
        spark, write_source_with_metadata(tmp_path, reviews, genre_by_id)
    )
    main_topics = (
        topics.compute_topic_distribution(star, topics=2)
        .where("genre_share > 0.8")
        .collect()
    )
    assert {
        row.primary_genre: sorted(row.top_terms[:5]) for row in main_topics
    } == terms


def test_rare_genre_gets_its_own_topic(spark, tmp_path):
    def vocab(prefix: str) -> list[str]:
        return [f"{prefix}{letter}" for letter in "abcdefghijkl"]

    rng = random.Random(6)
    common_genres = ("sea", "food", "sport", "money", "film", "faith")
    genre_by_id = {
        f"p{i}": rng.choice(common_genres) if i % 200 else "rare" for i in range(3200)
    }
    reviews = [
        make_review(
            name,
            "a1",
            content=" ".join(rng.sample(vocab(genre) * 2 + vocab("filler"), 6)),
        )
        for name, genre in list(genre_by_id.items()) * 2
    ]
    star = SourceStarSchema(
        spark, write_source_with_metadata(tmp_path, reviews, genre_by_id)
    )
    rare_genre_df = topics.compute_topic_distribution(star).where(
        "primary_genre = 'rare'"
    )
    main_topic = rare_genre_df.orderBy(desc("genre_share")).first()
    assert main_topic.genre_share > 0.5 and set(main_topic.top_terms[:5]) <= set(
        vocab("rare")
    )
