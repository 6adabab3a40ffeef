"""Test the classifiers against held-out documents and reference implementations."""

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earshot.llm import language_id, quality_classifier, queries, toxicity
from earshot.llm.corpus import sample_labelled_documents
from earshot.llm.quality_classifier import (
    CHUNK_BYTES,
    ByteConvNet,
    split_into_overlapping_chunks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

# Query -> (label table, label column, held-out fold, number of folds).
CLASSIFIER_CASES = {
    queries.quality_scores: ("labels", "quality", 2, 4),
    queries.toxicity_scores: ("labels", "toxic", 0, 5),
    queries.document_languages: ("documents", "lang", 1, 3),
}
SHORT_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS[:-1]]


def make_labels_df(spark, label_col: str, label_rows):
    return make_df(spark, f"doc_id bigint, {label_col} int", label_rows)


@pytest.mark.parametrize("query", CLASSIFIER_CASES, ids=lambda query: query.__name__)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path, query
):
    table, label_col, fold, num_folds = CLASSIFIER_CASES[query]
    labels = {
        row["doc_id"]: row[label_col] for row in read_sample_rows(data_dir, table)
    }
    result = query(spark, data_dir).collect()
    held_out = {
        row.doc_id
        for row in result
        if zlib.crc32(b"%d" % row.doc_id) % num_folds == fold
    }
    assert len(result) == len(read_sample_rows(data_dir))
    assert all(
        row.held_out == (row.doc_id in held_out) and 0 <= row.score <= 1
        for row in result
    )

    pred_col = "lang_pred" if label_col == "lang" else "predicted"
    eval_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert np.mean([row[pred_col] == labels[row.doc_id] for row in eval_rows]) >= 0.93
    for label in set(labels.values()):
        assert (
            np.mean(
                [
                    row[pred_col] == label
                    for row in eval_rows
                    if labels[row.doc_id] == label
                ]
            )
            > 0.5
        )

    for name in ("documents", "labels"):
        sample_rows = read_sample_rows(data_dir, name)
        for row in sample_rows:
            if name == table and row["doc_id"] in held_out:
                row[label_col] = "hidden" if label_col == "lang" else 1 - row[label_col]
        pq.write_table(
            pa.Table.from_pylist(sample_rows[::-1]), tmp_path / f"{name}.parquet"
        )
    relabelled_scores = {
        row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
    }
    assert relabelled_scores == pytest.approx(
        {row.doc_id: row.score for row in result}, abs=1e-4
    )


def test_labelled_sample_respects_limit_and_handles_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    label_rows = [
        (0, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 1),
        (None, 1),
        (999, 1),
    ]
    labels = make_labels_df(spark, "toxic", label_rows)
    assert rows(sample_labelled_documents(docs, labels, "toxic", 10)) == [
        (0, None, 0),
        (1, "", 1),
        (4, "another text under a taken id", 1),
    ]
    assert sample_labelled_documents(docs, labels, "toxic", 2).count() == 2


def test_chunks_overlap_and_cover_every_window_of_a_text():
    rng = random.Random(8)
    sizes = (0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 1000)
    texts = [bytes(rng.choices(range(33, 127), k=size)) for size in sizes]
    chunks, text_indices = split_into_overlapping_chunks(pa.array(texts))
    for index, text in enumerate(texts):
        text_chunks = [
            chunk.tobytes().rstrip(b"\xff") for chunk in chunks[text_indices == index]
        ]
        assert text_chunks and all(chunk in text for chunk in text_chunks)
        assert all(
            any(text[i : i + 9] in chunk for chunk in text_chunks)
            for i in range(len(text))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    network = ByteConvNet(rng)
    network.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in network.weights.items()
    }
    texts = pa.array(
        [generate_text(random.Random(seed), 60).encode()[:248] for seed in range(4)]
    )
    labels = np.array([0, 1, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        probs = network.probabilities(texts)
        network.weights[name] -= delta
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in network.gradients(
        split_into_overlapping_chunks(texts)[0], labels
    ).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert finite_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_quality_network_scores_full_text_and_handles_edge_cases(spark):
    rng = random.Random(10)
    texts = [
        generate_text(rng, 80).replace(" ", " | " if i % 2 == 0 else " ")
        for i in range(60)
    ]
    network = quality_classifier.fit_quality_network(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS])
        ),
        make_labels_df(spark, "quality", [(i, i % 2) for i in (0, *range(100, 160))]),
        training=quality_classifier.Training(steps=100),
    )
    prefix = generate_text(rng, 5000)
    long_rows = [
        (200, prefix),
        (201, prefix + generate_text(rng, 20_000).replace(" ", " | ")),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + long_rows))
    scored = quality_classifier.score_quality(docs, network)[
        "doc_id", "score"
    ].collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert scores[200] > 0.9 > 0.1 > scores[201] and scores[0] == pytest.approx(
        scores[1]
    )


def test_classifiers_return_constant_score_with_fewer_than_two_classes(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_labels = make_labels_df(spark, "quality", [])
    network = quality_classifier.fit_quality_network(docs, empty_labels)
    assert set(
        rows(quality_classifier.score_quality(docs, network).select("score"))
    ) == {(0.5,)}
    model = toxicity.fit_toxicity(
        docs, make_labels_df(spark, "toxic", [(4, 0), (5, 0)])
    )
    assert_same_rows(
        toxicity.score_toxicity(docs, model).select("score").distinct(), [(0.25,)]
    )


def test_trigram_profiles_match_reference_implementation():
    def build_profile(text: str) -> np.ndarray:
        letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text)
        letters = re.sub(" +", " ", f" {letters} ")
        total = np.zeros(64)
        for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            first, second, third = (
                language_id.letter_vector(char, 64) for char in trigram
            )
            total += (
                np.rint(count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
            )
        return total

    texts = [*SHORT_EDGE_CASE_TEXTS, "".join(map(chr, range(0x4E00, 0x5400)))]
    for batch in (texts, texts[:-1], texts[:4]):
        profiles = language_id.build_trigram_profiles(
            pa.array(batch), np.arange(len(batch)), len(batch), 64
        )
        assert profiles.tolist() == [build_profile(text).tolist() for text in batch]


def test_language_id_handles_multiple_scripts_ties_and_edge_cases(spark):
    rng = random.Random(11)
    train_rows = [(generate_text(rng, 300, lang), lang) for lang in SYLLABLES]
    train_rows += [
        (train_rows[0][0], "north_twin"),
        ("12 34", "digits"),
        (None, "north"),
        ("text", None),
    ]
    prototypes = language_id.fit_prototypes(
        with_conflicting_columns(make_df(spark, "text string, lang string", train_rows))
    )
    assert prototypes.languages == ["east", "north", "north_twin", "south"]

    expected = {generate_text(rng, 20, lang).upper(): lang for lang in SYLLABLES}
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected)])
    )
    predictions = language_id.identify_language(docs, prototypes).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 3
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred, row.score) != ("und", 0)
        ) == has_letter and 0 <= row.score <= 1
        if row.text in expected:
            assert row.lang_pred == expected[row.text] and row.score > 0.5


def test_ngrams_are_extracted_within_padded_word_boundaries():
    def extract_ngrams(text: str) -> set[str]:
        words = (
            word.decode().strip(string.punctuation) for word in text.encode().split()
        )
        padded = [f" {''.join(char.lower()[0] for char in word)} " for word in words]
        word_size_pairs = [
            (word, size) for word in padded for size in toxicity.NGRAM_SIZES
        ]
        return {
            *padded,
            *(
                word[i : i + n]
                for word, n in word_size_pairs
                for i in range(len(word) - n + 1)
            ),
        }

    text_indices, features, _ = toxicity.extract_distinct_ngrams(
        pa.array(SHORT_EDGE_CASE_TEXTS)
    )
    actual = [
        set(features[text_indices == index])
        for index in range(len(SHORT_EDGE_CASE_TEXTS))
    ]
    expected = list(map(extract_ngrams, SHORT_EDGE_CASE_TEXTS))
    assert len(text_indices) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_toxicity_model_detects_insult_variants_at_any_position(spark):
    """The insult, "grumblewort", is made up for the test."""
    rng = random.Random(12)
    texts = [
        generate_text(rng, 60) + (" grumblewort" if i % 4 == 0 else "")
        for i in range(200)
    ]
    model = toxicity.fit_toxicity(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS])
        ),
        make_labels_df(
            spark, "toxic", [(0, 0), *((i, int(i % 4 == 0)) for i in range(100, 300))]
        ),
    )
    toxic_rows = [
        (500, "You GRUMBLEWORTS!"),
        (501, generate_text(rng, 30_000) + " (grumblewort)"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows))
    scored = toxicity.score_toxicity(docs, model)["doc_id", "score"].collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert {doc_id for doc_id, score in scored if score >= 0.5} == {500, 501}
