"""Tests for topic model training passes on documents with random term IDs."""

import tracemalloc

import numpy as np
import pytest

from earshot.models import topic_model
from tests.support import make_df


def make_random_documents(spark, sizes: list[int], vocab_size: int):
    rng = np.random.default_rng(1)
    documents = [
        (rng.permutation(vocab_size)[:size].tolist(), (rng.random(size) + 0.1).tolist())
        for size in sizes
    ]
    return documents, make_df(
        spark, "numbers array<int>, weights array<float>", documents
    ).coalesce(1)


@pytest.mark.parametrize("topics", [3, 19])
def test_training_pass_sums_per_document_expected_counts(spark, topics):
    documents, documents_df = make_random_documents(
        spark, [1, 0, 9000, *range(300)], 9000
    )
    counts = np.random.default_rng(2).random((9000, topics))
    term_probs = counts / counts.sum(axis=0)
    expected = np.full(counts.shape, topic_model._SMOOTHING)
    for term_ids, weights in documents:
        topic_mixture = np.ones(topics)
        for _ in range(topic_model._MIXTURE_ITERATIONS):
            joint = term_probs[term_ids] * topic_mixture
            document_counts = joint * (weights / joint.sum(axis=1))[:, None]
            topic_mixture = document_counts.sum(axis=0)
        expected[term_ids] += document_counts
    np.testing.assert_allclose(
        topic_model._run_training_pass(documents_df, counts)[0], expected, rtol=1e-4
    )


def test_task_allocates_only_one_vocabulary_sized_array(spark, monkeypatch):
    _, documents_df = make_random_documents(spark, [50] * 100, 500)
    counts = np.ones((1 << 17, 16))
    captured_funcs = []
    original_map_in_arrow = type(documents_df).mapInArrow

    def spy_map_in_arrow(self, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(self, func, schema)

    monkeypatch.setattr(type(documents_df), "mapInArrow", spy_map_in_arrow)
    topic_model._run_training_pass(documents_df, counts)
    batches = documents_df.toArrow().to_batches()
    tracemalloc.start()
    try:
        list(captured_funcs[0](iter(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * counts.nbytes
