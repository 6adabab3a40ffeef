"""Probabilistic latent semantic analysis (Hofmann, UAI 1999), fitted with full-batch EM.

Each row is a document with term ids (`numbers`) and their `weights`. Tasks infer each document's
topic mixture and accumulate expected term-topic counts; Spark sums these to update the topics.
One topic is added per pass, seeded from the worst-fitting document so far, so that a small but
distinct theme gets a topic before a large one is split in two.

The functions that run in tasks are closures, so executors don't need this package. Their arrays
have one row per topic, because NumPy is fast along the long entry axis and slow along the short
topic axis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, max_by

_MIXTURE_ITERATIONS = 10
_ENTRIES_PER_STEP = 1 << 15
_ENTRIES_IN_CACHE = 1 << 13
_SMOOTHING = 1e-3
_PASS_SCHEMA = "number int, explained array<double>, misfit double, terms array<int>"


def fit_topics(
    docs: DataFrame, vocab_size: int, topics: int, final_passes: int = 10
) -> np.ndarray:
    """Fit the model and return the term-topic weight matrix, with one column per topic."""
    term_topic = np.ones((vocab_size, 1))
    for _ in range(topics + final_passes):
        term_topic, worst_fit_terms = _run_training_pass(docs, term_topic)
        if term_topic.shape[1] < topics:
            new_topic = term_topic.sum(axis=1) / term_topic.sum()
            new_topic[worst_fit_terms] += 1 / len(worst_fit_terms)
            term_topic = np.column_stack([term_topic, new_topic])
    return term_topic


def with_topic_mixture(docs: DataFrame, term_topic: np.ndarray) -> DataFrame:
    """Add each document's topic proportions as `mix`; all are 0 for a document without terms."""
    infer_topics = _make_topic_inference_fn(term_topic)
    topics = term_topic.shape[1]

    @arrow_udf("array<double>")
    def infer_mixture(term_ids: pa.Array, weights: pa.Array) -> pa.Array:
        mixtures = np.zeros((len(term_ids), topics))
        for doc_indices, offsets, _, expected_counts, _ in infer_topics(
            term_ids, weights
        ):
            topic_totals = np.add.reduceat(
                expected_counts, offsets, axis=1, dtype=np.float64
            ).T
            mixtures[doc_indices] = topic_totals / topic_totals.sum(
                axis=1, keepdims=True
            )
        return pa.array(list(mixtures), pa.list_(pa.float64()))

    return docs.withColumn("mix", infer_mixture("numbers", "weights"))


def _make_topic_inference_fn(
    term_topic: np.ndarray,
) -> Callable[[pa.Array, pa.Array], Iterator[tuple]]:
    term_probs = (term_topic / term_topic.sum(axis=0)).astype(np.float32)

    def sum_over_topics(values: np.ndarray) -> np.ndarray:
        """Sum the rows pairwise, which has less rounding error than `sum(axis=0)`."""
        paired_rows = len(values) - len(values) % 8
        if not paired_rows:
            return values.sum(axis=0)
        sums = reduce(np.add, values[:paired_rows].reshape(-1, 8, values.shape[1]))
        while len(sums) > 1:
            sums = sums[::2] + sums[1::2]
        return reduce(np.add, values[paired_rows:], sums[0])

    def infer_chunk(
        doc_lengths: np.ndarray, terms: np.ndarray, term_weights: np.ndarray
    ) -> tuple:
        entry_probs = np.ascontiguousarray(term_probs.take(terms, axis=0).T)
        offsets = np.cumsum(doc_lengths) - doc_lengths
        topic_totals = np.ones((len(entry_probs), len(doc_lengths)), np.float32)
        for _ in range(_MIXTURE_ITERATIONS):
            expected_counts = np.repeat(topic_totals, doc_lengths, axis=1)
            expected_counts *= entry_probs
            ratios = term_weights / sum_over_topics(expected_counts)
            expected_counts *= ratios
            topic_totals = np.add.reduceat(expected_counts, offsets, axis=1)
        return expected_counts, np.add.reduceat(
            term_weights * np.log(ratios), offsets
        ) / sum_over_topics(topic_totals)

    def infer_topics(term_ids: pa.Array, weights: pa.Array) -> Iterator[tuple]:
        """Yield (document indices, term offsets, flattened term ids, expected counts per topic,
        each document's divergence from its mixture) for each batch of non-empty documents.
        """
        lengths = term_ids.value_lengths().to_numpy()
        non_empty = np.flatnonzero(lengths)
        batch_ids = np.cumsum(lengths[non_empty]) // _ENTRIES_PER_STEP
        for doc_indices in (
            non_empty[batch_ids == batch_id] for batch_id in np.unique(batch_ids)
        ):
            terms, term_weights = (
                arr.take(doc_indices).flatten().to_numpy()
                for arr in (term_ids, weights)
            )
            doc_lengths = lengths[doc_indices]
            offsets = np.cumsum(doc_lengths) - doc_lengths
            splits = np.flatnonzero(np.diff(offsets // _ENTRIES_IN_CACHE)) + 1
            chunks = np.split(doc_lengths, splits), *(
                np.split(arr, offsets[splits]) for arr in (terms, term_weights)
            )
            expected_counts, divergences = map(
                np.hstack, zip(*map(infer_chunk, *chunks))
            )
            yield doc_indices, offsets, terms, expected_counts, divergences * np.log(
                doc_lengths
            )

    return infer_topics


def _run_training_pass(
    docs: DataFrame, term_topic: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Run one EM pass and return the updated matrix and the worst-fitting document's term ids."""
    infer_topics = _make_topic_inference_fn(term_topic)
    shape = term_topic.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape[::-1])
        worst_fit = (-np.inf, [])
        for batch in batches:
            for doc_indices, _, terms, expected_counts, divergences in infer_topics(
                batch["numbers"], batch["weights"]
            ):
                # Update only this batch's terms, so the cost is independent of vocabulary size.
                term_indices = terms.astype(np.intp)
                for topic_sums, topic_counts in zip(sums, expected_counts):
                    np.add.at(topic_sums, term_indices, topic_counts.astype(np.float64))
                if divergences.max() >= worst_fit[0]:
                    worst_fit_terms = batch["numbers"][
                        doc_indices[divergences.argmax()]
                    ].as_py()
                    worst_fit = max(worst_fit, (divergences.max(), worst_fit_terms))
        seen_terms = np.flatnonzero(sums.any(axis=0))
        offsets = np.arange(len(seen_terms) + 1, dtype=np.int32) * len(sums)
        term_batch = pa.record_batch(
            {
                "number": pa.array(seen_terms, pa.int32()),
                "explained": pa.ListArray.from_arrays(
                    offsets, sums.T[seen_terms].ravel()
                ),
                "misfit": pa.nulls(len(seen_terms), pa.float64()),
                "terms": pa.nulls(len(seen_terms), pa.list_(pa.int32())),
            }
        )
        yield term_batch
        worst_fit_row = {"misfit": float(worst_fit[0]), "terms": worst_fit[1]}
        yield pa.RecordBatch.from_pylist([worst_fit_row], term_batch.schema)

    stats = (
        docs.select("numbers", "weights")
        .mapInArrow(aggregate_partition, _PASS_SCHEMA)
        .groupBy("number")
        .agg(
            array(*(F.sum(col("explained")[i]) for i in range(shape[1]))).alias(
                "explained"
            ),
            max_by("terms", "misfit").alias("terms"),
        )
        .toArrow()
    )
    term_stats = stats.filter(stats["number"].is_valid())
    updated = np.full(shape, _SMOOTHING)
    expected_counts = term_stats["explained"].combine_chunks().flatten().to_numpy()
    updated[term_stats["number"].to_numpy()] += expected_counts.reshape(-1, shape[1])
    return updated, stats["terms"].drop_null()[0].as_py()
