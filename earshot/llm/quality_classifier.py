"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk goes through a byte embedding, a convolution
and global max pooling. A hidden layer maps the pooled features to the chunk's logit, and the
sigmoid of the mean logit over all chunks is the document's probability.

The network has a few thousand weights. It is trained on a bounded sample of labelled documents,
then applied to the full text of every document inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from earshot.llm.arrays import expand_ranges, to_raw_bytes
from earshot.llm.corpus import sample_labelled_documents
from earshot.llm.tasks import with_text_columns

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

# This byte never occurs in UTF-8, so it is safe for padding short texts.
_PADDING = 0xFF
_EMBEDDING = 6
_FILTER_WIDTH = 5
_FILTERS = 32
_HIDDEN = 16
_PADDING_BYTE = 128


@dataclass(frozen=True)
class Training:
    """Sampling limits and training hyperparameters.

    The sample has at most `max_rows` documents, with `chunks_per_row` evenly spaced chunks from
    each. This caps the data collected to the driver, at 16 MiB with the defaults.
    """

    max_rows: int = 8192
    chunks_per_row: int = 16
    steps: int = 1000
    rows_per_step: int = 32
    chunks_per_step: int = 3
    learning_rate: float = 0.02
    seed: int = 0


class ByteConvNet:
    """Byte-level CNN with forward and backward passes over a matrix of chunks."""

    def __init__(self, rng: np.random.Generator):
        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.5, (256, _EMBEDDING)),
            "filters": init_layer(_FILTER_WIDTH * _EMBEDDING, _FILTERS),
            "hidden": init_layer(_FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, doc_indices = split_into_overlapping_chunks(texts)
        batches = np.split(chunks, range(_PADDING_BYTE, len(chunks), _PADDING_BYTE))
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        return _sigmoid(
            np.bincount(doc_indices, self._head(pooled)[1]) / np.bincount(doc_indices)
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, given equally many consecutive chunks per label."""
        weights = self.weights
        chunks_per_row = len(chunks) // len(labels)
        windows, activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=0)
        chunk_indices = np.arange(len(chunks))[:, None]
        pooled = activations.max(axis=0)
        hidden, logits = self._head(pooled)

        errors = _sigmoid(logits.reshape(-1, chunks_per_row).mean(axis=1)) - labels
        grad_output = np.repeat(errors / len(chunks), chunks_per_row).astype(
            pooled.dtype
        )
        grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T
        # With max pooling, only the window with a filter's highest activation affects the loss.
        grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        selected_bytes = chunks[
            chunk_indices[:, :, None],
            max_positions[:, :, None] + np.arange(_FILTER_WIDTH),
        ].ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(selected_bytes, grad, 256) for grad in grad_embedded.T]
            ),
            "filters": np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_indices], grad_pooled
            ),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter activations, both indexed by (position, chunk)."""
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, len(filters), axis=1)[:, ::_EMBEDDING]
        windows = windows.swapaxes(0, 1)
        return windows, windows @ filters

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: Training = Training(),
) -> ByteConvNet:
    """Train a network to predict the binary `label_column` of `labels` from the texts.

    Training is deterministic for the same rows. With no labelled documents, every text scores 0.5.
    """

    def sample_chunks(texts: pa.Array) -> list:
        chunks, doc_indices = split_into_overlapping_chunks(texts)
        counts = np.bincount(doc_indices)[:, None]
        midpoints = 2 * np.arange(training.chunks_per_row) + 1
        chunk_indices = (
            counts.cumsum(axis=0)
            - counts
            + midpoints * counts // (2 * training.chunks_per_row)
        )
        return [[row.tobytes() for row in chunks[chunk_indices]]]

    sample_df = sample_labelled_documents(docs, labels, label_column, training.max_rows)
    sample_table = (
        with_text_columns(sample_df, sample_chunks, "chunks binary")
        .drop("text")
        .toArrow()
    )
    sample_table = sample_table.sort_by("doc_id")
    chunks, _ = to_raw_bytes(sample_table["chunks"].combine_chunks())
    chunks = chunks.reshape(-1, training.chunks_per_row, CHUNK_BYTES)
    return _train(chunks, sample_table["label"].to_numpy(), training)


def score_quality(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """Add `score`, the probability of label 1. An empty text is scored as one chunk of padding."""
    return with_text_columns(
        docs, lambda texts: [network.probabilities(texts)], "score double"
    )


def split_into_overlapping_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks covering every byte of the texts, and each chunk's document index.

    The last chunk is aligned to the end of its text, so only short texts are padded.
    """
    data, offsets = to_raw_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    doc_indices, chunk_indices = expand_ranges(
        np.zeros_like(lengths), -(-last_start // CHUNK_STRIDE) + 1
    )
    starts = offsets[doc_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_start[doc_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[doc_indices, None]] = _PADDING
    return chunks, doc_indices


def _train(chunks: np.ndarray, labels: np.ndarray, training: Training) -> ByteConvNet:
    """Train with Adam, linear learning rate decay to 0 and class-balanced sampling."""
    rng = np.random.default_rng(training.seed)
    network = ByteConvNet(rng)
    if not len(labels):
        return network
    sample_weights = 1 / np.bincount(labels)[labels]
    shape = (training.steps, training.rows_per_step)
    batch_indices = rng.choice(
        len(labels), shape, p=sample_weights / sample_weights.sum()
    )
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    for step, row_indices in enumerate(batch_indices, 1):
        chunk_indices = rng.integers(
            chunks.shape[1], size=(len(row_indices), training.chunks_per_step)
        )
        batch = chunks[row_indices[:, None], chunk_indices].reshape(-1, CHUNK_BYTES)
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in network.gradients(batch, labels[row_indices]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            network.weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
