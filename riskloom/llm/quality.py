"""Text quality classifier based on a small byte-level CNN that requires no tokenizer.

Each text's UTF-8 bytes are split into overlapping chunks covering the full text. Each chunk passes through a
convolution, max pooling and a hidden layer to produce a logit, and the sigmoid of the mean logit is the text's
probability. Pooling per chunk lets the network detect features missing from a span, as when one word is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.llm.arrays import lengths_to_offsets, segment_ids, segment_positions
from riskloom.llm.batches import map_texts
from riskloom.llm.supervised import (
    SampleConfig,
    Weights,
    fit_on_sample,
    minimize_with_adam,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
N_FILTERS = 64
N_HIDDEN = 32

# Padding for texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 16

# Each training step estimates a text's mean logit from a few chunks, resampled from across the full text.
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 6
_WEIGHT_DECAY = 1e-4


def _concat_padded_texts(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded texts as one byte buffer, each text's offset, and the relative offset of its last chunk."""
    encoded = [text.encode().ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.array([len(text) for text in encoded], np.int64)
    return (
        np.frombuffer(b"".join(encoded), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths - CHUNK_BYTES,
    )


def _extract_chunks(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bytes of the chunks starting at ``offsets``, indexed by (position, chunk)."""
    return buffer[np.arange(CHUNK_BYTES)[:, None] + offsets].astype(np.intp)


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return activations indexed by (position, chunk, filter). Bytes are one-hot, so multiplication is a lookup."""
    n_positions = CHUNK_BYTES - FILTER_BYTES + 1
    activations = filters[0].take(chunks[:n_positions], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += filters[offset].take(
            chunks[offset : offset + n_positions], axis=0
        )
    return activations


def _hidden_layer(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def predict_proba(weights: Weights, texts: Sequence[str]) -> np.ndarray:
    """Return each text's probability of label 1 using all its chunks. The last chunk is aligned to the text's end."""
    buffer, text_offsets, last_chunk_offsets = _concat_padded_texts(texts)
    n_chunks = -(-last_chunk_offsets // CHUNK_STRIDE) + 1
    text_ids = segment_ids(n_chunks)
    offsets = text_offsets[text_ids] + np.minimum(
        segment_positions(n_chunks) * CHUNK_STRIDE, last_chunk_offsets[text_ids]
    )

    pooled = np.empty((len(offsets), N_FILTERS), np.float32)
    for batch_start in range(0, len(offsets), _CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        pooled[batch_slice] = _convolve(
            weights["filters"], _extract_chunks(buffer, offsets[batch_slice])
        ).max(axis=0)
    logits = _hidden_layer(weights, pooled) @ weights["output"]
    return _sigmoid(np.bincount(text_ids, logits) / n_chunks + weights["output_bias"])


def compute_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss. ``chunks`` must be ordered by text, with the same number per text."""
    activations = _convolve(weights["filters"], chunks)
    max_positions = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    hidden = _hidden_layer(weights, pooled)
    logits = (hidden @ weights["output"]).reshape(len(labels), -1).mean(
        axis=1
    ) + weights["output_bias"]

    grad_logits = np.repeat(
        _sigmoid(logits) - labels, len(pooled) // len(labels)
    ) / len(pooled)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = (grad_hidden @ weights["hidden"].T).ravel()
    argmax_bytes = chunks[
        max_positions + np.arange(FILTER_BYTES)[:, None, None],
        np.arange(len(pooled))[:, None],
    ]
    weight_indices = (argmax_bytes * N_FILTERS + np.arange(N_FILTERS)).reshape(
        FILTER_BYTES, -1
    )
    grad_filters = [
        np.bincount(indices, grad_pooled, 256 * N_FILTERS) for indices in weight_indices
    ]
    return {
        "filters": np.reshape(grad_filters, weights["filters"].shape),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit_weights(
    texts: Sequence[str], labels: np.ndarray, n_steps: int, seed: int
) -> Weights:
    """Train all layers by backpropagation on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    initial_weights = {
        "filters": rng.normal(0, 0.1, (FILTER_BYTES, 256, N_FILTERS)).astype(
            np.float32
        ),
        "hidden": rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        "hidden_bias": np.zeros(N_HIDDEN),
        "output": np.zeros(N_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if not texts:
        return initial_weights
    buffer, text_offsets, last_chunk_offsets = _concat_padded_texts(texts)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_STEP // len(class_indices))
                for indices in class_indices
            ]
        )
        text_ids = np.repeat(batch, _CHUNKS_PER_TEXT)
        relative_positions = (
            np.tile(np.arange(_CHUNKS_PER_TEXT), len(batch)) + rng.random(len(text_ids))
        ) / _CHUNKS_PER_TEXT
        chunks = _extract_chunks(
            buffer,
            text_offsets[text_ids]
            + (relative_positions * (last_chunk_offsets[text_ids] + 1)).astype(
                np.int64
            ),
        )
        gradients = compute_gradients(weights, chunks, labels[batch])
        return {
            name: gradient + _WEIGHT_DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return minimize_with_adam(
        initial_weights, compute_batch_gradients, n_steps, rate=0.02
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``weights`` holds fixed-size arrays that can be saved with ``numpy.savez``."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_config: SampleConfig = SampleConfig(),
        n_steps: int = 600,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Fit on a bounded sample of the documents labelled high quality (1) or low quality (0).

        Null and conflicting labels are ignored, and duplicate rows count once. Without labels, all scores are 0.5.
        """
        fit_fn = partial(fit_weights, n_steps=n_steps, seed=sample_config.seed)
        return cls(
            fit_on_sample(
                documents,
                labels,
                fit_fn,
                sample_config,
                id_column,
                text_column,
                label_column,
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, assuming equal class priors.

        The score depends only on the text. Null and empty texts are scored as one chunk of padding.
        """
        weights = self.weights
        return map_texts(
            text, lambda texts: pa.array(predict_proba(weights, texts)), "double"
        )
