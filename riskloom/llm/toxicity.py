"""fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented as a bag of words and character n-grams, with word boundary markers. The subword embeddings
are averaged and passed to a linear softmax layer, and both layers are trained jointly. An unseen misspelling still
shares most of its n-grams, and therefore their embeddings, with the original word.

Toxicity often comes down to a few words in a long text, while most subwords are rare and would only cause
overfitting. Only the subwords most associated with toxicity get embeddings, and the rest map to the zero vector. A
subword's absence from the few toxic texts in a sample is not evidence that a text is non-toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    hash_spans,
)
from riskloom.llm.batches import map_texts
from riskloom.llm.supervised import (
    SampleConfig,
    Weights,
    fit_on_sample,
    minimize_with_adam,
)
from riskloom.llm.words import split_words

NGRAM_SIZES = (3, 4, 5, 6)
N_DIMENSIONS = 8

# Number of hash bits used as the subword id (feature hashing).
_HASH_BITS = 22

_TEXTS_PER_BATCH = 64
_GREATEST_UNIT = 1000
_WEIGHT_DECAY = 1e-4


class _SubwordBags(NamedTuple):
    """Subword bags for a batch of texts, mapping word occurrences to distinct words and those to their subwords."""

    text_of_use: np.ndarray
    word_of_use: np.ndarray
    word_of_subword: np.ndarray
    subwords: np.ndarray
    sizes: np.ndarray


def _build_subword_bags(texts: Sequence[str]) -> _SubwordBags:
    words = split_words(texts)
    _, first_indices, word_ids = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    lengths = words.ends[first_indices] - words.starts[first_indices] + 2
    chars = words.letters[segment_positions(lengths, words.starts[first_indices] - 1)]
    offsets = lengths_to_offsets(lengths)

    # One row per word, with a column per n-gram size and one for the full word including its boundary markers.
    # Only n-grams shorter than the full word are counted.
    widths = np.column_stack([np.tile(NGRAM_SIZES, (len(lengths), 1)), lengths])
    counts = np.where(widths < lengths[:, None], lengths[:, None] - widths + 1, 0)
    counts[:, -1] = 1
    starts = segment_positions(counts.ravel(), np.repeat(offsets[:-1], widths.shape[1]))
    hashes = hash_spans(
        chars, starts, starts + np.repeat(widths.ravel(), counts.ravel())
    )

    text_ids = segment_ids(words.per_text)
    subwords_per_word = counts.sum(axis=1)
    bag_sizes = np.maximum(
        np.bincount(text_ids, subwords_per_word[word_ids], len(texts)), 1
    )
    return _SubwordBags(
        text_ids,
        word_ids,
        segment_ids(subwords_per_word),
        (hashes >> (64 - _HASH_BITS)).view(np.int64),
        bag_sizes,
    )


def _iter_subword_frequencies(
    texts: Sequence[str], vocabulary_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, subword id, relative frequency in the text) for subwords in ``vocabulary_mask``."""
    for batch_idx, batch in enumerate(batched(texts, _TEXTS_PER_BATCH)):
        bags = _build_subword_bags(batch)
        in_vocabulary = vocabulary_mask[bags.subwords]
        subwords_per_word = np.bincount(bags.word_of_subword, in_vocabulary).astype(
            np.int64
        )
        subwords_per_token = subwords_per_word[bags.word_of_use]
        subwords = bags.subwords[in_vocabulary][
            segment_positions(
                subwords_per_token,
                lengths_to_offsets(subwords_per_word)[bags.word_of_use],
            )
        ]
        pair_keys, counts = np.unique(
            np.repeat(bags.text_of_use, subwords_per_token) << _HASH_BITS | subwords,
            return_counts=True,
        )
        text_ids = pair_keys >> _HASH_BITS
        yield text_ids + batch_idx * _TEXTS_PER_BATCH, pair_keys & (
            2**_HASH_BITS - 1
        ), counts / bags.sizes[text_ids]


def _select_top_subwords(
    texts: Sequence[str], labels: np.ndarray, n_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most predictive of toxicity, and their scores.

    The score is information gain times precision, where precision is the fraction of texts containing the subword
    that are toxic, assuming equal class priors. Only subwords with precision above 0.5 qualify.
    """
    doc_freqs = np.zeros((2, 2**_HASH_BITS), np.int32)
    for text_ids, subwords, _ in _iter_subword_frequencies(
        texts, np.ones(2**_HASH_BITS, bool)
    ):
        np.add.at(
            doc_freqs.ravel(), labels[text_ids] << _HASH_BITS | subwords, np.int32(1)
        )
    candidates = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    candidate_freqs = doc_freqs[:, candidates]
    class_counts = np.bincount(labels, minlength=2)[:, None]

    def entropy(counts: np.ndarray) -> np.ndarray:
        return -(
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    # Smooth the non-toxic counts with a pseudocount of 0.5 so that no subword has perfect precision.
    rates = (candidate_freqs + [[0.5], [0]]) / np.maximum(class_counts, 1)
    precision = rates[1] / rates.sum(axis=0)
    scores = (
        (
            entropy(class_counts)
            - entropy(candidate_freqs)
            - entropy(class_counts - candidate_freqs)
        )
        * precision
        * (precision > 0.5)
    )
    top_indices = np.argsort(-scores, kind="stable")[:n_subwords]
    top_indices = top_indices[scores[top_indices] > 0]
    return candidates[top_indices], scores[top_indices]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _matmul_by_column(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ columns`` column by column in the matrix's dtype, which is fastest for very few columns."""
    return np.column_stack(
        [matrix @ column.astype(matrix.dtype) for column in columns.T]
    )


def probabilities(weights: Weights, texts: Sequence[str]) -> np.ndarray:
    """Return the probability of label 1 for each text.

    Both layers are linear, so the embeddings are projected to the two class logits before averaging.
    """
    bags = _build_subword_bags(texts)
    subword_to_index = np.zeros(
        2**_HASH_BITS, np.min_scalar_type(len(weights["subwords"]))
    )
    subword_to_index[weights["subwords"]] = np.arange(1, len(weights["subwords"]) + 1)
    indices = subword_to_index[bags.subwords]
    known_positions = np.flatnonzero(indices)
    subword_logits = weights["embeddings"] @ weights["output"]
    word_logits = _sum_by_group(
        bags.word_of_subword[known_positions],
        subword_logits[indices[known_positions] - 1],
        len(bags.word_of_use),
    )
    text_logits = _sum_by_group(
        bags.text_of_use, word_logits[bags.word_of_use], len(texts)
    )
    return _softmax(text_logits / bags.sizes[:, None] + weights["bias"])[:, 1]


def fit_weights(
    texts: Sequence[str], labels: np.ndarray, n_subwords: int, n_steps: int, seed: int
) -> Weights:
    """Jointly train the embeddings and softmax layer on class-balanced log loss."""
    rng = np.random.default_rng(seed)
    subwords, scores = _select_top_subwords(texts, labels, n_subwords)
    initial_weights = {
        "embeddings": np.zeros((len(subwords), N_DIMENSIONS)),
        "output": rng.normal(0, N_DIMENSIONS**-0.5, (N_DIMENSIONS, 2)),
        "bias": np.zeros(2),
    }
    if not texts:
        return {"subwords": subwords, **initial_weights}
    subword_to_index = np.full(2**_HASH_BITS, -1, np.int32)
    subword_to_index[subwords] = np.arange(len(subwords))
    # Scale each feature so that weight decay regularizes less informative subwords more strongly.
    feature_scales = _GREATEST_UNIT * np.sqrt(scores / scores.max(initial=1))
    features = np.zeros((len(texts), len(subwords)), np.float32)
    for text_ids, subword_ids, frequencies in _iter_subword_frequencies(
        texts, subword_to_index >= 0
    ):
        features[text_ids, subword_to_index[subword_ids]] = (
            frequencies * feature_scales[subword_to_index[subword_ids]]
        )
    sample_weights = 1 / (2 * np.bincount(labels)[labels, None])

    def compute_gradients(weights: Weights) -> Weights:
        logits = (
            _matmul_by_column(features, weights["embeddings"] @ weights["output"])
            + weights["bias"]
        )
        grad_logits = (_softmax(logits) - np.eye(2)[labels]) * sample_weights
        grad_subword_logits = _matmul_by_column(features.T, grad_logits)
        return {
            "embeddings": grad_subword_logits @ weights["output"].T
            + _WEIGHT_DECAY * weights["embeddings"],
            "output": weights["embeddings"].T @ grad_subword_logits
            + _WEIGHT_DECAY * weights["output"],
            "bias": grad_logits.sum(axis=0),
        }

    fitted_weights = minimize_with_adam(
        initial_weights, compute_gradients, n_steps, rate=0.1
    )
    return {
        **fitted_weights,
        "subwords": subwords,
        "embeddings": fitted_weights["embeddings"] * feature_scales[:, None],
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``weights`` holds bounded-size arrays that can be saved with ``numpy.savez``."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_config: SampleConfig = SampleConfig(),
        n_subwords: int = 2048,
        n_steps: int = 150,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Fit up to ``n_subwords`` embeddings on a bounded sample of the documents labelled toxic (1) or non-toxic (0).

        Null and conflicting labels are ignored, and duplicate rows count once. Without labels, all scores are 0.5.
        """
        fit_fn = partial(
            fit_weights, n_subwords=n_subwords, n_steps=n_steps, seed=sample_config.seed
        )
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
        """Return the probability that the full text is toxic, assuming equal class priors.

        The score depends only on the text. Texts without words, including null and empty ones, use only the bias.
        """
        weights = self.weights
        return map_texts(
            text, lambda texts: pa.array(probabilities(weights, texts)), "double"
        )
