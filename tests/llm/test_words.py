"""Tests that hashed words and shingles match the reference tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import MAX_SLICE_BYTES, MAX_SLICE_ROWS, iter_slices
from riskloom.llm.words import count_shingles, split_words
from tests.llm.texts import shingles_of, reference_tokenize

TEXTS_STRATEGY = st.lists(
    st.text("abAÉé1東 .\n\xa0😀\0", max_size=40), min_size=1, max_size=5
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(texts)
    expected_words = [word for text in texts for word in reference_tokenize(text)]
    assert words.per_text.tolist() == [len(reference_tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_shingle_counts_are_independent_of_other_texts_in_batch(texts):
    per_text_shingles = [count_shingles([text]) for text in texts]
    assert np.array_equal(
        count_shingles(texts).hashes,
        np.concatenate([shingles.hashes for shingles in per_text_shingles]),
    )
    for text, shingles in zip(texts, per_text_shingles):
        assert sorted(shingles.counts) == sorted(shingles_of(text).values())


def test_slices_cover_all_values_and_isolate_oversized_values():
    values = pa.array(["a", "b" * 2 * MAX_SLICE_BYTES, *[""] * (MAX_SLICE_ROWS + 1)])
    assert [len(values[row_slice]) for row_slice in iter_slices(values)] == [
        1,
        1,
        MAX_SLICE_ROWS,
        1,
    ]
