"""Vectorized word tokenization, hashing and shingling for batches of texts.

A word is a maximal sequence of letters, marks and digits, compared case-insensitively. Punctuation and whitespace are
only delimiters, so in scripts written without spaces a word extends from one punctuation mark to the next.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import mix64, lengths_to_offsets, segment_positions, hash_spans

SHINGLE_WORDS = 5


class Words(NamedTuple):
    """The words in a batch of texts, stored in flat arrays.

    ``letters`` holds one hash per character, with all delimiters sharing the same hash. Word ``i`` is
    ``letters[starts[i]:ends[i]]`` and has a delimiter on each side. ``per_text`` holds the word count of each text.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text and their counts, stored in flat arrays sorted by text, then hash."""

    hashes: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray


def _normalize_character(character: str) -> int:
    return ord(
        character.casefold()[0] if unicodedata.category(character)[0] in "LMN" else " "
    )


def split_words(texts: Sequence[str]) -> Words:
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    hash_lookup[alphabet] = mix64(
        np.array(
            [_normalize_character(chr(code_point)) for code_point in alphabet],
            np.uint64,
        )
    )
    char_hashes = hash_lookup[code_points]

    in_word = char_hashes != hash_lookup[ord(" ")]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    return Words(
        char_hashes, starts, ends, hash_spans(char_hashes, starts, ends), word_counts
    )


def count_shingles(texts: Sequence[str], width: int = SHINGLE_WORDS) -> Shingles:
    """Count the shingles (word n-grams) of ``width`` words in each text.

    Every text produces at least one shingle. A text shorter than ``width`` words becomes a single shingle, and a text
    with no words is hashed verbatim so that it matches only identical texts.
    """
    words = split_words(texts)
    word_offsets = lengths_to_offsets(words.per_text)
    n_shingles = np.maximum(words.per_text - width + 1, 1)
    starts = segment_positions(n_shingles, word_offsets[:-1])
    hashes = hash_spans(
        words.hashes,
        starts,
        starts + np.repeat(np.minimum(words.per_text, width), n_shingles),
    )

    offsets = lengths_to_offsets(n_shingles)
    for text_index in np.flatnonzero(words.per_text == 0):
        hashes[offsets[text_index]] = int.from_bytes(
            hashlib.blake2b(texts[text_index].encode(), digest_size=8).digest()
        )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()

    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.diff(np.searchsorted(run_starts, offsets)),
    )
