"""Tests that sketches merge exactly and estimate Jaccard similarity and containment, even for very different text lengths."""

from __future__ import annotations

import pytest

from riskloom.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_corpus_containment,
    merge,
    estimate_jaccard,
    compute_sketch,
)
from tests.building import make_df
from tests.llm.texts import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    shingles_of,
)

LONG_TEXT = random_text(60_000, 1)
EXCERPT = " ".join(LONG_TEXT.split()[-400:])


def compare_sketches(spark, pairs, scale):
    sketches_df = make_df(spark, "a string, b string", pairs).select(
        *[compute_sketch(name, scale).alias(name) for name in "ab"]
    )
    return sketches_df.select(
        estimate_jaccard("a", "b"), estimate_containment("a", "b", scale)
    ).collect()


def test_estimates_are_exact_at_scale_one(spark):
    first = EXCERPT
    second = replace_words(EXCERPT, range(0, 400, 30)) + " and some more"
    a = set(shingles_of(first))
    b = set(shingles_of(second))
    assert compare_sketches(spark, [(first, second)], 1) == [
        (len(a & b) / len(a | b), len(a & b) / len(a))
    ]


def test_containment_detects_excerpt_at_end_of_long_text(spark):
    pairs = [
        (EXCERPT, LONG_TEXT),
        (f"{EXCERPT} {random_text(400, 2)}", LONG_TEXT),
        (random_text(400, 3), LONG_TEXT),
    ]
    full_overlap, half_overlap, no_overlap = compare_sketches(spark, pairs, 8)
    assert full_overlap[0] < 0.02 and full_overlap[1] == 1 and no_overlap == (0, 0)
    assert half_overlap[1] == pytest.approx(0.5, abs=0.15)


def test_texts_with_no_hash_below_threshold_match_only_equivalent_texts(spark):
    pairs = [
        ("so short", "So, short!"),
        ("so short", "quite other"),
        (None, ""),
        ("?", "!"),
    ]
    assert compare_sketches(spark, pairs, 10**9) == [
        (1, 1),
        (0, None),
        (1, 1),
        (0, None),
    ]


def test_merged_sketches_match_full_text_sketch_at_same_or_coarser_scale(spark):
    words = EXCERPT.split()
    parts_df = make_df(
        spark,
        "a string, b string, c string",
        [(" ".join(words[:204]), " ".join(words[200:]), EXCERPT)],
    )
    equality_checks = [
        merge(compute_sketch("a"), compute_sketch("b"), scale=scale)
        == compute_sketch("c", scale)
        for scale in (8, 32, 10**9)
    ]
    assert parts_df.select(*equality_checks).first() == (True, True, True)


def test_corpus_containment_aggregates_across_documents(spark):
    first = random_text(300, 4)
    second = random_text(300, 5)
    corpus_df = make_documents_df(
        spark, [(1, first), (2, second), (2, second), (3, None)]
    )
    probes_df = make_documents_df(
        spark, [(1, f"{second} {first}"), (2, random_text(300, 6)), (None, first)]
    )
    assert dict(
        estimate_corpus_containment(probes_df, corpus_df, scale=1).collect()
    ) == {1: 592 / 596, 2: 0, None: 1}


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    actual = [
        (text or "", fingerprint)
        for text, fingerprint in docs_df.select(
            "text", sketch_to_hex(compute_sketch("text"))
        ).collect()
    ]
    assert len(actual) == len(edge_case_rows()) and all(
        fingerprint for _, fingerprint in actual
    )
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
    assert make_documents_df(spark, []).select(compute_sketch("text")).collect() == []
