"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from riskloom.llm import bpe, queries
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def packed_ids(vocabulary):
    reference_encoder = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        reference_encoder.encode_ordinary(text or ""), "<u4"
    ).tobytes()


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"bab": 4, b"bbb": 5}
    assert [
        bpe.encode_word(word, ranks) for word in (b"aab", b"aaa", b"bbab", b"bbb", b"")
    ] == [
        [0, 2],
        [3, 0],
        [1, 4],
        [5],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, packed_ids, block_bytes
):
    rng = random.Random(3)
    fragments = [
        *"   \n\t\r\0\x1c\x85\xa0\u2028\u200b\u0301aeTß9²東😀.!'",
        "'ll",
        "'S",
        "<|endoftext|>",
        " the",
    ]
    texts = [
        "a" * 9001,
        " " * 3000 + "x",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]

    encoded_df = bpe.encode(
        make_documents_df(spark, rows), vocabulary, block_bytes=block_bytes
    )
    actual = encoded_df.select(
        "*", bpe.decode(spark, "token_ids", vocabulary)
    ).collect()
    expected = [
        (doc_id, len(packed_ids(text)) // 4, packed_ids(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_and_null_inputs_produce_no_tokens(spark, vocabulary, rows):
    assert_same_rows(
        bpe.encode(make_documents_df(spark, rows), vocabulary),
        [(doc_id, 0, b"") for doc_id, _ in rows],
    )


def test_encode_does_not_shuffle_positions(spark, vocabulary):
    encoded_df = bpe.encode(make_documents_df(spark, [(1, "a b")]), vocabulary)
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_unknown_and_truncated_ids_decode_to_null(spark, vocabulary, packed_ids):
    ids_df = make_df(
        spark,
        "ids binary",
        [(None,), (b"\xff" * 4,), (packed_ids("ab") + b"\0",), (packed_ids("ab"),)],
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode(spark, "ids", vocabulary)).collect()
    ] == [b"", None, None, b"ab"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.slow
def test_all_documents_round_trip(spark, data_dir, packed_ids):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in queries.read(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
        for ids in [packed_ids(text)]
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
