"""Tests that spaced seeds find the same overlaps as a brute-force window comparison. Benchmark items are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from riskloom.llm import queries
from riskloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    reference_tokenize,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(docs, items) -> list[tuple]:
    overlaps = {}
    for doc_id, text in docs:
        for item_id, item in items:
            doc_words, item_words = reference_tokenize(text), reference_tokenize(item)
            window_size, max_mismatches = (
                (13, 2)
                if len(item_words) >= 13
                else (len(item_words), int(len(item_words) >= 10))
            )
            for doc_pos in range(
                len(doc_words) - window_size + 1 if window_size >= 5 else 0
            ):
                for item_pos in range(len(item_words) - window_size + 1):
                    n_mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_pos : doc_pos + window_size],
                            item_words[item_pos:],
                        )
                    )
                    if n_mismatches <= max_mismatches:
                        start, _, min_mismatches = overlaps.get(
                            (doc_id, item_id, doc_pos - item_pos),
                            (doc_pos, None, max_mismatches),
                        )
                        overlaps[doc_id, item_id, doc_pos - item_pos] = (
                            start,
                            doc_pos + window_size,
                            min(min_mismatches, n_mismatches),
                        )
    return [(*alignment, *span) for alignment, span in overlaps.items()]


@pytest.mark.parametrize("max_filter_bits", [64, 2**28])
def test_finds_all_overlaps_regardless_of_filter_saturation(
    spark, monkeypatch, no_broadcasts, max_filter_bits
):
    monkeypatch.setattr("riskloom.llm.decontamination.MAX_FILTER_BITS", max_filter_bits)
    rng = random.Random(6)
    items = [
        (n, random_text(n_words, n))
        for n, n_words in enumerate([4, 5, 9, 13, 13, 15, 30])
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 0, 1]) :]
        quoted = replace_words(
            " ".join(words),
            rng.choices(range(len(words)), k=rng.randrange(len(words) // 3 + 1)),
        )
        rows.append(
            (
                doc_id,
                f"{random_text(rng.randrange(4), -doc_id - 9)} {quoted.upper()}, {'so ' * rng.randrange(3)}",
            )
        )

    expected = brute_force_overlaps(rows, items)
    assert 100 < len(expected) < 250 and {row[-1] for row in expected} == {0, 1, 2}
    assert_same_rows(
        find_overlaps(
            make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
        ),
        expected,
    )


def test_items_of_ten_to_twelve_words_allow_one_mismatch(spark):
    items = [(n_words, random_text(n_words, n_words)) for n_words in range(4, 13)]
    rows = []
    contaminated_ids = set()
    for n_words, item in items:
        for positions in (
            positions
            for n_replaced in range(3)
            for positions in combinations(range(n_words), n_replaced)
        ):
            if n_words >= 5 and len(positions) <= (n_words >= 10):
                contaminated_ids.add(len(rows))
            rows.append(
                (
                    len(rows),
                    f"{'so ' * (len(rows) % 3)}{replace_words(item, positions)}{' on' * (len(rows) % 2)}",
                )
            )

    expected = brute_force_overlaps(rows, items)
    assert {row[0] for row in expected} == contaminated_ids and len(
        contaminated_ids
    ) == 8 + 10 + 11 + 12
    assert_same_rows(
        find_overlaps(
            make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
        ),
        expected,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("#######",))


def test_flags_rows_independently_with_null_or_duplicate_ids(spark):
    item = random_text(20, 7)
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(2, item), (1, item), (1, item), (3, None), (None, "")]
    )
    contaminated_rows = [
        (None, item),
        (-1, item),
        (-1, item),
        (9, f"{random_text(100_000, 8)} {item}"),
    ]
    docs_df = make_documents_df(spark, [*edge_case_rows(), *contaminated_rows])

    expected = [
        *((doc_id, False, None, 0) for doc_id, _ in edge_case_rows()),
        *((doc_id, True, 1, 20) for doc_id, _ in contaminated_rows),
    ]
    assert_same_rows(flag_contaminated(docs_df, items_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, items_df), make_documents_df(spark, edge_case_rows())
    )


def test_empty_tables(spark):
    rows = [(1, random_text(20, 7))]
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, random_text(20, 7))])
    assert flag_contaminated(make_documents_df(spark, []), items_df).collect() == []
    assert flag_contaminated(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [])
    ).collect() == [(1, False, None, 0)]


@pytest.mark.slow
def test_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(reference_tokenize(row.text))
        for row in queries.read(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(reference_tokenize(row.text))
        for row in queries.read(spark, data_dir, "documents").collect()
    }
    flags = dict(
        queries.contaminated_documents(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
