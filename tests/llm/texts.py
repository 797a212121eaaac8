"""Synthetic test texts and reference implementations of tokenization and shingling."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = [
    "id",
    "key",
    "label",
    "rank",
    "node",
    "bucket",
    "block",
    "seed",
    "row_id",
    "document",
    "page",
    "a.b",
]


def random_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate IDs, a duplicate row, and null, empty, token-free and very long texts."""
    texts = [
        None,
        "",
        " \n",
        "?!",
        "one",
        "😀 naïve İstanbul 東京",
        random_text(120_000, -1),
    ]
    return [
        *enumerate(texts, start=-20),
        (None, "no id"),
        (None, None),
        (-1, "twice"),
        (-1, "twice"),
        (-1, "other"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_NAMES])


def reference_tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles_of(text: str | None) -> Counter:
    words = reference_tokenize(text)
    return Counter(
        [tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))]
        if words
        else [text or ""]
    )


def auc(scores: list[float], labels: list[int]) -> float:
    positives, negatives = (
        [s for s, label in zip(scores, labels) if label == target] for target in (1, 0)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
