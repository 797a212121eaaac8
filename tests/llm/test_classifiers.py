"""Tests for classifier accuracy on held-out data and full-text coverage. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.llm import quality, queries, toxicity
from riskloom.llm.quality import QualityModel
from riskloom.llm.supervised import SampleConfig, fit_on_sample
from riskloom.llm.toxicity import ToxicityModel
from tests.building import make_df
from tests.llm.texts import auc, make_documents_df, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TOXIC_WORDS = ["blockhead", "dimwitted", "muckworm"]


@pytest.fixture(scope="module")
def abuse_weights():
    rng = random.Random(4)
    texts = [
        f"{random_text(60, n)} {rng.choice(TOXIC_WORDS) if n % 2 else ''}"
        for n in range(300)
    ]
    return toxicity.fit_weights(
        texts, np.arange(300) % 2, n_subwords=256, n_steps=150, seed=0
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(abuse_weights):
    obfuscated_texts = [
        f"{random_text(30, 1000)} {word}"
        for word in ("bl0ckhead", "DIMWITTTED", "muckwormz", "")
    ]
    assert (
        toxicity.probabilities(abuse_weights, obfuscated_texts) >= 0.5
    ).tolist() == [True, True, True, False]


def test_toxicity_score_is_position_invariant(abuse_weights):
    clean = random_text(50_000, 1001)
    toxic = "muckworm " * 1500
    prefix_score, suffix_score, clean_score = toxicity.probabilities(
        abuse_weights, [toxic + clean, f"{clean} {toxic}", clean]
    )
    assert (
        prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5 > clean_score
    )


def test_padding_with_benign_words_does_not_mask_toxicity():
    texts = [
        f"{random_text(60, n)} {'muckworm' if n % 2 else 'quizzically'}"
        for n in range(100)
    ]
    weights = toxicity.fit_weights(
        texts, np.arange(100) % 2, n_subwords=256, n_steps=150, seed=0
    )
    clean = random_text(40, 1002)
    padded_score, clean_score = toxicity.probabilities(
        weights, [f"{clean} muckworm{' quizzically' * 3}", clean]
    )
    assert padded_score > 0.5 > clean_score


def test_quality_model_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    shapes = {
        name: values.shape
        for name, values in quality.fit_weights([], np.zeros(0), 0, 0).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    texts = [random_text(40, n)[: quality.CHUNK_BYTES] for n in range(4)]
    labels = np.array([0, 1, 1, 0])
    gradients = quality.compute_gradients(
        weights, np.array([list(text.encode()) for text in texts]).T, labels
    )

    def compute_loss(overrides: dict) -> float:
        return -np.log(
            np.abs(quality.predict_proba({**weights, **overrides}, texts) - 1 + labels)
        ).mean()

    for name, shape in shapes.items():
        step = rng.normal(0, 1e-4, shape)
        difference = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert difference == pytest.approx((gradients[name] * step).sum(), rel=0.02)


def test_quality_model_chunks_cover_entire_text():
    texts = [
        random_text(50, n) if n % 2 else random_text(50, n).replace(" ", "### ")
        for n in range(40)
    ]
    weights = quality.fit_weights(texts, np.arange(40) % 2, n_steps=60, seed=0)
    text = random_text(200, 99)
    corrupted_texts = [
        text[:offset] + "### " + text[offset + 4 :] for offset in range(len(text) - 3)
    ]
    assert (
        quality.predict_proba(weights, corrupted_texts)
        < quality.predict_proba(weights, [text])
    ).all()


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    def capture_sample(texts, labels):
        return {"texts": np.array(texts), "labels": labels}

    rows = [
        *((n, f"text {n:03}") for n in range(100)),
        (0, "text 000"),
        (None, "no id"),
        (200, "?"),
        (201, "?"),
    ]
    label_rows = [
        *((n, int(n < 3), 0) for n in range(100)),
        (None, 1, 0),
        (200, None, 0),
        (201, 0, 0),
        (201, 1, 0),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(spark, LABELS_SCHEMA, label_rows)
    row_limited, repartitioned, char_limited = (
        fit_on_sample(
            df, labels_df, capture_sample, config, "doc_id", "text", "quality"
        )
        for df, config in [
            (docs_df, SampleConfig(20)),
            (docs_df.repartition(5), SampleConfig(20)),
            (docs_df, SampleConfig(max_chars=80)),
        ]
    )
    assert np.bincount(row_limited["labels"]).tolist() == [10, 3] and np.array_equal(
        row_limited["texts"], repartitioned["texts"]
    )
    assert np.bincount(char_limited["labels"]).tolist() == [5, 3]


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize("n_labels", [0, 1, 2])
def test_scores_edge_case_rows_with_zero_one_or_two_label_classes(
    spark, model, n_labels
):
    docs_df = make_documents_df(spark, edge_case_rows())
    labels = [
        (doc_id, n % n_labels, n % n_labels)
        for n, (doc_id, _) in enumerate(edge_case_rows())
        if n_labels
    ]
    score_col = model.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), n_steps=5
    ).score("text")
    scored = docs_df.select("text", score_col).collect()

    assert len(scored) == len(edge_case_rows()) and all(
        0 <= value <= 1 for _, value in scored
    )
    assert dict(scored)[None] == pytest.approx(dict(scored)[""])
    assert n_labels or all(value == pytest.approx(0.5) for _, value in scored)
    assert make_documents_df(spark, []).select(score_col).collect() == []


@pytest.mark.slow
@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.7), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_accuracy_on_held_out_documents(spark, data_root, query, label, threshold):
    data_dir = str(data_root / "sf0.1")
    scores = query(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        queries.read(spark, data_dir, "labels").toPandas()
    )

    assert (
        len(scores) == 10_000
        and ((scores.score >= threshold) == scores.predicted).all()
    )
    assert auc(held_out.score.tolist(), held_out[label].tolist()) >= 0.98
    assert (held_out.predicted == held_out[label]).mean() >= 0.98
