"""Shared training utilities for the text classifiers: bounded sampling, single-task fitting and the Adam optimizer."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from riskloom.llm.batches import limit_batch_bytes, null_to_empty, iter_slices

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleConfig:
    """Size limits for the training sample. Each of the two classes gets up to half of each limit.

    Texts are never truncated. They are sampled by a hash of their ids, so the sample is independent of partitioning.
    """

    max_rows: int = 8000
    max_chars: int = 32_000_000
    seed: int = 0


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, sample_config: SampleConfig
) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows with ``text``, ``label`` and a random ``rank``."""
    valid_labels_df = (
        labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where("label = greatest")
        .join(documents.select("id").distinct(), "id")
        .select("id", "label", xxhash64(lit(sample_config.seed), "id").alias("rank"))
    )
    negatives_df, positives_df = (
        valid_labels_df.where(col("label") == label)
        .orderBy("rank", "id")
        .limit(sample_config.max_rows // 2)
        for label in (0, 1)
    )
    texts_df = documents.join(broadcast(negatives_df.union(positives_df)), "id")
    within_limit_df = texts_df.where(length("text") <= sample_config.max_chars // 2)
    return within_limit_df.groupBy("rank", "label").agg(F.min("text").alias("text"))


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    fit_fn: Callable[[list[str], np.ndarray], Weights],
    sample_config: SampleConfig,
    id_column: str,
    text_column: str,
    label_column: str,
) -> Weights:
    """Run ``fit_fn`` on a bounded sample of texts and labels in one task, collecting only the weights to the driver.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Duplicate ids count once, using
    the lexicographically smallest text. ``fit_fn`` must handle an empty sample.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        targets = []
        remaining_chars = [sample_config.max_chars // 2] * 2
        for row in (
            row
            for batch in batches
            for batch_slice in iter_slices(batch["text"])
            for row in batch[batch_slice].to_pylist()
        ):
            if len(row["text"]) <= remaining_chars[row["label"]]:
                remaining_chars[row["label"]] -= len(row["text"])
                texts.append(row["text"])
                targets.append(row["label"])
        buffer = io.BytesIO()
        np.savez(buffer, **fit_fn(texts, np.array(targets, np.int64)))
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    limit_batch_bytes(documents.sparkSession)
    sample_df = _sample_training_rows(
        documents.select(
            col(id_column).alias("id"), null_to_empty(text_column).alias("text")
        ),
        labels.select(
            col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
        ),
        sample_config,
    )
    result_rows = (
        sample_df.repartition(1)
        .sortWithinPartitions("rank")
        .mapInArrow(fit_partition, "weights binary")
        .collect()
    )
    # Spark runs no task for an empty sample.
    return (
        dict(np.load(io.BytesIO(result_rows[0].weights)))
        if result_rows
        else fit_fn([], np.zeros(0, np.int64))
    )


def minimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    rate: float,
) -> Weights:
    """Run ``n_steps`` steps of Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
