"""Tests that each corpus pipeline stage filters out the documents it targets and retains the rest."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.frames import materialize
from tests.llm.texts import make_documents_df, edge_case_rows, reference_tokenize

pytestmark = pytest.mark.slow


def test_drops_low_quality_toxic_duplicate_and_contaminated_docs_and_keeps_clean_docs(
    spark, data_dir
):
    texts = {
        row.doc_id: row.text or ""
        for row in queries.read(spark, data_dir, "documents").collect()
    }
    labels = [
        row
        for row in queries.read(spark, data_dir, "labels").collect()
        if texts[row.doc_id]
    ]
    items = [
        " ".join(reference_tokenize(row.text))
        for row in queries.read(spark, data_dir, "benchmark").collect()
    ]
    output_hashes = {
        row.doc_id: row.decoded_sha256
        for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    }

    def compute_retention_rate(rows) -> float:
        return sum(row.doc_id in output_hashes for row in rows) / len(rows)

    assert output_hashes == {
        doc_id: hashlib.sha256(texts[doc_id].encode()).hexdigest()
        for doc_id in output_hashes
    }
    assert len(set(output_hashes.values())) == len(output_hashes)
    assert not any(
        item in text
        for text in (
            " ".join(reference_tokenize(texts[doc_id])) for doc_id in output_hashes
        )
        for item in items
    )
    assert (
        compute_retention_rate(
            [row for row in labels if row.quality == 0 or row.toxic == 1]
        )
        < 0.08
    )
    assert (
        compute_retention_rate(
            [row for row in labels if row.quality == 1 and row.toxic == 0]
        )
        > 0.8
    )


@pytest.mark.parametrize("n_rows", [0, 12])
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, data_root, n_rows):
    input_df = docs_df = make_documents_df(spark, edge_case_rows()[:n_rows])
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, str(data_root / "sf0.001")))
        assert docs_df.dtypes == input_df.dtypes
    assert (
        tokenize(spark, docs_df, str(data_root / "sf0.001")).count() == docs_df.count()
    )
