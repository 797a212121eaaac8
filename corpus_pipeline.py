"""Turn raw documents into token IDs: quality and toxicity filtering, deduplication, decontamination, tokenization.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. ``sf_dir`` is the directory
of Parquet tables described in :mod:`riskloom.llm.queries`; the classifiers are trained on its labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from riskloom.llm import bpe, decontamination, near_duplicates, queries
from riskloom.llm.frames import materialize
from riskloom.sources.storage import create_scratch_folder, short_lived_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold. Null text is scored as an empty string."""
    return docs.where(
        queries.fit_quality_model(spark, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold. Null text is scored as an empty string."""
    return docs.where(
        queries.fit_toxicity_model(spark, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest ``doc_id`` per group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and the SHA-256 of the decoded bytes for each row."""
    vocabulary = queries.load_vocabulary()
    # Materialize first so each task needs one Python worker; chaining encode and decode would keep two alive.
    encoded = materialize(bpe.encode(docs, vocabulary))
    return encoded.withColumn(
        "decoded_sha256", sha2(bpe.decode(spark, "token_ids", vocabulary), 256)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet and read back, so its scratch space can be freed.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{create_scratch_folder(spark)}/{name}"
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
