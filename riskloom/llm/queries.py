"""Queries that run the text operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` for a subset of them (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and web ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os
from dataclasses import astuple
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2

from riskloom.llm import (
    bpe,
    decontamination,
    near_duplicates,
    sharding,
    url_filter,
    warc,
)
from riskloom.llm.batches import null_to_empty
from riskloom.llm.quality import QualityModel
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.url_filter import ALLOW, BLOCK, ListedRule
from riskloom.sources.storage import create_scratch_folder
from riskloom.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
N_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

# DuckDB reference query for cross-checking each page's verdict under the listed rules.
LISTED_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)
),
rules (rule_verdict, rule_host, rule_path) AS (VALUES {", ".join(str(astuple(rule)) for rule in LISTED_RULES)})
SELECT page_id, host, path,
    arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    arg_max(rule_verdict, length(rule_host || rule_path)) AS verdict
FROM parts
LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

# Predicates for each classifier's holdout set, which is excluded from training and used to measure accuracy.
QUALITY_HOLDOUT = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    train_labels_df = read(spark, data_dir, "labels").where(~expr(QUALITY_HOLDOUT))
    return QualityModel.fit(read(spark, data_dir, "documents"), train_labels_df)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels_df = read(spark, data_dir, "labels").where(~expr(TOXICITY_HOLDOUT))
    return ToxicityModel.fit(read(spark, data_dir, "documents"), train_labels_df)


def _predict_holdout(
    documents: DataFrame, score: Column, holdout_predicate: str, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", expr(holdout_predicate).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    score = fit_quality_model(spark, data_dir).score("text")
    return _predict_holdout(
        read(spark, data_dir, "documents"), score, QUALITY_HOLDOUT, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and holdout flag."""
    score = fit_toxicity_model(spark, data_dir).score("text")
    return _predict_holdout(
        read(spark, data_dir, "documents"), score, TOXICITY_HOLDOUT, TOXICITY_THRESHOLD
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its packed token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    return bpe.encode(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(spark, "token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is the canonical record."""
    return near_duplicates.find_near_duplicate_classes(
        read(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return the page index."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, text size and checksum after a uniform shuffle.

    ``law`` names the balancing strategy, which is by row count. Changing the shard count reshuffles all rows, so
    ``grown_shard`` is always null. ``size`` includes one byte for the trailing separator.
    """
    text_bytes = null_to_empty("text").cast("binary")
    return sharding.shuffle_into_shards(
        read(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the URLs they block.

    Each URL is labelled by whether the listed rules block it. Unlisted URLs therefore act as negative examples for a
    token combination, and are blocked only if most similar URLs are.
    """
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    matched_rule = url_filter.match_listed_rule(
        url_filter.extract_host("url"), url_filter.extract_path("url"), LISTED_RULES
    )
    mined_rules = url_filter.mine_rules(
        pages_df.withColumn("blocked", matched_rule["verdict"].eqNullSafe(BLOCK))
    )
    return url_filter.classify_urls(pages_df, mined_rules, LISTED_RULES).drop("url")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the item and length of each document's longest overlap."""
    return decontamination.flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
