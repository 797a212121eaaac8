"""DataFrame helpers for multi-step jobs: materialized intermediate results, row keys and skewed joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, sha2, substring, unhex

from riskloom.llm.batches import null_to_empty
from riskloom.sources.storage import create_scratch_folder

# Sizing for narrow rows (a few numeric columns): rows written per task, and the broadcast limit (about 20 MB).
NARROW_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 250_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _writer_with_shuffle_cleanup(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer whose shuffle files are deleted after the write, since they are never read again."""
    conf = rows.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "false"
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield rows.write.format("parquet").option("compression", "zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch folder as compressed Parquet and read them back, truncating their lineage."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with _writer_with_shuffle_cleanup(rows) as writer:
        writer.save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so the rows can be grouped or joined by ``key`` without a shuffle.

    A task writes one file for each bucket that it has rows for, so each partition should hold few keys.
    """
    spark = rows.sparkSession
    n_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_name = f"riskloom_{uuid.uuid4().hex}"
    with _writer_with_shuffle_cleanup(rows) as writer:
        writer.bucketBy(n_buckets, key).saveAsTable(
            table_name, path=f"{create_scratch_folder(spark)}/rows"
        )
    materialized = spark.table(table_name)
    # The DataFrame retains its bucketing metadata, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return materialized


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame of narrow rows and its row count, passed between the steps of an iterative job."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame, n_expected: int) -> MaterializedFrame:
        """Materialize rows, coalescing by expected row count because shuffle partitions are sized for text data."""
        n_tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            n_expected // NARROW_ROWS_PER_TASK,
        )
        materialized = materialize(rows.coalesce(n_tasks))
        return cls(materialized, materialized.count())

    @property
    def side(self) -> DataFrame:
        """The rows as the right side of a join: broadcast if small enough, and shuffled otherwise."""
        return broadcast(self.rows) if self.n_rows <= MAX_BROADCAST_ROWS else self.rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to rows with skewed keys.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for the join. The key
    is therefore returned as an aggregate, which prevents the join from reusing the aggregation's partitioning.
    """
    return (
        rows.groupBy(col(key).alias("_group"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_group")
    )


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def document_key(id_column: str, text_column: str) -> Column:
    """Return a 16-byte key that distinguishes documents even with null or non-unique ids. Duplicate rows share it."""
    return digest(
        concat_ws(
            ":", sha2(null_to_empty(text_column), 256), col(id_column).cast("string")
        )
    )
