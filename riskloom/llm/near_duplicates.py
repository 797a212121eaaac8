"""Near-duplicate detection using DartMinHash LSH banding followed by exact verification.

Each text is represented by its word shingles with log-scaled counts, so repetition matters but a single repeated
line cannot dominate. Two texts match if their weighted Jaccard similarity meets the threshold, and a duplicate class
is a connected component of the match graph. Exact duplicates are collapsed into one node up front. Nodes whose
signatures agree on a full band share a bucket, and every matching pair within a bucket ends up in the same class.

Buckets are neither expanded into all pairs nor capped in size. Instead, they are processed iteratively:

1. Compare each bucket's leaders with its members from other classes, then remove the leaders from the bucket.
2. Merge the classes of matching pairs. Drop single-class buckets, which resolves large groups of duplicates.
3. Prune members that share too few shingles with other classes to match again, which resolves buckets whose members
   only share boilerplate.

Each bucket starts with one leader and gets more every iteration, so it finishes quickly even if neither pruning rule
applies. Candidate pairs are prefiltered by a similarity upper bound from sizes and parity bitmaps (Sandes, Teodoro
and Melo, 2020). This avoids exact verification of the many variants of a text that fall just below the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from riskloom.llm import darts
from riskloom.llm.arrays import nth_hash, lengths_to_offsets, segment_positions
from riskloom.llm.batches import to_list_array, map_texts, matrix_to_list_array
from riskloom.llm.components import connected_components
from riskloom.llm.frames import (
    MaterializedFrame,
    digest,
    document_key,
    aggregate_by_key,
    materialize,
)
from riskloom.llm.words import SHINGLE_WORDS, Shingles, count_shingles

# Columns of a member's 256-bit parity bitmap. Each potentially shared shingle toggles one bit.
_BITMAP_COLUMNS = [f"bits_{word_idx}" for word_idx in range(4)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and LSH settings. ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    band_size: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"the threshold must lie between 0 and 1, not at {self.threshold}"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.threshold**self.band_size)
        )

    def is_reached(self, intersection_size: Column, total_size: Column) -> Column:
        """Check whether Jaccard similarity meets the threshold. ``total_size`` is the sum of both set sizes."""
        return intersection_size / (total_size - intersection_size) >= self.threshold


def _compute_weighted_shingles(
    texts: list[str], similarity: SimilarityConfig
) -> tuple[Shingles, np.ndarray]:
    """Return the shingles weighted by 1 + floor(log2(count)), and the total weight of each text."""
    shingles = count_shingles(texts, similarity.shingle_words)
    weights = np.log2(shingles.counts).astype(np.int64) + 1
    return shingles._replace(counts=weights), np.add.reduceat(
        weights, lengths_to_offsets(shingles.per_text)[:-1]
    )


def _compute_lsh_buckets(text_column: str, similarity: SimilarityConfig) -> Column:
    """Return a struct of ``size`` (total shingle weight) and ``buckets`` (one hash per signature band)."""
    n_bands = similarity.n_bands
    signature_length = similarity.n_bands * similarity.band_size

    def hash_bands(texts: list[str]) -> pa.Array:
        shingles, sizes = _compute_weighted_shingles(texts, similarity)
        signatures = darts.compute_signatures(
            shingles.hashes, shingles.counts, shingles.per_text, signature_length
        )
        buckets = signatures.reshape(len(texts), n_bands, -1).sum(axis=2).view(np.int64)
        return pa.StructArray.from_arrays(
            [sizes, matrix_to_list_array(buckets)], ["size", "buckets"]
        )

    return map_texts(text_column, hash_bands, "size bigint, buckets array<bigint>")


def _expand_weighted_shingles(text_column: str, similarity: SimilarityConfig) -> Column:
    """Expand each shingle into one hash per unit of weight, so that set Jaccard equals weighted Jaccard."""

    def expand_shingles(texts: list[str]) -> pa.Array:
        shingles, sizes = _compute_weighted_shingles(texts, similarity)
        expanded_hashes = nth_hash(
            np.repeat(shingles.hashes, shingles.counts),
            segment_positions(shingles.counts),
        )
        return to_list_array(expanded_hashes.view(np.int64), sizes)

    return map_texts(text_column, expand_shingles, "array<bigint>")


def _filter_active_members(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match another class in their bucket.

    ``shareable`` is an upper bound on the shingles a member shares with any other class. The best-case match
    contains all of them, plus the smallest number of unshared shingles of any member of the bucket.
    """
    mixed_buckets_df = aggregate_by_key(
        members_df,
        "bucket",
        (F.min("root") != F.max("root")).alias("is_mixed"),
        F.min(col("size") - col("shareable")).alias("least_own"),
    ).where("is_mixed")
    can_match = similarity.is_reached(
        col("shareable"), expr("size + shareable + least_own")
    )
    return (
        members_df.join(mixed_buckets_df, "bucket")
        .where(can_match)
        .select(*members_df.columns)
    )


def _select_bucket_leaders(members_df: DataFrame, n_leaders: int) -> DataFrame:
    """Select the members of each bucket with the fewest unshared shingles, as they are the most likely to match."""
    window = Window.partitionBy("bucket").orderBy(
        col("size") - col("shareable"), "size", "node"
    )
    return members_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= n_leaders
    )


def _generate_candidate_pairs(
    members_df: DataFrame, leaders_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``node``, ``leader``) pairs from different classes that share a bucket and pass the similarity bound."""
    hamming_distance = " + ".join(
        f"bit_count(member.{column} ^ leader.{column})" for column in _BITMAP_COLUMNS
    )
    min_symmetric_diff = (
        f"greatest({hamming_distance}, abs(member.shareable - leader.shareable))"
    )
    max_intersection = expr(
        f"(member.shareable + leader.shareable - {min_symmetric_diff}) DIV 2"
    )
    can_match = similarity.is_reached(
        max_intersection, expr("member.size + leader.size")
    )
    return (
        members_df.alias("member")
        .join(leaders_df.alias("leader"), "bucket")
        .where((col("member.root") != col("leader.root")) & can_match)
        .select("member.node", col("leader.node").alias("leader"))
        .distinct()
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidate pairs whose exact similarity meets the threshold."""
    joined_df = shingles_df.join(pairs_df, "node").join(
        shingles_df.toDF("leader", "leader_shingles"), "leader"
    )
    overlap_df = joined_df.select(
        "node",
        "leader",
        (size("shingles") + size("leader_shingles")).alias("n_in_both"),
        # Wrap the count in explode() so the optimizer does not inline and recompute it at every reference.
        explode(array(size(array_intersect("shingles", "leader_shingles")))).alias(
            "n_common"
        ),
    )
    return overlap_df.where(
        similarity.is_reached(col("n_common"), col("n_in_both"))
    ).select("node", "leader")


def _recount_shared_shingles(
    members: MaterializedFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each member's count and bitmap of shingles shared with other classes, dropping members with too few."""
    nodes = MaterializedFrame.of(
        members.rows.select("node", "root", "size").distinct(), members.n_rows
    )
    exploded_df = shingles_df.join(nodes.side, "node").select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    shared_df = aggregate_by_key(
        exploded_df, "shingle", (F.min("root") != F.max("root")).alias("is_mixed")
    ).where("is_mixed")
    word_idx = f"pmod(shiftright(shingle, 6), {len(_BITMAP_COLUMNS)})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    bitmap_aggs = [
        expr(f"bit_xor(if({word_idx} = {i}, {bit_mask}, 0)) AS {column}")
        for i, column in enumerate(_BITMAP_COLUMNS)
    ]
    counts_df = (
        exploded_df.join(shared_df, "shingle")
        .groupBy("node", "size")
        .agg(count("*").alias("shareable"), *bitmap_aggs)
    )
    eligible_df = counts_df.where(
        col("shareable") / col("size") >= similarity.threshold
    ).drop("size")
    return members.rows.drop("shareable", *_BITMAP_COLUMNS).join(
        MaterializedFrame.of(eligible_df, nodes.n_rows).side, "node"
    )


def _with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return (
        nodes_df.drop("root")
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )


def _cluster_nodes(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> MaterializedFrame:
    """Cluster nodes into duplicate classes and return the ``root`` of every non-root ``node``."""
    exploded_df = nodes_df.selectExpr(
        "explode(buckets) AS bucket",
        "node",
        "node AS root",
        "size",
        "size AS shareable",
    )
    active_df = _filter_active_members(exploded_df, similarity).withColumns(
        dict.fromkeys(_BITMAP_COLUMNS, lit(0).cast("bigint"))
    )
    members = MaterializedFrame.of(active_df, nodes_df.count() * similarity.n_bands)
    keys_df = nodes_df.join(members.rows.select("node").distinct(), "node").select(
        "key", "node"
    )
    candidates_df = texts_df.join(
        MaterializedFrame.of(keys_df, members.n_rows).side, "key"
    ).dropDuplicates(["key"])
    shingles_df = materialize(
        candidates_df.select(
            "node", _expand_weighted_shingles("text", similarity).alias("shingles")
        )
    )

    roots = MaterializedFrame(members.rows.select("node", "root").limit(0), 0)
    n_leaders = 1
    while members.n_rows:
        materialize_frame = partial(MaterializedFrame.of, n_expected=members.n_rows)
        leaders = materialize_frame(_select_bucket_leaders(members.rows, n_leaders))
        edges = materialize_frame(
            _verify_candidate_pairs(
                materialize_frame(
                    _generate_candidate_pairs(members.rows, leaders.side, similarity)
                ).side,
                shingles_df,
                similarity,
            )
        )
        if edges.n_rows:
            roots = connected_components(
                MaterializedFrame(
                    edges.rows.union(roots.rows), edges.n_rows + roots.n_rows
                )
            )
        non_leaders_df = members.rows.join(
            leaders.side, ["bucket", "node"], "left_anti"
        )
        members = materialize_frame(
            _filter_active_members(_with_roots(non_leaders_df, roots.side), similarity)
        )
        if members.n_rows:
            recounted = materialize_frame(
                _recount_shared_shingles(members, shingles_df, similarity)
            )
            members = materialize_frame(
                _filter_active_members(recounted.rows, similarity)
            )
        n_leaders *= 8 if n_leaders == 1 else 64
    return roots


def _assign_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``id``, ``key``, ``class_id``, ``class_size`` and ``is_kept`` for each input row."""
    key = document_key(id_column, text_column).alias("key")
    banded_df = documents.select(
        col(id_column).alias("id"),
        key,
        digest(text_column).alias("digest"),
        _compute_lsh_buckets(text_column, similarity).alias("banded"),
    )
    indexed_df = materialize(
        banded_df.select(
            "id",
            "key",
            "digest",
            "banded.*",
            monotonically_increasing_id().alias("row"),
        )
    )
    first_row_aggs = [
        min_by(name, "row").alias(name) for name in ("key", "size", "buckets")
    ]
    nodes_df = materialize(
        indexed_df.groupBy("digest").agg(F.min("row").alias("node"), *first_row_aggs)
    )
    roots = _cluster_nodes(
        nodes_df, documents.select(key, col(text_column).alias("text")), similarity
    )

    clustered_df = indexed_df.join(
        _with_roots(nodes_df.select("digest", "node"), roots.side), "digest"
    )
    canonical_row = F.min(struct(isnull("id"), "id", "key", "row")).alias("first")
    classes_df = aggregate_by_key(
        clustered_df, "root", canonical_row, count("*").alias("class_size")
    )
    return clustered_df.join(classes_df, "root").selectExpr(
        "id", "key", "first.id AS class_id", "class_size", "row = first.row AS is_kept"
    )


def find_near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` (row count) and ``is_kept`` for each input row.

    ``class_id`` is the smallest id in the class, and is null only if all its ids are null. ``is_kept`` flags exactly
    one row with that id per class, even with duplicate rows or ids. Null and empty texts form one class. Texts shorter
    than a shingle only match texts with the same words, and texts without words only match exact duplicates.
    """
    return (
        _assign_duplicate_classes(documents, similarity, id_column, text_column)
        .drop("key")
        .withColumnRenamed("id", id_column)
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows flagged ``is_kept`` by :func:`find_near_duplicate_classes`, with all their input columns."""
    canonical_keys_df = materialize(
        _assign_duplicate_classes(documents, similarity, id_column, text_column)
        .where("is_kept")
        .select("key")
    )
    keyed_df = documents.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("document")
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(canonical_keys_df, "key")
        .select("document.*")
    )
