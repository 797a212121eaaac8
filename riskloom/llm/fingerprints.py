"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The threshold is the same for all texts, so a sketch grows with its text, and the sketch of an excerpt is a subset of
the sketch of the full text. This makes sketches mergeable and allows comparing texts of very different lengths, where
fixed-size sketches would barely overlap (FracMinHash; Irber et al., 2022).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    lpad,
    nullif,
    size,
    sort_array,
    transform,
    when,
)

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.batches import to_list_array, map_texts
from riskloom.llm.frames import materialize
from riskloom.llm.words import SHINGLE_WORDS, count_shingles

SCALE = 8


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError(f"scale must be at least 1, not {scale}")
    return (2**63 - 1) // scale


def compute_sketch(
    text: Column | str, scale: int = SCALE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted 63-bit hashes of about one in ``scale`` of the text's distinct ``shingle_size``-word shingles.

    A text with no hash below the threshold keeps its minimum hash as a fallback. Sketches are therefore never empty,
    even for null or empty text, and unrelated short texts don't appear similar. Equal texts have equal sketches.
    """
    max_hash = _max_hash_for_scale(scale)

    def sketch_batch(texts: list[str]) -> pa.Array:
        shingles = count_shingles(texts, shingle_size)
        hashes = (shingles.hashes >> 1).view(np.int64)
        start_offsets = lengths_to_offsets(shingles.per_text)[:-1]
        is_sampled = hashes <= max_hash
        is_sampled[start_offsets] = True
        return to_list_array(
            hashes[is_sampled], np.add.reduceat(is_sampled, start_offsets)
        )

    return map_texts(text, sketch_batch, "array<bigint>")


def merge(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Merge sketches into a sketch of the union of their shingles. A larger ``scale`` than theirs downsamples it."""
    max_hash = _max_hash_for_scale(scale)
    hashes = sort_array(array_distinct(concat(*sketches)))
    return F.filter(hashes, lambda value, index: (value <= max_hash) | (index == 0))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches, from 0 to 1. Equal sketches give 1."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def estimate_containment(
    query: Column | str, reference: Column | str, scale: int = SCALE
) -> Column:
    """Estimate the fraction of the shingles of ``query`` that occur in ``reference``.

    Returns null if ``query`` has only a fallback hash that is missing from ``reference``, which is inconclusive.
    """
    containment = size(array_intersect(query, reference)) / size(query)
    return when(get(query, 0) <= _max_hash_for_scale(scale), containment).otherwise(
        nullif(containment, lit(0.0))
    )


def estimate_corpus_containment(
    documents: DataFrame,
    corpus: DataFrame,
    scale: int = SCALE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Estimate ``containment`` per document id: the fraction of its shingles that occur anywhere in ``corpus``.

    The merged corpus sketch is a table with one row per hash, so it scales to any size. Rows that share an id
    count as one document. Containment is null for a document with no hash below the threshold.
    """
    hashes = explode(compute_sketch(text_column, scale)).alias("hash")
    corpus_hashes = corpus.select(hashes).distinct().withColumn("is_known", lit(1))
    doc_hashes = documents.select(col(id_column).alias("id"), hashes)
    in_corpus = when(
        col("hash") <= _max_hash_for_scale(scale), coalesce("is_known", lit(0))
    )
    return (
        doc_hashes.join(materialize(corpus_hashes), "hash", "left")
        .groupBy("id")
        .agg(avg(in_corpus))
        .toDF(id_column, "containment")
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a hexadecimal string, with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
