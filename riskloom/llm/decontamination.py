"""Detect benchmark passages in training documents, allowing for word substitutions.

A document overlaps a benchmark item if a window of its words matches a window of the item in all but a few positions.
Both sides are hashed with spaced seeds: fixed masks that ignore some positions, so that a substitution changes only
some of the surrounding hashes (Ma, Tromp and Li, 2002). The masks guarantee that every overlap leaves at least one
hash intact, so there are no false negatives. The sides are joined on the hash, and each hit is verified word by word.

Document texts are never shuffled. A size-bounded Bloom filter of the benchmark's hashes drops non-matching hashes
before the join. A more saturated filter lets more false positives through, but does not change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from riskloom.llm.batches import (
    limit_batch_bytes,
    null_to_empty,
    matrix_to_list_array,
    iter_slices,
)
from riskloom.llm.frames import document_key, materialize
from riskloom.llm.words import split_words

MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SEED = 256
_N_PROBES = 3

# Pads a hit's context at positions before the start or past the end of its text.
_PADDING_WORD_HASH = 0


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as a match of ``window`` words with at most ``max_substitutions`` substitutions.

    An item shorter than the window must match in full: with at most one substitution if it has at least
    ``min_edited_words`` words, and exactly otherwise. Items with fewer than ``min_item_words`` words are
    indistinguishable from ordinary prose and never match. In ``masks``, ``#`` is hashed and ``-`` is ignored.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("###-####", "####-#--##", "##-#--##-##")
    min_item_words: int = 5
    min_edited_words: int = 10

    def __post_init__(self) -> None:
        if not self.gapless_mask:
            raise ValueError("an item must keep at least one word unchanged")
        for size in self.sizes:
            if (substitutions := self._missed(size, self.masks_for(size))) is not None:
                raise ValueError(
                    f"the masks would miss a window of {size} whose words {substitutions} are replaced"
                )

    @property
    def sizes(self) -> list[int]:
        """The comparison lengths in words: every short item length, plus the full window."""
        return [*range(self.min_item_words, self.window), self.window]

    @property
    def gapless_mask(self) -> str:
        """A contiguous mask that fits every item, and fits twice without overlap when a substitution is allowed."""
        return "#" * min(self.min_item_words, self.min_edited_words // 2)

    @property
    def margin(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return max(self.window - min(map(len, self.masks)), len(self.gapless_mask))

    def allowed(self, size: int) -> int:
        """Return the number of substitutions allowed when comparing ``size`` words."""
        if size == self.window:
            return self.max_substitutions
        return min(self.max_substitutions, 1) if size >= self.min_edited_words else 0

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return the masks that fit ``size`` words, plus the gapless mask if they could miss a short item."""
        applicable_masks = tuple(mask for mask in self.masks if len(mask) <= size)
        if size == self.window or self._missed(size, applicable_masks) is None:
            return applicable_masks
        return (*applicable_masks, self.gapless_mask)

    def _missed(self, size: int, masks: tuple[str, ...]) -> tuple[int, ...] | None:
        """Return allowed substitution positions in ``size`` words that invalidate every seed, or None if none exist."""
        seed_positions = [
            {start + offset for offset, symbol in enumerate(mask) if symbol == "#"}
            for mask in masks
            for start in range(min(size - len(mask), self.margin) + 1)
        ]
        for substitutions in combinations(range(size), self.allowed(size)):
            if not any(
                positions.isdisjoint(substitutions) for positions in seed_positions
            ):
                return substitutions
        return None


def _all_masks(config: OverlapConfig) -> list[str]:
    return [*config.masks, config.gapless_mask]


def _compute_seed_hashes(
    word_hashes: np.ndarray, mask: str, mask_idx: int
) -> np.ndarray:
    """Hash the words selected by the mask at every position where it fits."""
    n_seeds = max(len(word_hashes) - len(mask) + 1, 0)
    seeds = np.full(n_seeds, mask_idx, np.uint64)
    for offset, symbol in enumerate(mask):
        if symbol == "#":
            seeds *= GOLDEN_GAMMA
            seeds += word_hashes[offset : offset + n_seeds]
    return seeds


def _extract_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract seeds from ``texts`` (``owner``, ``text``) at the indices ``select_seeds`` returns for their hashes.

    Each seed has its ``position`` among the ``n_words`` of its text, and a ``context`` with the word hashes of all
    surrounding windows. ``mask_no`` is an index into :func:`_all_masks`.
    """
    masks = _all_masks(config)

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        context_offsets = np.arange(-config.margin, config.window)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = split_words(chunk["text"].to_pylist())
            offsets = lengths_to_offsets(words.per_text)
            for mask_idx, mask in enumerate(masks):
                seeds = _compute_seed_hashes(words.hashes, mask, mask_idx)
                seed_idx = select_seeds(seeds)
                text_idx = np.searchsorted(offsets, seed_idx, side="right") - 1
                fits_in_text = seed_idx + len(mask) <= offsets[text_idx + 1]
                if not fits_in_text.any():
                    continue
                seed_idx = seed_idx[fits_in_text]
                text_idx = text_idx[fits_in_text]
                context_idx = seed_idx[:, None] + context_offsets
                in_bounds = (context_idx >= offsets[text_idx, None]) & (
                    context_idx < offsets[text_idx + 1, None]
                )
                context = np.where(
                    in_bounds,
                    words.hashes.take(context_idx, mode="clip").astype(np.int32) | 1,
                    _PADDING_WORD_HASH,
                )
                yield pa.record_batch(
                    {
                        "owner": chunk["owner"].take(text_idx),
                        "seed": seeds[seed_idx].view(np.int64),
                        "mask_no": np.full(len(seed_idx), mask_idx, np.int32),
                        "position": seed_idx - offsets[text_idx],
                        "n_words": words.per_text[text_idx],
                        "context": matrix_to_list_array(context),
                    }
                )

    limit_batch_bytes(texts.sparkSession)
    seed_schema = (
        "seed bigint, mask_no int, position bigint, n_words bigint, context array<int>"
    )
    return texts.mapInArrow(
        generate_seed_batches,
        f"owner {texts.schema['owner'].dataType.simpleString()}, {seed_schema}",
    )


def _extract_benchmark_seeds(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the deduplicated benchmark seeds, each with its window size and number of allowed substitutions."""
    texts = items.select(
        col("item_id").alias("owner"), null_to_empty("text").alias("text")
    )
    window_size = least("n_words", lit(config.window)).cast("int")
    mask = get(lit(_all_masks(config)), col("mask_no"))
    substitution_limits = [
        when(
            (window_size == size) & mask.isin(*config.masks_for(size)),
            config.allowed(size),
        )
        for size in config.sizes
    ]
    return materialize(
        _extract_seeds(texts, config, lambda seeds: np.arange(len(seeds)))
        .withColumns({"window": window_size, "allowed": coalesce(*substitution_limits)})
        .where(isnotnull("allowed"))
        .groupBy("seed", col("context").alias("item_context"), "window", "allowed")
        .agg(F.min(struct(col("owner").alias("id"), "position")).alias("item"))
    )


def _build_bloom_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``seeds`` and return a function giving the indices of hashes that may be in it."""
    n_bits = min(
        2 ** (_FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    probes = [
        f"(shiftrightunsigned(seed, 32) + {n} * (seed & {2**32 - 1})) % {n_bits}"
        for n in range(_N_PROBES)
    ]
    nonzero_blocks = (
        seeds.selectExpr(f"explode(array({', '.join(probes)})) AS bit")
        .groupBy(expr("int(bit DIV 64) AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def select_candidates(hashes: np.ndarray) -> np.ndarray:
        candidate_idx = np.arange(len(hashes))
        for n in range(_N_PROBES):
            bit_idx = (
                ((hashes >> 32) + n * (hashes & (2**32 - 1))) & (n_bits - 1)
            ).view(np.int64)
            hit_idx = np.flatnonzero(
                broadcast_bitset.value[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8)
                & 1
            )
            candidate_idx = candidate_idx[hit_idx]
            hashes = hashes[hit_idx]
        return candidate_idx

    return select_candidates


def _verify_candidate_windows(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per matching window around each hit, with its ``first_word`` and ``n_replaced``."""

    def compute_mismatch_cost(word: Column, item_word: Column) -> Column:
        is_padding = (word == _PADDING_WORD_HASH) | (item_word == _PADDING_WORD_HASH)
        return when(is_padding, config.max_substitutions + 1).otherwise(
            (word != item_word).cast("int")
        )

    def score_window(start: Column) -> Column:
        n_replaced = aggregate(
            F.slice("costs", start + 1, col("window")), lit(0), lambda acc, x: acc + x
        )
        first_word = col("position") - config.margin + start
        return struct(first_word.alias("first_word"), n_replaced.alias("n_replaced"))

    windows = inline(transform(sequence(lit(0), lit(config.margin)), score_window))
    hits_with_costs = hits.withColumn(
        "costs", zip_with("context", "item_context", compute_mismatch_cost)
    )
    return hits_with_costs.select("*", windows).where("n_replaced <= allowed")


def _compute_overlaps(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    item_seeds = _extract_benchmark_seeds(items, config)
    owner = struct(
        col(id_column).alias("id"), document_key(id_column, text_column).alias("key")
    )
    texts = documents.select(
        owner.alias("owner"), null_to_empty(text_column).alias("text")
    )
    hits = _extract_seeds(texts, config, _build_bloom_filter(item_seeds)).join(
        item_seeds, "seed"
    )
    alignments = _verify_candidate_windows(hits, config).groupBy(
        "owner.id",
        "owner.key",
        col("item.id").alias("item_id"),
        expr("position - item.position AS item_start"),
    )
    return alignments.agg(
        F.min("first_word").alias("first_word"),
        F.max(col("first_word") + col("window")).alias("end_word"),
        F.min("n_replaced").alias("least_substitutions"),
    )


def find_overlaps(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per alignment between a document and one of the benchmark ``items`` (``item_id``, ``text``).

    Each row has the document id, ``item_id`` and zero-based word offsets into the document: ``item_start``, where the
    item would start, and ``first_word`` and ``end_word``, which bound the matching windows. ``least_substitutions`` is
    the minimum across those windows. A passage shared by several items is reported for the smallest ``item_id``.

    Null and empty texts never match. Duplicate rows count once on either side; ids may be null or non-unique.
    """
    return (
        _compute_overlaps(documents, items, config, id_column, text_column)
        .drop("key")
        .withColumnRenamed("id", id_column)
    )


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and a ``contaminated`` flag for each input row, based on that row's own text.

    ``item_id`` and ``overlap_words`` describe the longest match from :func:`find_overlaps`, or are null and 0 if none.
    """
    length = col("end_word") - col("first_word")
    longest_overlaps = (
        _compute_overlaps(documents, items, config, id_column, text_column)
        .groupBy("key")
        .agg(
            min_by("item_id", struct(-length, "item_id")).alias("item_id"),
            F.max(length).alias("length"),
        )
    )
    keys = documents.select(
        col(id_column).alias("id"), document_key(id_column, text_column).alias("key")
    )
    return keys.join(materialize(longest_overlaps), "key", "left").select(
        col("id").alias(id_column),
        isnotnull("length").alias("contaminated"),
        "item_id",
        coalesce("length", lit(0)).alias("overlap_words"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_keys = materialize(
        _compute_overlaps(documents, items, config, id_column, text_column)
        .select("key")
        .distinct()
    )
    keyed_documents = documents.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("document")
    )
    return keyed_documents.join(contaminated_keys, "key", "left_anti").select(
        "document.*"
    )
