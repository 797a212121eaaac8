"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Texts are split into pre-tokens, called words here. The words are deduplicated across the corpus with a shuffle and
encoded. Their token IDs are then joined back and reassembled in the original word order.

Shuffling one row per occurrence would take several times the size of the corpus and make every common word a hot
key, so occurrences are first aggregated within blocks of adjacent documents. Each block is dictionary-encoded: every
distinct word gets a slot (its dictionary index), which is recorded at each position. Only one row per block and word
is shuffled, while the positions are stored in a bucketed table.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, posexplode

from riskloom.llm.batches import (
    limit_batch_bytes,
    to_list_array,
    null_to_empty,
    iter_slices,
)
from riskloom.llm.frames import materialize, materialize_bucketed

# Matches contractions; words, numbers and symbol sequences with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token IDs are packed contiguously with this dtype, so training data loaders can memory-map them directly.
ID_TYPE = np.dtype("<u4")

# Limits the size of the vocabulary, which is broadcast.
MAX_TOKEN_ID = 2**21

# A block ends when it reaches either limit. A task holds one block's distinct words or token IDs in memory.
BLOCK_BYTES = 48 * 1024**2
BLOCK_WORDS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) > MAX_TOKEN_ID:
            raise ValueError(
                f"token ids must be distinct and lie from 0 to {MAX_TOKEN_ID}"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-rank adjacent pair (leftmost on ties) until no merges remain."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Symbols are indexed by start offset. A symbol's end becomes None once it is merged into its predecessor.
    ends = [*range(1, size + 1), None]
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, None, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pack_slots(slots: np.ndarray) -> list[bytes]:
    """Compress the four byte planes of the slots separately, since the high bytes are mostly zero."""
    planes = slots.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]


def _unpack_slots(packed: list[bytes], n_slots: int) -> np.ndarray:
    planes = [
        np.frombuffer(pa.decompress(plane, n_slots, "zstd"), np.uint8)
        for plane in packed
    ]
    return np.stack(planes, axis=1).view("<u4").ravel()


def _concat_binary_segments(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each segment."""
    return pc.binary_join(to_list_array(values.cast(pa.binary()), lengths), b"")


def _split_into_blocks(texts: DataFrame, pattern: str, block_bytes: int) -> DataFrame:
    """Pre-tokenize into one row per slice of documents, with the slot at each position and the words new to the block."""

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words = regex.compile(pattern).findall
        block_id = TaskContext.get().partitionId() << 32
        n_bytes = 0
        word_to_slot = defaultdict(count().__next__)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            if n_bytes >= block_bytes or len(word_to_slot) >= BLOCK_WORDS:
                block_id = block_id + 1
                n_bytes = 0
                word_to_slot = defaultdict(count().__next__)
            n_bytes = n_bytes + chunk.nbytes
            first_new_slot = len(word_to_slot)
            words = [find_words(text) for text in chunk["text"].to_pylist()]
            slots = np.fromiter(
                map(word_to_slot.__getitem__, chain.from_iterable(words)), np.uint32
            )
            new_words = list(
                islice(reversed(word_to_slot), len(word_to_slot) - first_new_slot)
            )[::-1]
            yield pa.record_batch(
                {
                    "block": pa.array([block_id], pa.int64()),
                    "ids": to_list_array(chunk["id"], [len(chunk)]),
                    "n_words": pa.array([list(map(len, words))], pa.list_(pa.int32())),
                    "slots": pa.array([_pack_slots(slots)], pa.list_(pa.binary())),
                    "first_new_slot": pa.array([first_new_slot], pa.int32()),
                    "new_words": pa.array([new_words], pa.list_(pa.string())),
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    positions_schema = (
        f"block bigint, ids array<{id_type}>, n_words array<int>, slots array<binary>"
    )
    return texts.mapInArrow(
        pretokenize, f"{positions_schema}, first_new_slot int, new_words array<string>"
    )


def _encode_distinct_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the packed token IDs for each distinct word."""
    ranks = words.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                encode_word(word.encode(), ranks.value)
                for word in batch["word"].to_pylist()
            )
            packed = pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary()
            )
            yield batch.append_column("token_ids", packed)

    return (
        words.select("word")
        .distinct()
        .mapInArrow(encode_batches, "word string, token_ids binary")
    )


def _reassemble_documents(positions: pa.Table, words: pa.Table) -> pa.Table:
    """Concatenate per-word token IDs into the packed token IDs of each document in a block."""
    token_ids_by_slot = words.sort_by("slot")["token_ids"].combine_chunks()
    batches = []
    for doc_ids, n_words, slots in zip(
        positions["ids"], positions["n_words"], positions["slots"], strict=True
    ):
        lengths = n_words.values.to_numpy()
        token_ids = token_ids_by_slot.take(
            _unpack_slots(slots.as_py(), int(lengths.sum()))
        )
        batches.append(
            pa.record_batch(
                {
                    "id": doc_ids.values,
                    "token_ids": _concat_binary_segments(token_ids, lengths),
                }
            )
        )
    return pa.Table.from_batches(batches)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row, returning its ID, ``n_tokens`` and binary ``token_ids`` packed as :data:`ID_TYPE`.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text yields no tokens. The ID
    column is passed through unchanged and may contain nulls or duplicates.
    """
    if regex.compile(vocabulary.pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    blocks = materialize_bucketed(
        _split_into_blocks(texts, vocabulary.pattern, block_bytes), "block"
    )

    words = blocks.select(
        "block", "first_new_slot", posexplode("new_words").alias("place", "word")
    )
    encoded = materialize_bucketed(_encode_distinct_words(words, vocabulary), "word")
    slot_tokens = materialize(
        words.join(encoded, "word").selectExpr(
            "block", "first_new_slot + place AS slot", "token_ids"
        )
    )

    cogrouped = (
        blocks.select("block", "ids", "n_words", "slots")
        .groupBy("block")
        .cogroup(slot_tokens.groupBy("block"))
    )
    tokens = cogrouped.applyInArrow(
        _reassemble_documents,
        f"id {texts.schema['id'].dataType.simpleString()}, token_ids binary",
    )
    n_tokens = expr(f"length(token_ids) DIV {ID_TYPE.itemsize}")
    return tokens.select(
        col("id").alias(id_column), n_tokens.alias("n_tokens"), "token_ids"
    )


def decode(
    spark: SparkSession, token_ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode packed token IDs to bytes. Null input is treated as empty; an unknown or truncated ID yields null.

    The lookup table from ID to token bytes is bounded by the vocabulary size, so it is broadcast and applied
    within each task. This preserves token order and avoids a shuffle.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    lookup_table = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_slice(packed: pa.Array) -> pa.Array:
        n_tokens, n_trailing_bytes = np.divmod(
            pc.binary_length(packed).to_numpy(), ID_TYPE.itemsize
        )
        ids = np.concatenate(
            [
                np.frombuffer(row, ID_TYPE, n)
                for row, n in zip(packed.to_pylist(), n_tokens)
            ]
        )
        decoded = _concat_binary_segments(
            lookup_table.value.take(np.minimum(ids, unknown_id)), n_tokens
        )
        return pc.if_else(n_trailing_bytes == 0, decoded, None)

    def decode_batch(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_slice(packed[row_slice]) for row_slice in iter_slices(packed)]
        )

    limit_batch_bytes(spark)
    return arrow_udf(decode_batch, "binary")(coalesce(token_ids, lit(b"")))
