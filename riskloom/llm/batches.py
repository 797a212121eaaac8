"""Helpers for running NumPy code over a text column in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from riskloom.llm.arrays import lengths_to_offsets

MAX_SLICE_BYTES = 512 * 1024
MAX_SLICE_ROWS = 256

MAX_BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. Each batch is held in off-heap memory twice."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield bounded slices of non-null strings or binaries. A value over ``MAX_SLICE_BYTES`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_end = (
            int(
                np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, side="right")
            )
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, end)
        start = end


def map_texts(
    text: Column | str, function: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` as an Arrow UDF. It receives a slice of complete texts and returns one value per text."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice].to_pylist()) for row_slice in iter_slices(texts)]
        )

    limit_batch_bytes(SparkSession.active())
    return arrow_udf(map_batch, result_type)(null_to_empty(text))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
