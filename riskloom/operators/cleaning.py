"""Splitting clean rows from rejects, and deduplicating to the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from riskloom.functions.columns import quoted, sql_string_array
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.operators.validation import (
    RAW_ROW,
    VALIDATION_COLUMNS,
    filter_invalid_rows,
    validate_with_typed_keys,
    parse_and_validate,
    filter_valid_rows,
)
from riskloom.schemas import TableSpec
from riskloom.sources.storage import materialize

DUPLICATE_KEY = "repeated_key"
EXACT_DUPLICATE = "exact_copy"


class CleaningResult(NamedTuple):
    """The clean rows of a table and the rejection records for the rest.

    ``clean`` has the typed columns and the row ids. ``verdicts`` holds the rejection records: the row ids,
    ``reason``, ``bad_columns`` and ``n_records``, the number of input rows each record represents. If the
    input has :data:`RAW_ROW`, it is retained for invalid rows.
    """

    clean: DataFrame
    verdicts: DataFrame


def clean_table(
    raw_df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> CleaningResult:
    """Parse raw string rows, identified by ``id_cols``, and reject those that violate ``spec``.

    Valid rows with a duplicate key are all rejected, since there is no way to tell which is correct. Invalid
    rows are excluded from this check. If ``spec.merge_copies`` is set, identical typed rows are deduplicated
    before keys are compared: the first is kept, and one ``exact_copy`` rejection represents the rest. The
    clean row count plus the sum of ``n_records`` equals the input row count.
    """
    typed_df = parse_and_validate(raw_df, spec, id_cols)
    clean_df, rejections = _split_clean_and_rejected(
        (
            _merge_exact_duplicates(typed_df, spec, id_cols)
            if spec.merge_copies
            else typed_df
        ),
        spec,
        id_cols,
    )
    return CleaningResult(
        clean_df.selectExpr(*map(quoted, spec.columns), *id_cols), rejections
    )


def find_rejects(
    raw_df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Return just the rejections of :func:`clean_table`. Only keys are cast unless ``spec.merge_copies`` is set."""
    if spec.merge_copies:
        return clean_table(raw_df, spec, id_cols).verdicts
    return _split_clean_and_rejected(
        validate_with_typed_keys(raw_df, spec, id_cols), spec, id_cols
    ).verdicts


def _split_clean_and_rejected(
    df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> CleaningResult:
    """Split validated rows into clean rows and rejection records.

    Parsing is expensive, so the input is materialized. The duplicate key check then reads and shuffles only keys.
    """
    df = materialize(df)
    valid_df = filter_valid_rows(df)
    if not spec.unique_key:
        return CleaningResult(
            valid_df,
            _build_verdicts(df.withColumn("_is_shared", lit(False)), spec, id_cols),
        )
    dup_keys = Lookup.of(find_duplicate_keys(valid_df, spec.key), spec.key).select(
        "true AS _is_shared"
    )
    # Invalid rows include their raw text, so keep them out of the join when it requires a shuffle.
    flagged_dfs = (
        [dup_keys.join(df, "left")]
        if dup_keys.is_small
        else [dup_keys.join(valid_df, "left"), filter_invalid_rows(df)]
    )
    return CleaningResult(
        dup_keys.join(valid_df, "left_anti"),
        _build_verdicts(union_all(flagged_dfs), spec, id_cols),
    )


def _build_verdicts(
    df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Build all rejection records in one pass. A row with exact duplicates and a duplicate key gets two."""
    n_duplicates = "_n_copies - 1" if spec.merge_copies else "0L"
    reasons = [
        col("reason"),
        when(expr(f"reason IS NULL AND {n_duplicates} > 0"), EXACT_DUPLICATE),
        when(expr("reason IS NULL AND _is_shared"), DUPLICATE_KEY),
    ]
    exploded_df = df.where(coalesce(*reasons).isNotNull()).withColumn(
        "reason", explode(array(*reasons))
    )
    details = {
        "bad_columns": expr(
            f"if(reason = '{DUPLICATE_KEY}', {sql_string_array(spec.key)}, bad_columns)"
        ),
        "n_records": expr(f"if(reason = '{EXACT_DUPLICATE}', {n_duplicates}, 1L)"),
    }
    return (
        filter_invalid_rows(exploded_df)
        .withColumns(details)
        .selectExpr(*id_cols, *_verdict_columns(df), "n_records")
    )


def _merge_exact_duplicates(
    typed_df: DataFrame, spec: TableSpec, id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate identical valid rows, keeping the lowest ids and recording the group size in ``_n_copies``."""
    invalid_row_ids = [expr(f"if(reason IS NULL, NULL, {name})") for name in id_cols]
    columns = [*map(quoted, spec.columns), *_verdict_columns(typed_df)]
    deduped_df = typed_df.groupBy(*columns, *invalid_row_ids).agg(
        F.min(struct(*id_cols)).alias("_first"), count("*").alias("_n_copies")
    )
    return deduped_df.selectExpr("_first.*", *columns, "_n_copies")


def _verdict_columns(df: DataFrame) -> list[str]:
    return [name for name in (*VALIDATION_COLUMNS, RAW_ROW) if name in df.columns]


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_n_rows"))
        .where("_n_rows > 1")
        .drop("_n_rows")
    )


def get_rejected_rows(
    raw_df: DataFrame, rejections: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the original rejected rows with their rejection columns appended.

    Only rejections without :data:`RAW_ROW` are joined back to ``raw_df``.
    """
    lookup = Lookup.of(rejections, id_cols, is_unique=True)
    without_raw = lookup.where(isnull(RAW_ROW)).select(
        *rejections.drop(RAW_ROW, *id_cols).columns
    )
    if not lookup.is_small:
        # Without the raw text, the rejections may still be small enough to broadcast.
        without_raw = Lookup.of(without_raw.rows, id_cols, is_unique=True)
    return unpack_raw_rows(lookup.rows, id_cols).unionByName(without_raw.join(raw_df))


def unpack_raw_rows(rejections: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Expand each non-null :data:`RAW_ROW` struct into columns, followed by the rejection columns."""
    return rejections.where(isnotnull(RAW_ROW)).select(
        f"{RAW_ROW}.*", *rejections.drop(RAW_ROW, *id_cols).columns
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with the key's row count in ``n_versions``.

    An existing ``n_versions`` column is summed, so results can be merged incrementally. Partial aggregation
    runs before the shuffle, so a key may have any number of versions.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*keys, "n_versions")
    ]
    n_versions = F.sum("n_versions") if "n_versions" in df.columns else count("*")
    packed = df.selectExpr("*", f"struct({', '.join(value_cols)}) AS _row")
    latest = packed.groupBy(*keys).agg(
        max_by("_row", struct(*order_by)).alias("_row"), n_versions.alias("n_versions")
    )
    return latest.select(*keys, "_row.*", "n_versions")
