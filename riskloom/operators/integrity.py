"""Data quality checks that report key, not-null, length, cast and referential integrity violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    rtrim,
    shiftright,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from riskloom.functions.columns import (
    name_at,
    quoted,
    safe_divide,
    sql_array,
    sql_string_array,
)
from riskloom.functions.values import exceeds_scale, is_missing, is_number, parse_value
from riskloom.operators.frames import (
    unpivot_columns,
    posexplode_array,
    fill_missing_positions,
    sum_measures,
    union_all,
)
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import running_totals
from riskloom.operators.validation import (
    array_layout,
    validate_with_typed_keys,
    with_invalid_values,
)
from riskloom.schemas import APPLICANT_ID, DECIMAL, TableSpec
from riskloom.sources.storage import materialize

# Maps each key column to the parent tables that define it and the child tables that reference it.
FOREIGN_KEYS = {
    APPLICANT_ID: (
        ["application_train", "application_test"],
        [
            "bureau",
            "previous_application",
            "installments_payments",
            "pos_cash_balance",
            "credit_card_balance",
        ],
    ),
    "credit_id": (["bureau"], ["bureau_balance"]),
    "loan_id": (
        ["previous_application"],
        ["installments_payments", "pos_cash_balance", "credit_card_balance"],
    ),
}

# Block size for counting consecutive keys. A block uses less memory than three individual keys.
KEYS_PER_BLOCK = 16

# Count by block if the first PROBE_SAMPLE_ROWS rows average at least MIN_KEYS_PER_BLOCK distinct keys per block.
PROBE_SAMPLE_ROWS = 1000
MIN_KEYS_PER_BLOCK = 4


def check_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether ``key_cols`` uniquely identify the rows. Nulls compare as equal.

    Grouping by nearly unique keys shuffles one row per key, so consecutive keys, such as serial numbers
    or the months of a loan, are counted in blocks instead. Both strategies give exact counts.
    """
    if _has_dense_keys(df, key_cols):
        key_counts_df = _count_keys_by_block(df, key_cols)
    else:
        key_counts_df = df.groupBy(*key_cols).agg(count("*").alias("n_copies"))
    return key_counts_df.selectExpr(
        "coalesce(sum(n_copies), 0) AS n_rows",
        "count(*) AS n_distinct",
        "count_if(n_copies > 1) AS n_repeated_keys",
        "count_if(n_copies > 1) = 0 AS is_unique",
    )


def _has_dense_keys(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether the last key column is integral and the first rows' keys are dense enough to count by block."""
    if not key_cols or not isinstance(
        df.select(key_cols[-1]).schema[0].dataType, IntegralType
    ):
        return False
    sampled_keys = set(df.select(*key_cols).take(PROBE_SAMPLE_ROWS))
    blocks = {
        (*prefix, None if last_value is None else last_value // KEYS_PER_BLOCK)
        for *prefix, last_value in sampled_keys
    }
    return len(sampled_keys) >= MIN_KEYS_PER_BLOCK * len(blocks)


def _count_keys_by_block(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``n_copies``. Each block is shuffled as one row with a count per offset."""
    *prefix_cols, last_col = key_cols
    offsets_df = df.select(
        *key_cols, coalesce(pmod(last_col, KEYS_PER_BLOCK), lit(0)).alias("_place")
    )
    counts_sql = sql_array(
        f"count_if(_place = {offset})" for offset in range(KEYS_PER_BLOCK)
    )
    blocks_df = offsets_df.groupBy(*prefix_cols, col(last_col) - col("_place")).agg(
        expr(counts_sql).alias("_counts")
    )
    return blocks_df.selectExpr("explode(_counts) AS n_copies").where("n_copies > 0")


def check_primary_key(
    text_df: DataFrame, existing_df: DataFrame, key_col: str, row_id_col: str
) -> DataFrame:
    """Report rows whose key is ``missing``, invalid (``unfit``), already ``stored`` or ``repeated`` in the input.

    Keys are compared after casting, so ``7``, ``007`` and ``7.0`` are equal.
    """
    typed_key_sql = parse_value(key_col, existing_df.schema[key_col].dataType)
    incoming_keys_df = text_df.selectExpr(
        row_id_col, f"{key_col} AS raw_key", f"{typed_key_sql} AS {key_col}"
    )
    all_keys_df = incoming_keys_df.selectExpr(key_col, "true AS is_new").union(
        existing_df.selectExpr(key_col, "false")
    )
    conflict_sql = "CASE WHEN min(is_new) < max(is_new) THEN 'stored' WHEN count_if(is_new) > 1 THEN 'repeated' END AS clash"
    conflict_lookup = Lookup.of(
        all_keys_df.groupBy(key_col).agg(expr(conflict_sql)).dropna(), [key_col]
    )

    reason_sql = f"CASE WHEN {is_missing('raw_key')} THEN 'missing' WHEN {key_col} IS NULL THEN 'unfit' ELSE clash END"
    return (
        conflict_lookup.join(incoming_keys_df, "left")
        .selectExpr(row_id_col, "raw_key", key_col, f"{reason_sql} AS reason")
        .dropna(subset="reason")
    )


def check_not_null(
    text_df: DataFrame, required_cols: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return one row per missing value in a required column."""
    incomplete_df = text_df.where(
        " OR ".join(is_missing(quoted(name)) for name in required_cols)
    )
    missing_df = unpivot_columns(incomplete_df, required_cols, [row_id_col]).where(
        is_missing("value")
    )
    return missing_df.select(
        row_id_col,
        name_at(required_cols).alias("column_name"),
        col("value").alias("raw_value"),
    )


def check_max_length(
    text_df: DataFrame, columns: Sequence[str], max_length: int, row_id_col: str
) -> DataFrame:
    """Return one row per value longer than ``max_length`` characters, ignoring trailing spaces."""
    n_chars = length(rtrim("value"))
    too_long_df = unpivot_columns(text_df, columns, [row_id_col]).where(
        (octet_length("value") > max_length) & (n_chars > max_length)
    )
    return too_long_df.select(
        row_id_col, name_at(columns).alias("column_name"), n_chars.alias("n_chars")
    )


def check_casts(text_df: DataFrame, spec: TableSpec, row_id_col: str) -> DataFrame:
    """Return one row per failed numeric cast, with the reason: ``not_number``, ``fraction`` or ``out_of_range``."""
    numeric_spec = spec.only(
        name
        for name, data_type in spec.types.items()
        if isinstance(data_type, NumericType)
    )
    integer_cols = [
        name
        for name, data_type in spec.types.items()
        if isinstance(data_type, IntegralType)
    ]
    is_fraction_sql = f"array_contains({sql_string_array(integer_cols)}, column_name) AND {exceeds_scale('raw_value', 0)}"
    reason_sql = f"""
        CASE WHEN NOT {is_number("raw_value")} THEN 'not_number'
             WHEN {is_fraction_sql} THEN 'fraction'
             ELSE 'out_of_range' END
    """
    invalid_df = with_invalid_values(text_df, numeric_spec, [row_id_col]).selectExpr(
        row_id_col, "inline(unfit)"
    )
    return invalid_df.withColumn("reason", expr(reason_sql))


def value_quality(
    text_df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count total, missing and invalid values per group and column. Supports batch and streaming input."""
    layout = array_layout(spec)
    column_names = [name for columns in layout.values() for name in columns]
    validated_df = with_invalid_values(text_df, spec, by).withColumn(
        "unfit", col("unfit.column_name")
    )
    values_df = posexplode_array(
        validated_df, f"concat({', '.join(layout)})", [*by, "unfit"]
    )
    n_missing = count_if(expr(is_missing("value")))
    counts_df = values_df.groupBy(*by, "position").agg(
        count("*").alias("n_rows"),
        n_missing.alias("n_missing"),
        count_if(array_contains("unfit", name_at(column_names))).alias("n_unfit"),
        safe_divide(n_missing, count("*")).alias("null_fraction"),
    )
    return counts_df.withColumn("position", name_at(column_names)).withColumnRenamed(
        "position", "column_name"
    )


def decimal_rounding_loss(
    text_df: DataFrame, columns: Sequence[str], data_type: DecimalType = DECIMAL
) -> DataFrame:
    """Report per column how many values change or round to zero when cast to ``data_type``, and the maximum error."""
    wide_decimal_type = DecimalType(
        37, 37 - data_type.precision + data_type.scale
    ).simpleString()
    loss_sql = f"abs(if(stored = 0, double(value), double(CAST(value AS {wide_decimal_type}) - stored)))"
    values_df = (
        unpivot_columns(text_df, columns)
        .dropna(subset="value")
        .selectExpr("*", f"{parse_value('value', data_type)} AS stored")
        .selectExpr(
            "*",
            f"stored IS NOT NULL AND {exceeds_scale('value', data_type.scale)} AS changed",
        )
    )
    losses_df = values_df.groupBy("position").agg(
        count("stored").alias("n_values"),
        count_if("changed").alias("n_changed"),
        expr("count_if(changed AND stored = 0)").alias("n_zeroed"),
        expr(
            f"max(CASE WHEN changed THEN {loss_sql} WHEN stored IS NOT NULL THEN 0 END)"
        ).alias("max_loss"),
        F.sum("stored").alias("stored_sum"),
    )
    filled_df = fill_missing_positions(losses_df, len(columns)).fillna(
        0, ["n_values", "n_changed", "n_zeroed"]
    )
    return filled_df.select(name_at(columns).alias("column_name"), "*").drop("position")


def find_orphan_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :data:`FOREIGN_KEYS` values that have no parent record, with their row count per child table.

    Parent and child rows are counted per key in one aggregation, avoiding a join that hot keys could skew.
    """

    def find_orphans_for_key(
        key_col: str, parent_tables: Sequence[str], child_tables: Sequence[str]
    ) -> DataFrame:
        all_keys_df = union_all(
            tables[name].selectExpr(
                f"{key_col} AS orphan_id", f"{position} AS position"
            )
            for position, name in enumerate([*child_tables, *parent_tables])
        )
        counts_sql = sql_array(
            f"count_if(position = {position})" for position in range(len(child_tables))
        )
        key_counts_df = all_keys_df.groupBy("orphan_id").agg(
            expr(counts_sql).alias("counts"), F.max("position").alias("last_table")
        )
        orphans_df = key_counts_df.where(col("last_table") < len(child_tables))
        table_counts_df = orphans_df.selectExpr(
            "orphan_id", "posexplode(counts) AS (position, n_rows)"
        ).where("n_rows > 0")
        location_cols = name_at(child_tables).alias("table_name"), lit(key_col).alias(
            "column_name"
        )
        return table_counts_df.select(*location_cols, "orphan_id", "n_rows")

    return union_all(
        find_orphans_for_key(key_col, *related_tables)
        for key_col, related_tables in FOREIGN_KEYS.items()
    )


def audit_load_batches(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count total rows, valid rows, new keys and late-arriving rows per ``batch_no``.

    A row is late if its ``extracted_at`` is older than the latest ``extracted_at`` across earlier batches.
    """
    validated_df = materialize(
        validate_with_typed_keys(staged_df, spec, ["batch_no", "extracted_at"]).drop(
            "bad_columns"
        )
    )
    is_valid = col("reason").isNull()

    batch_stats_df = validated_df.groupBy("batch_no").agg(
        count("*").alias("n_rows"),
        count_if(is_valid).alias("n_valid"),
        F.max("extracted_at").alias("newest"),
    )
    running_totals_df = running_totals(
        batch_stats_df,
        "batch_no",
        ["n_rows"],
        maxima=["newest"],
        range_of=shiftright("batch_no", 16),
    )
    batch_lookup = Lookup.of(running_totals_df, ["batch_no"])
    late_df = (
        batch_lookup.select("newest_below")
        .join(validated_df)
        .where("extracted_at < newest_below")
    )
    first_seen_df = (
        validated_df.where(is_valid)
        .groupBy(*spec.key)
        .agg(F.min("batch_no").alias("batch_no"))
    )
    measure_dfs = [
        batch_lookup.rows.selectExpr(
            "batch_no", "n_rows", "n_rows_below + n_rows AS n_rows_so_far", "n_valid"
        ),
        first_seen_df.selectExpr("batch_no", "1 AS n_new_keys"),
        late_df.selectExpr("batch_no", "1 AS n_late"),
    ]
    return sum_measures(
        measure_dfs,
        "batch_no",
        ["n_rows", "n_rows_so_far", "n_valid", "n_new_keys", "n_late"],
    )
