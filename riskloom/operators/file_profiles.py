"""Profile delivered CSV files before loading: data types, missing values, string lengths and headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    length,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from riskloom.functions.columns import (
    safe_divide,
    sql_text,
    sql_string_array,
    sum_or_zero,
)
from riskloom.functions.csv_lines import split_padded_fields
from riskloom.functions.values import is_integer_literal, is_missing, is_number
from riskloom.operators.frames import posexplode_array, union_all
from riskloom.operators.lookup import Lookup
from riskloom.operators.validation import array_layout, parse_columns
from riskloom.schemas import (
    APPLICANT_ID,
    BIGINT,
    DECIMAL,
    MAX_TEXT_LENGTH,
    SMALLINT,
    TARGET,
    TEXT,
    TableSpec,
)
from riskloom.sources.deliveries import Delivery
from riskloom.sources.storage import materialize

# Maps inferred pandas dtype names to the Spark types used to read them.
SCAN_TYPES = {"int64": BIGINT, "float64": DoubleType(), "object": TEXT}

# SQL types used in derived table definitions, and the Spark types used to store them.
NUMERIC = f"NUMERIC({DECIMAL.precision},{DECIMAL.scale})"
VARCHAR = f"VARCHAR({MAX_TEXT_LENGTH})"
STORED_TYPES = {"BIGINT": BIGINT, "SMALLINT": SMALLINT, NUMERIC: DECIMAL, VARCHAR: TEXT}

# Value kinds in type-widening order, so a column's kind is the maximum over its values.
_MISSING, _INTEGER, _NUMBER, _OTHER = range(4)

# Most values are empty strings or single-digit flags, so check for those before any pattern matching.
_VALUE_KIND_SQL = f"""
    CASE WHEN value = '' THEN {_MISSING}
         WHEN octet_length(value) = 1 AND value >= '0' AND value <= '9' THEN {_INTEGER}
         WHEN NOT contains(value, '.') AND {is_integer_literal("value")} THEN {_INTEGER}
         WHEN {is_number("value")} THEN {_NUMBER}
         WHEN {is_missing("value")} THEN {_MISSING}
         ELSE {_OTHER} END
"""

# As in pandas, a single missing value promotes an integer column to float64.
_DTYPE_SQL = f"""
    CASE WHEN kind = {_OTHER} THEN 'object'
         WHEN kind = {_INTEGER} AND n_present = n_rows THEN 'int64'
         ELSE 'float64' END
"""


def _compute_file_statistics(delivery: Delivery) -> DataFrame:
    """Compute ``n_rows, n_present, kind, max_present_length`` per file and column from well-formed records.

    Scans the lines once and shuffles only the aggregated statistics.
    """
    records_df = delivery.records().where("well_formed")
    values_df = posexplode_array(
        records_df, split_padded_fields("line_text"), ["file_name"], first=-1
    ).withColumn("kind", expr(_VALUE_KIND_SQL))
    is_present = col("kind") != _MISSING
    stats_df = values_df.groupBy("file_name", "position").agg(
        count("*").alias("n_rows"),
        count_if(is_present).alias("n_present"),
        F.max("kind").alias("kind"),
        F.max(when(is_present, length("value"))).alias("max_present_length"),
    )
    return delivery.file_columns().join(stats_df, ["file_name", "position"], "left")


def profile_sources(delivery: Delivery) -> DataFrame:
    """Profile the well-formed records across each source's files, returning one row per source and column.

    Each row has the column's ``ordinal`` (by first appearance), ``dtype``, ``n_present``, ``null_fraction`` and
    ``max_present_length``, plus the source's ``n_rows`` and ``n_columns``. A column that is absent from a
    file counts as missing in all of that file's records.
    """
    column_stats_df = (
        _compute_file_statistics(delivery)
        .groupBy("source_name", "column_name")
        .agg(
            F.min(struct("file_name", "position")).alias("appearance"),
            # Every file has exactly one column at position 0, so these counts sum to the source's row count.
            sum_or_zero(when(col("position") == 0, col("n_rows"))).alias("n_rows"),
            sum_or_zero("n_present").alias("n_present"),
            F.max("kind").alias("kind"),
            F.max("max_present_length").alias("max_present_length"),
        )
    )
    source_window = Window.partitionBy("source_name")
    profile_df = column_stats_df.withColumns(
        {
            "ordinal": row_number().over(source_window.orderBy("appearance")),
            "n_rows": F.sum("n_rows").over(source_window),
            "n_columns": count("*").over(source_window),
        }
    )
    null_fraction = safe_divide(col("n_rows") - col("n_present"), "n_rows")
    return profile_df.withColumns(
        {"dtype": expr(_DTYPE_SQL), "null_fraction": null_fraction}
    ).drop("appearance", "kind")


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer column types per file and flag type conflicts between files of the same source."""
    join_keys = ["column_name", "source_name"]
    stats_df = _compute_file_statistics(delivery).where("n_rows > 0")
    types_df = materialize(
        stats_df.selectExpr(
            "file_name", *join_keys, "position + 1 AS ordinal", f"{_DTYPE_SQL} AS dtype"
        )
    )
    conflict_flags_df = types_df.groupBy(*join_keys).agg(
        (F.min("dtype") != F.max("dtype")).alias("files_disagree")
    )
    return (
        Lookup.of(conflict_flags_df, join_keys)
        .join(types_df)
        .select(*types_df.columns, "files_disagree")
    )


def dtype_histogram(delivery: Delivery) -> DataFrame:
    """Return the column count and column names per source and inferred type."""
    profile_df = profile_sources(delivery).where("n_rows > 0")
    return profile_df.groupBy("source_name", "dtype").agg(
        count("*").alias("n_columns"),
        sort_array(collect_list("column_name")).alias("column_names"),
    )


def max_string_length(delivery: Delivery, null_as: str = "nan") -> DataFrame:
    """Return each string column's maximum length. ``max_length`` treats missing values as the string ``null_as``."""
    null_length = when(col("n_present") < col("n_rows"), len(null_as))
    max_length = greatest("max_present_length", null_length).alias("max_length")
    string_columns_df = profile_sources(delivery).where("dtype = 'object'")
    return string_columns_df.select(
        "source_name", "column_name", max_length, "max_present_length"
    )


def derive_column_definitions(
    delivery: Delivery, key_col: str = APPLICANT_ID, label_col: str = TARGET
) -> DataFrame:
    """Derive a SQL type and constraint for each source column from its name and values."""
    is_key = col("column_name") == key_col
    is_label = col("column_name") == label_col
    sql_type = (
        when(is_label, "SMALLINT")
        .when(is_key | (col("dtype") == "int64"), "BIGINT")
        .when(col("dtype") == "float64", NUMERIC)
        .otherwise(VARCHAR)
    )
    constraint = when(is_key, "PRIMARY KEY").when(is_label, "NOT NULL")
    return profile_sources(delivery).select(
        "source_name",
        "column_name",
        "ordinal",
        sql_type.alias("sql_type"),
        constraint.alias("column_rule"),
    )


def detect_header_drift(
    delivery: Delivery, specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Report each file's missing and unexpected columns, whether its columns are reordered, and its record count."""
    when_clauses = " ".join(
        f"WHEN {sql_text(name)} THEN {sql_string_array(spec.columns)}"
        for name, spec in specs.items()
    )
    files_df = delivery.files.rows.selectExpr(
        "*", f"CASE source_name {when_clauses} ELSE array() END AS expected"
    )
    line_counts_df = delivery.lines.groupBy("file_name").agg(
        count_if(col("line_text") != "").alias("n_lines")
    )
    return files_df.join(line_counts_df, "file_name").selectExpr(
        "file_name",
        "source_name",
        "array_except(expected, names) AS absent_columns",
        "array_except(names, expected) AS unknown_columns",
        "array_intersect(names, expected) != array_intersect(expected, names) AS reordered",
        "n_lines - int(header != '') AS n_records",
    )


def get_column_name_mapping(delivery: Delivery) -> DataFrame:
    """Map each file's original header names to the lowercase column names used when loading."""
    header_fields_sql = f"{split_padded_fields('header')} AS fields"
    names_df = delivery.files.rows.selectExpr(
        "file_name", "names", header_fields_sql
    ).selectExpr("*", "posexplode(names)")
    return names_df.selectExpr(
        "file_name",
        "pos + 1 AS ordinal",
        "fields[pos + 1] AS header_name",
        "col AS column_name",
    )


def limit_records_per_file(delivery: Delivery, n: int) -> Delivery:
    """Limit the delivery to the first ``n`` records of each file, including malformed records.

    The scan skips the text of later lines, and each task keeps only ``n`` lines per file before the shuffle.
    """
    records_df = delivery.records().where(
        col("line_no") <= _find_line_cutoff(delivery, n)
    )
    ranked_df = records_df.withColumn(
        "rank", row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    )
    return delivery.with_lines(
        materialize(ranked_df.where(col("rank") <= n).select(*delivery.lines.columns))
    )


def _find_line_cutoff(delivery: Delivery, n: int) -> int:
    """Return a line number by which every file has either reached ``n`` records or ended."""
    [initial_cutoff] = delivery.files.rows.selectExpr(
        f"coalesce(max(header_line_no), 0) + {2 * n}"
    ).first()
    head_df = delivery.lines.where(
        f"line_no <= {initial_cutoff} AND line_text != ''"
    ).selectExpr("file_name", "true AS is_early")
    tail_df = delivery.lines.where(f"line_no > {initial_cutoff}").select(
        "file_name", "line_no"
    )
    extended_cutoff = when(count("is_early") <= n, F.max("line_no")).alias("line_no")
    file_cutoffs_df = (
        union_all([head_df, tail_df]).groupBy("file_name").agg(extended_cutoff)
    )
    return file_cutoffs_df.selectExpr(
        f"coalesce(max(line_no), {initial_cutoff})"
    ).first()[0]


def scan_csv(
    delivery: Delivery, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a source's well-formed records into a DataFrame, inferring each column's type from all its values.

    Column names are lowercased and missing-value tokens become null. ``columns`` restricts inference and output
    to those columns, in file order. To read only the start of each file, see :func:`limit_records_per_file`.
    """
    source_delivery = delivery.of_source(source)
    column_names = source_delivery.column_names.get(source, [])
    if columns is not None:
        if unknown_cols := {name.lower() for name in columns} - set(column_names):
            raise ValueError(f"{source} has no column {sorted(unknown_cols)}")
        column_names = [
            name for name in column_names if name in map(str.lower, columns)
        ]

    values_df = posexplode_array(
        source_delivery.text_arrays({"_texts": column_names}), "_texts"
    ).fillna("", "value")
    kind_counts_df = values_df.groupBy(
        "position", expr(f"{_VALUE_KIND_SQL} AS value_kind")
    ).count()
    stats_df = kind_counts_df.groupBy("position").agg(
        F.max("value_kind").alias("kind"),
        F.sum("count").alias("n_rows"),
        F.sum(when(col("value_kind") != _MISSING, col("count"))).alias("n_present"),
    )
    dtypes = dict(stats_df.selectExpr("position", _DTYPE_SQL).collect())
    spec = TableSpec(
        source,
        {
            name: SCAN_TYPES[dtypes.get(position, "float64")]
            for position, name in enumerate(column_names)
        },
    )
    return parse_columns(source_delivery.text_arrays(array_layout(spec)), spec)
