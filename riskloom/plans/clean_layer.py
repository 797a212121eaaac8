"""The clean layer: typed tables that satisfy their constraints, each with a corresponding rejects table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from riskloom.functions.columns import quoted, sql_text
from riskloom.operators.cleaning import (
    EXACT_DUPLICATE,
    DUPLICATE_KEY,
    unpack_raw_rows,
    clean_table,
    get_latest_versions,
    get_rejected_rows,
)
from riskloom.operators.frames import sum_measures, union_all
from riskloom.operators.lookup import Lookup
from riskloom.operators.partitioning import repartition_if_small
from riskloom.operators.validation import (
    RAW_ROW,
    VALIDATION_COLUMNS,
    parse_and_validate,
    filter_valid_rows,
    with_raw_rows,
)
from riskloom.plans.staging import MALFORMED_TABLE, stage_sources
from riskloom.schemas import APPLICATION_TRAIN, HISTORY_SPECS, TableSpec
from riskloom.session import run_concurrently
from riskloom.sources.constraints import Constraints
from riskloom.sources.deliveries import PROVENANCE_COLUMNS, Delivery
from riskloom.sources.storage import materialize, short_lived_scratch
from riskloom.sources.warehouse import WriteStep, Table, Warehouse

# Sort columns that order the staged versions of an application from oldest to newest.
VERSION_ORDER = ["extracted_at", "row_id"]

# One count column for each possible outcome of a delivered record.
OUTCOME_COUNT_COLUMNS = [
    "n_malformed",
    "n_invalid",
    "n_repeats",
    "n_conflicting",
    "n_clean",
]


def write_clean_table(
    staged_df: DataFrame,
    spec: TableSpec,
    id_columns: Sequence[str],
    table: Table,
    step: WriteStep | None = None,
) -> None:
    """Overwrite ``table`` with the cleaned staged rows, and ``<table>_rejects`` with the unmodified rejected rows."""
    with short_lived_scratch(table.spark):
        clean_df, validation_results = clean_table(
            with_raw_rows(repartition_if_small(staged_df, *id_columns)),
            spec,
            id_columns,
        )
        table.warehouse.replace_all(
            {
                table.rejects.name: get_rejected_rows(
                    staged_df, validation_results, id_columns
                ),
                table.name: clean_df,
            },
            step,
        )


def clean_source(
    warehouse: Warehouse, spec: TableSpec, step: WriteStep | None = None
) -> None:
    """Build ``clean.<source>`` from ``staging.<source>``, ignoring staged columns that are not in ``spec``."""
    table = warehouse[f"clean.{spec.name}"]
    if not table.has_taken(step):
        staged_df = warehouse[f"staging.{spec.name}"].read()
        staged_columns = set(staged_df.columns)
        column_exprs = [
            (
                quoted(name)
                if name in staged_columns
                else f"string(NULL) AS {quoted(name)}"
            )
            for name in spec.columns
        ]
        write_clean_table(
            staged_df.selectExpr(*PROVENANCE_COLUMNS, *column_exprs),
            spec,
            PROVENANCE_COLUMNS,
            table,
            step,
        )


def clean_history_tables(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Stage and clean each delivered history source, and return the result of :func:`reconcile_record_counts`."""
    warehouse.create_layers(["staging", "clean"])
    delivered_sources = [
        source for source in HISTORY_SPECS if source in delivery.column_names
    ]
    stage_sources(delivery, warehouse, delivered_sources)
    run_concurrently(
        warehouse.spark,
        lambda source: clean_source(warehouse, HISTORY_SPECS[source]),
        delivered_sources,
    )
    return reconcile_record_counts(
        count_records(delivery), warehouse, delivered_sources
    )


def count_records(delivery: Delivery) -> DataFrame:
    """Return ``n_records`` for each delivered source, including those with header-only files."""
    counts = delivery.record_counts
    if counts is None:
        counts = delivery.records().withColumn("n_records", lit(1))
    return sum_measures([delivery.files.rows, counts], "source_name", ["n_records"])


def reconcile_record_counts(
    delivered_counts: DataFrame, warehouse: Warehouse, sources: Sequence[str]
) -> DataFrame:
    """Return each source's delivered record count with the :data:`OUTCOME_COUNT_COLUMNS` from the stored tables."""
    reject_count_exprs = [
        f"if(reason NOT IN ('{EXACT_DUPLICATE}', '{DUPLICATE_KEY}'), n_records, 0) AS n_invalid",
        f"if(reason = '{EXACT_DUPLICATE}', n_records, 0) AS n_repeats",
        f"if(reason = '{DUPLICATE_KEY}', n_records, 0) AS n_conflicting",
    ]
    count_dfs = [
        delivered_counts,
        warehouse[MALFORMED_TABLE].read().selectExpr("source_name", "1 AS n_malformed"),
    ]
    for source in sources:
        table = warehouse[f"clean.{source}"]
        source_name_expr = f"{sql_text(source)} AS source_name"
        count_dfs.append(
            table.rejects.read().selectExpr(source_name_expr, *reject_count_exprs)
        )
        count_dfs.append(table.read().selectExpr(source_name_expr, "1 AS n_clean"))
    return sum_measures(
        count_dfs, "source_name", ["n_records", *OUTCOME_COUNT_COLUMNS]
    ).where(col("source_name").isin(list(sources)))


def split_valid_invalid(
    staged_df: DataFrame, spec: TableSpec = APPLICATION_TRAIN
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into typed valid rows and unmodified invalid rows with a rejection reason."""
    validated_df = materialize(
        parse_and_validate(
            with_raw_rows(repartition_if_small(staged_df, "row_id")),
            spec,
            VERSION_ORDER,
        )
    )
    return filter_valid_rows(validated_df), unpack_raw_rows(
        validated_df.select(RAW_ROW, *VALIDATION_COLUMNS), []
    )


def insert_staged(staged_df: DataFrame, table: Table) -> DataFrame:
    """Insert the staged rows that satisfy the table's constraints, as if processed in ``row_id`` order.

    Returns each ``row_id`` with its typed key and ``outcome``: ``inserted``, ``key_taken`` or the validation failure
    reason. A rejected row does not reserve its key. Rejections are also appended to ``<table>_refused_rows``.
    """
    spec = table.constraints.spec(table.short_name, table.schema)
    keys = list(spec.key) or ["row_id"]
    staged_columns = {name.lower() for name in staged_df.columns}
    padded_df = staged_df.selectExpr(
        "*",
        *[
            f"string(NULL) AS {quoted(name)}"
            for name in spec.columns
            if name not in staged_columns
        ],
    )
    validated_df = materialize(
        parse_and_validate(repartition_if_small(padded_df, "row_id"), spec, ["row_id"])
    )

    keys_df = filter_valid_rows(validated_df).select(*keys, "row_id")
    if spec.key:
        keys_df = union_all([keys_df, table.read().select(*keys)])
    # Existing rows have a null row_id, so no new row is selected for a key that is already in the table.
    selected_row_id = when(count("row_id") == count("*"), F.min("row_id")).alias(
        "_winner"
    )
    duplicate_keys = (
        keys_df.groupBy(*keys)
        .agg(selected_row_id, count("*").alias("_n_claims"))
        .where("_n_claims > 1")
    )
    outcome_expr = "coalesce(reason, if(_n_claims IS NULL OR row_id <=> _winner, 'inserted', 'key_taken'))"
    outcomes_df = (
        Lookup.of(duplicate_keys, keys)
        .join(validated_df, "left")
        .withColumn("outcome", expr(outcome_expr))
    )

    rejected_df = outcomes_df.where("outcome != 'inserted'").select(
        "row_id", *spec.key, "outcome", "bad_columns"
    )
    inserted_df = outcomes_df.where("outcome = 'inserted'").selectExpr(
        *map(quoted, spec.columns)
    )
    table.warehouse.append_all(
        {f"{table.name}_refused_rows": rejected_df, table.name: inserted_df}
    )
    return outcomes_df.select("row_id", *spec.key, "outcome")


def upsert_staged(
    staged_df: DataFrame, table: Table, spec: TableSpec = APPLICATION_TRAIN
) -> DataFrame:
    """Upsert the latest valid version of each staged key into a table, overwriting all columns of matched rows.

    Invalid rows overwrite ``<table>_rejects``. Returns each merged key with its ``merge_action``
    (``inserted`` or ``updated``) and the ``row_id`` of the selected version.
    """
    table.create(spec.schema, Constraints.of(spec))
    keys = list(spec.key)
    existing_keys = table.read().selectExpr(*keys, "'updated' AS merge_action")
    valid_df, rejected_df = split_valid_invalid(staged_df, spec)
    table.rejects.replace(rejected_df)
    table.upsert(
        get_latest_versions(valid_df, keys, VERSION_ORDER).drop(
            *VERSION_ORDER, "n_versions"
        ),
        keys,
    )

    latest_versions = get_latest_versions(
        valid_df.select(*keys, *VERSION_ORDER), keys, VERSION_ORDER
    )
    merge_actions = latest_versions.join(existing_keys, keys, "left").fillna(
        "inserted", "merge_action"
    )
    return merge_actions.select(*keys, "merge_action", "row_id")
