"""Load large files into staging in batches, so that an interrupted load can resume where it left off.

The unit of work is one batch of one file, which is committed once it appears in the batch log. One Spark job per
batch would underuse the cluster, so batches are written in fixed-size groups regardless of the delivery's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    size,
    sort_array,
)
from pyspark.sql.types import StructField, StructType

from riskloom.functions.columns import string_array
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.plans.staging import MALFORMED_TABLE
from riskloom.schemas import SCHEMAS, SOURCES, TEXT
from riskloom.sources.deliveries import FILE_NAME, LINE_NO, Delivery
from riskloom.sources.storage import materialize
from riskloom.sources.warehouse import WriteStep, Warehouse, conform_to_schema

BATCH_NO = "_batch_no"
BATCH_SIZE = 50_000
BATCHES_PER_COMMIT = 2_000
BATCH_LOG_TABLE = "staging.load_batches"

# Stores the batch size and sources of the load currently in staging.
CURRENT_LOAD_TABLE = "staging.current_load"

_BATCH_KEY = ["file_name", BATCH_NO]
_PROVENANCE_SCHEMA = f"{FILE_NAME} string, {LINE_NO} bigint, {BATCH_NO} bigint"
_MALFORMED_SCHEMA = f"{SCHEMAS['landing_lines']}, {BATCH_NO} bigint, reason string"
_BATCH_LOG_SCHEMA = """
    file_name string, batch_no bigint, source_name string,
    first_line bigint, last_line bigint, n_rows bigint, n_malformed bigint
"""


def chunked_load(
    delivery: Delivery,
    warehouse: Warehouse,
    load_id: str,
    batch_size: int = BATCH_SIZE,
    batches_per_wave: int = BATCHES_PER_COMMIT,
) -> DataFrame:
    """Stage all sources in batches of ``batch_size`` records per file, and return the batch log.

    A new ``load_id`` first truncates the staging tables of all sources, delivered or not. Rerunning with the same
    id loads the batches missing from the log, including those of newly added files. Raises ``ValueError`` if the
    batch size or the record count of a committed batch has changed.
    """
    is_resumed = warehouse[CURRENT_LOAD_TABLE].has_taken(WriteStep(load_id))
    _prepare_tables(warehouse, delivery.column_names, load_id, batch_size)
    blocks = _find_batch_starts(delivery, batch_size)
    batch_no_expr = f"first_batch + if(line_no >= next_batch_line, 1, 0) AS {BATCH_NO}"
    lines = blocks.join(
        delivery.lines.select("*", _block_start_column(batch_size))
    ).selectExpr(*delivery.lines.columns, batch_no_expr)

    pending_batches = _plan_batches(blocks.rows)
    if is_resumed:
        pending_batches = _find_pending_batches(
            pending_batches, warehouse[BATCH_LOG_TABLE].read()
        )
    for batch_group, bounds in _iter_batch_groups(
        materialize(pending_batches), batches_per_wave
    ):
        group_delivery = delivery.with_lines(
            _filter_to_batch_group(lines, batch_group, bounds)
        )
        tables = {MALFORMED_TABLE: group_delivery.malformed()}
        for source in bounds.sources:
            tables[f"staging.{source}"] = group_delivery.of_source(source).text_table(
                delivery.column_names[source], [BATCH_NO]
            )
        if is_resumed:
            tables = {
                name: _exclude_written_batches(
                    df, warehouse[name].read(), batch_group, bounds
                )
                for name, df in tables.items()
            }
        warehouse.append_all(tables)
        warehouse[BATCH_LOG_TABLE].append(
            _build_batch_log(warehouse, batch_group, bounds)
        )
    return warehouse[BATCH_LOG_TABLE].read()


def _prepare_tables(
    warehouse: Warehouse,
    source_columns: Mapping[str, Sequence[str]],
    load_id: str,
    batch_size: int,
) -> None:
    """Truncate staging for a new load, save the load settings, and create or extend each source's table."""
    load_table = warehouse[CURRENT_LOAD_TABLE]
    previous_batch_size, sources = (
        load_table.read().first() if load_table.exists() else (None, [])
    )
    if not load_table.has_taken(WriteStep(load_id)):
        if load_table.exists():
            # Prevent the previous load from resuming, but keep its source list until those tables are truncated.
            load_table.replace(load_table.read())
        for table in (
            warehouse[f"staging.{source}"]
            for source in {*SOURCES, *sources, *source_columns}
        ):
            if table.exists():
                table.truncate(
                    _extend_schema(
                        StructType.fromDDL(_PROVENANCE_SCHEMA),
                        source_columns.get(table.short_name, []),
                    )
                )
        warehouse[MALFORMED_TABLE].truncate(StructType.fromDDL(_MALFORMED_SCHEMA))
        warehouse[BATCH_LOG_TABLE].truncate(StructType.fromDDL(_BATCH_LOG_SCHEMA))
        sources = []
    elif previous_batch_size != batch_size:
        raise ValueError(
            f"load {load_id!r} was begun with batches of {previous_batch_size} records, not {batch_size}"
        )

    settings = [
        lit(batch_size).alias("batch_size"),
        string_array(sorted({*sources, *source_columns})).alias("sources"),
    ]
    load_table.replace(
        warehouse.spark.range(1, numPartitions=1).select(*settings), WriteStep(load_id)
    )
    for source, columns in source_columns.items():
        table = warehouse[f"staging.{source}"]
        table.create(_extend_schema(StructType.fromDDL(_PROVENANCE_SCHEMA), columns))
        if (extended_schema := _extend_schema(table.schema, columns)) != table.schema:
            table.replace(conform_to_schema(table.read(), extended_schema))


def _extend_schema(schema: StructType, columns: Sequence[str]) -> StructType:
    return StructType(
        [
            *schema,
            *(StructField(name, TEXT) for name in columns if name not in schema.names),
        ]
    )


def _block_start_column(batch_size: int) -> Column:
    return expr(f"line_no - pmod(line_no, {batch_size}) AS block")


def _find_batch_starts(delivery: Delivery, batch_size: int) -> Lookup:
    """Find the ``first_batch`` and the next batch's start line for each block of ``batch_size`` lines in a file.

    Empty lines aren't records, so batches can't be derived from line numbers alone. However, at most one new batch
    can start inside a block. Only line numbers are shuffled, and only block sizes pass through the window.
    """
    block_key = ["source_name", "file_name", "block"]
    line_numbers = sort_array(collect_list("line_no")).alias("line_numbers")
    blocks = (
        delivery.records()
        .groupBy("source_name", "file_name", _block_start_column(batch_size))
        .agg(line_numbers)
    )
    block_sizes = blocks.select(*block_key, size("line_numbers").alias("size"))
    n_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    batch_starts = blocks.join(
        block_sizes.withColumn("n_before", n_before), block_key
    ).selectExpr(
        *block_key,
        "size",
        f"n_before DIV {batch_size} + 1 AS first_batch",
        f"int(least(size, {batch_size} - n_before % {batch_size})) AS n_in_first",
        "get(line_numbers, n_in_first) AS next_batch_line",
        "element_at(line_numbers, -1) AS last_line",
    )
    return Lookup.of(batch_starts, block_key)


def _plan_batches(blocks: DataFrame) -> DataFrame:
    """Return one row per batch with its ``n_records`` and line number bounds."""
    batch_counts_expr = f"stack(2, first_batch, n_in_first, first_batch + 1, size - n_in_first) AS ({BATCH_NO}, n_records)"
    return (
        blocks.selectExpr("*", batch_counts_expr)
        .where("n_records > 0")
        .groupBy("source_name", *_BATCH_KEY)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("block").alias("low"),
            F.max("last_line").alias("high"),
        )
    )


def _find_pending_batches(
    planned_batches: DataFrame, batch_log: DataFrame
) -> DataFrame:
    committed_batches = batch_log.selectExpr(
        "file_name", f"batch_no AS {BATCH_NO}", "n_rows + n_malformed AS n_stored"
    )
    joined_df = planned_batches.join(committed_batches, _BATCH_KEY, "left")
    if mismatch := joined_df.where("n_stored != n_records").first():
        raise ValueError(
            f"{mismatch.file_name} has changed since its batch {mismatch[BATCH_NO]} was stored"
        )
    return joined_df.where("n_stored IS NULL").drop("n_stored")


def _iter_batch_groups(
    pending_batches: DataFrame, batches_per_wave: int
) -> Iterator[tuple[DataFrame, Row]]:
    """Yield groups of batches in file order, each with its sources and its file name and line number bounds."""
    remaining_batches = pending_batches
    while True:
        batch_group = remaining_batches.orderBy(*_BATCH_KEY).limit(batches_per_wave)
        bounds = batch_group.selectExpr(
            "sort_array(collect_set(source_name)) AS sources",
            "array(min(file_name), max(file_name)) AS file_names",
            "array(min(low), max(high)) AS line_numbers",
            f"max(struct(file_name, {BATCH_NO})).{BATCH_NO} AS last_batch",
            "count(*) AS n_batches",
        ).first()
        if bounds.n_batches:
            yield batch_group.select(*_BATCH_KEY), bounds
        if bounds.n_batches < batches_per_wave:
            return
        file_name = col("file_name")
        last_file = bounds.file_names[1]
        is_later_batch = (file_name == last_file) & (col(BATCH_NO) > bounds.last_batch)
        remaining_batches = pending_batches.where(
            (file_name > last_file) | is_later_batch
        )


def _filter_to_batch_group(
    lines: DataFrame, batch_group: DataFrame, bounds: Row
) -> DataFrame:
    """Filter lines to a batch group. Unlike the join, the range filters are pushed down to the scan."""
    lines_in_range = lines.where(
        col("file_name").between(*bounds.file_names)
        & col("line_no").between(*bounds.line_numbers)
    )
    return lines_in_range.join(broadcast(batch_group), _BATCH_KEY, "left_semi")


def _select_provenance(df: DataFrame) -> DataFrame:
    """Select the file name, line number and batch number of staged rows or malformed lines."""
    location_columns = (
        [FILE_NAME, LINE_NO] if FILE_NAME in df.columns else ["file_name", "line_no"]
    )
    return df.select(*location_columns, BATCH_NO)


def _exclude_written_batches(
    df: DataFrame, existing_df: DataFrame, batch_group: DataFrame, bounds: Row
) -> DataFrame:
    """Exclude batches that an interrupted run wrote to the table but did not record in the batch log."""
    written_batches = (
        _filter_to_batch_group(
            _select_provenance(existing_df).toDF("file_name", "line_no", BATCH_NO),
            batch_group,
            bounds,
        )
        .select(*_BATCH_KEY)
        .distinct()
    )
    join_keys = [_select_provenance(df).columns[0], BATCH_NO]
    return df.join(broadcast(written_batches.toDF(*join_keys)), join_keys, "left_anti")


def _build_batch_log(
    warehouse: Warehouse, batch_group: DataFrame, bounds: Row
) -> DataFrame:
    """Build the log entries for a batch group from the rows actually written to staging."""
    staged_dfs = [warehouse[MALFORMED_TABLE].read()]
    for source in bounds.sources:
        provenance_df = _select_provenance(warehouse[f"staging.{source}"].read()).toDF(
            "file_name", "line_no", BATCH_NO
        )
        staged_dfs.append(provenance_df.withColumn("source_name", lit(source)))
    lines = _filter_to_batch_group(union_all(staged_dfs), batch_group, bounds)
    return lines.groupBy(
        "file_name", col(BATCH_NO).alias("batch_no"), "source_name"
    ).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        count_if(col("reason").isNull()).alias("n_rows"),
        count("reason").alias("n_malformed"),
    )
