"""Staging layer: load all source values as strings so that invalid values cannot fail a load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import quoted, sql_array, sql_text
from riskloom.operators.frames import sum_measures, union_all
from riskloom.schemas import SOURCES
from riskloom.sources.deliveries import Delivery
from riskloom.sources.warehouse import WriteStep, Table, Warehouse

MALFORMED_TABLE = "staging.malformed_records"


def stage_sources(
    delivery: Delivery,
    warehouse: Warehouse,
    sources: Sequence[str],
    step: WriteStep | None = None,
) -> None:
    """Overwrite each ``staging.<source>`` with its parsed records and replace its rows in :data:`MALFORMED_TABLE`.

    A staging table contains the union of the columns in the source's file headers.
    """
    is_restaged = col("source_name").isin(list(sources))
    malformed_dfs = [delivery.malformed().where(is_restaged)]
    if warehouse[MALFORMED_TABLE].exists():
        malformed_dfs.append(warehouse[MALFORMED_TABLE].read().where(~is_restaged))
    tables = {
        f"staging.{source}": delivery.of_source(source).text_table(
            delivery.column_names.get(source, [])
        )
        for source in sources
    }
    warehouse.replace_all({**tables, MALFORMED_TABLE: union_all(malformed_dfs)}, step)


def stage_as_text(delivery: Delivery, warehouse: Warehouse, source: str) -> Table:
    """Load one source's files into a single table of raw strings, even if their headers differ."""
    stage_sources(delivery, warehouse, [source])
    return warehouse[f"staging.{source}"]


def stage_all_tables(
    delivery: Delivery, warehouse: Warehouse, sources: Iterable[str] = SOURCES
) -> DataFrame:
    """Stage each listed source that has at least one file and return staging statistics per source."""
    warehouse.create_layers(["staging"])
    delivered_sources = [
        source for source in sources if source in delivery.column_names
    ]
    stage_sources(delivery, warehouse, delivered_sources)

    metric_dfs = [
        delivery.files.rows.selectExpr("source_name", "1 AS n_files"),
        delivery.file_columns()
        .select("source_name", "column_name")
        .distinct()
        .withColumn("n_columns", lit(1)),
        warehouse[MALFORMED_TABLE].read().selectExpr("source_name", "1 AS n_malformed"),
        *[
            _count_non_nulls_per_row(warehouse, source, delivery.column_names[source])
            for source in delivered_sources
        ],
    ]
    report = sum_measures(
        metric_dfs,
        "source_name",
        ["n_files", "n_columns", "n_rows", "n_malformed", "n_values", "n_chars"],
    )
    return report.where(col("source_name").isin(delivered_sources))


def _count_non_nulls_per_row(
    warehouse: Warehouse, source: str, columns: Sequence[str]
) -> DataFrame:
    staged_df = warehouse[f"staging.{source}"].read()
    return staged_df.selectExpr(
        f"array_compact({sql_array(map(quoted, columns))}) AS present"
    ).selectExpr(
        f"{sql_text(source)} AS source_name",
        "1 AS n_rows",
        "size(present) AS n_values",
        "length(array_join(present, '')) AS n_chars",
    )
