"""Build all warehouse layers in one run, from a directory of raw CSV files to the modelling table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.plans.clean_layer import (
    OUTCOME_COUNT_COLUMNS,
    reconcile_record_counts,
    clean_source,
    count_records,
)
from riskloom.plans.feature_layer import (
    MODELING_TABLE,
    build_feature_layer,
    clean_tables,
)
from riskloom.plans.staging import stage_sources
from riskloom.schemas import SOURCES
from riskloom.session import run_concurrently
from riskloom.sources.deliveries import Delivery
from riskloom.sources.warehouse import WriteStep, Table, Warehouse

DELIVERED_RECORDS_TABLE = "staging.delivered_records"


def build_modeling_table_from_files(input_dir: str, warehouse: Warehouse) -> Table:
    """Stage, clean and aggregate the files of all eight sources, and return the modelling table.

    Every table records the fingerprint of the input directory it was built from, so a rerun after an
    interruption skips completed layers, and a run after the files have changed rebuilds all of them.
    """
    spark = warehouse.spark
    warehouse.create_layers()
    step = WriteStep(_fingerprint(spark, input_dir))

    counts_table = warehouse[DELIVERED_RECORDS_TABLE]
    if not all(
        table.has_taken(step)
        for table in [counts_table, *(warehouse[f"staging.{name}"] for name in SOURCES)]
    ):
        delivery = Delivery.from_folder(spark, input_dir)
        stage_sources(delivery, warehouse, list(SOURCES), step)
        counts_table.replace(count_records(delivery), step)

    run_concurrently(
        spark, lambda spec: clean_source(warehouse, spec, step), SOURCES.values()
    )
    if not warehouse[MODELING_TABLE].has_taken(step):
        reconciliation_df = reconcile_record_counts(
            counts_table.read(), warehouse, list(SOURCES)
        )
        if mismatches := reconciliation_df.where(
            f"n_records != {' + '.join(OUTCOME_COUNT_COLUMNS)}"
        ).collect():
            raise RuntimeError(
                f"records were lost or repeated between the layers: {mismatches}"
            )
        build_feature_layer(clean_tables(warehouse), warehouse, step)
    return warehouse[MODELING_TABLE]


def _fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Fingerprint a directory from its file paths, sizes and modification times, without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    n_files, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{n_files} files {digest}"
