"""Queries that profile source files and load, move and export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.features.application import build_application_features
from riskloom.operators import cleaning, file_profiles, projections
from riskloom.operators.frames import union_with_label
from riskloom.operators.profiling import row_count, row_counts
from riskloom.plans import chunked, clean_layer, loads
from riskloom.queries.layout import listed_applicant, listed_attributes
from riskloom.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    SOURCES,
)
from riskloom.sources.constraints import Constraints
from riskloom.sources.deliveries import PROVENANCE_COLUMNS, Delivery
from riskloom.sources.jdbc import Database
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Table, Warehouse

APPLICANT_SOURCE = APPLICATION_TRAIN.name


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_lines(read_table(spark, data_dir, "landing_lines"))


def _read_source_delivery(
    spark: SparkSession, data_dir: str, source: str = APPLICANT_SOURCE
) -> Delivery:
    return Delivery.from_lines(
        read_table(spark, data_dir, "landing_lines").where(col("source_name") == source)
    )


def _create_applicant_table(spark: SparkSession, data_dir: str, layer: str) -> Table:
    table = Warehouse.temporary(spark)[f"{layer}.{APPLICANT_SOURCE}"]
    table.create(APPLICATION_TRAIN.schema)
    table.append(read_table(spark, data_dir, APPLICANT_SOURCE))
    return table


def _create_constrained_applicant_table(spark: SparkSession, data_dir: str) -> Table:
    """Create an applicant table with primary key, not-null and max-length constraints, and load the valid rows."""
    table = Warehouse.temporary(spark)[f"staging.{APPLICANT_SOURCE}"]
    constraints = Constraints.of(APPLICATION_TRAIN)
    table.create(APPLICATION_TRAIN.schema, constraints)
    table.append(
        read_table(spark, data_dir, APPLICANT_SOURCE).where(
            constraints.fault(table.schema).isNull()
        )
    )
    return table


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between each source file's header and the expected schema."""
    return file_profiles.detect_header_drift(_read_delivery(spark, data_dir), SOURCES)


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source header name to the lowercase column name used on load."""
    return file_profiles.get_column_name_mapping(_read_delivery(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their file, line number and reason, so they can be fixed upstream."""
    return (
        _read_delivery(spark, data_dir)
        .malformed()
        .select("file_name", "line_no", "reason", "line_text")
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file, showing type conflicts between files from the same source."""
    return file_profiles.infer_column_types(_read_delivery(spark, data_dir))


def dtype_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's columns by type: integer, floating-point or string."""
    return file_profiles.dtype_histogram(_read_delivery(spark, data_dir))


def max_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum length of each string column in the applicant files, for sizing columns."""
    return file_profiles.max_string_length(_read_source_delivery(spark, data_dir)).drop(
        "source_name"
    )


def csv_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, label, contract type, gender and income from the applicant files, with inferred types."""
    return file_profiles.scan_csv(
        _read_source_delivery(spark, data_dir),
        APPLICANT_SOURCE,
        loads.FIRST_BATCH_COLUMNS,
    )


def csv_scan_limit(
    spark: SparkSession, data_dir: str, n_records: int = 100
) -> DataFrame:
    """Preview the first ``n_records`` records of each applicant file, inferring types from that sample only."""
    sample = file_profiles.limit_records_per_file(
        _read_source_delivery(spark, data_dir), n_records
    )
    return file_profiles.scan_csv(sample, APPLICANT_SOURCE)


def smoke_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the first 100 records of each applicant file load into the typed table, reporting failure reasons."""
    return loads.smoke_load(_read_source_delivery(spark, data_dir))


def chunked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all source files in restartable batches of 50,000 records and return a per-batch report."""
    return chunked.chunked_load(
        _read_delivery(spark, data_dir),
        Warehouse.temporary(spark),
        load_id="first load",
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each source file atomically to the applicant table and return the table's rows."""
    table = Warehouse.temporary(spark)[f"clean.{APPLICANT_SOURCE}"]
    table.create(APPLICATION_TRAIN.schema.add("file_name", "string"))
    table.append(read_table(spark, data_dir, APPLICANT_SOURCE))
    loads.append_files(_read_source_delivery(spark, data_dir), table)
    return table.read().select(*listed_applicant(), "file_name")


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed table of new applicants from its schema and load it from the source files."""
    table = Warehouse.temporary(spark)[f"clean.{APPLICATION_TEST.name}"]
    loads.full_refresh(
        _read_source_delivery(spark, data_dir, APPLICATION_TEST.name),
        table,
        APPLICATION_TEST,
    )
    return table.read().select(APPLICANT_ID, *listed_attributes())


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged applications through new staging, clean and features layers and return row counts per table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.create_layers()
    staged = warehouse[f"staging.{APPLICANT_SOURCE}"]
    clean = warehouse[f"clean.{APPLICANT_SOURCE}"]
    staged.replace(read_table(spark, data_dir, "application_staged"))
    clean_layer.write_clean_table(staged.read(), APPLICATION_TRAIN, ["row_id"], clean)
    warehouse["features.application"].replace(
        build_application_features(clean.read().withColumn("dataset", lit("train")))
    )
    return row_counts({table.name: table.read() for table in warehouse.tables()})


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the records in the bureau files, dropping invalid or conflicting ones."""
    raw_df = _read_source_delivery(spark, data_dir, BUREAU.name).text_table(
        BUREAU.columns
    )
    return cleaning.clean_table(raw_df, BUREAU, PROVENANCE_COLUMNS).clean.drop(
        *PROVENANCE_COLUMNS
    )


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed clean table from staged applications, excluding rows with type or constraint violations."""
    table = Warehouse.temporary(spark)[f"clean.{APPLICANT_SOURCE}"]
    staged_df = read_table(spark, data_dir, "application_staged")
    clean_layer.write_clean_table(staged_df, APPLICATION_TRAIN, ["row_id"], table)
    return table.read().select(*listed_applicant(), "row_id")


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid staged version of each application and return the resulting applicant table."""
    table = _create_applicant_table(spark, data_dir, "clean")
    merge_actions = clean_layer.upsert_staged(
        read_table(spark, data_dir, "application_staged"), table
    )
    return (
        table.read()
        .select(*listed_applicant())
        .join(merge_actions, APPLICANT_ID, "left")
        .fillna("kept", "merge_action")
    )


def move_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers, move the applicant table to staging, and query a preview and row count by its new SQL name."""
    table = _create_applicant_table(spark, data_dir, "public")
    table.register()
    table.warehouse.create_layers()
    moved_df = spark.table(table.move_to("staging").sql_name)
    preview_df = projections.preview(moved_df, order_by=[APPLICANT_ID])
    return preview_df.select(
        *listed_applicant(), row_count(moved_df).scalar().alias("n_rows")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applicant table to the staging layer and select all rows by its layer-qualified SQL name."""
    table = _create_applicant_table(spark, data_dir, "staging")
    table.register()
    return spark.sql(f"SELECT * FROM {table.sql_name}")


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the applicant table, preserving its constraints, and reload it with the cleaned staged rows."""
    table = _create_constrained_applicant_table(spark, data_dir)
    table.truncate()
    staged_df = read_table(spark, data_dir, "application_staged")
    table.append(
        cleaning.clean_table(staged_df, APPLICATION_TRAIN, ["row_id"]).clean.drop(
            "row_id"
        )
    )
    return table.read().select(*listed_applicant())


def enforce_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged row's insert outcome under the table's constraints, after a move and again after a truncate."""
    table = _create_constrained_applicant_table(spark, data_dir).move_to("clean")

    def insert_staged_rows() -> DataFrame:
        outcomes = clean_layer.insert_staged(
            read_table(spark, data_dir, "application_staged"), table
        )
        return outcomes.withColumn("n_stored", row_count(table.read()).scalar())

    outcomes_after_move = insert_staged_rows()
    table.truncate()
    return union_with_label(
        {"moved": outcomes_after_move, "emptied": insert_staged_rows()}, "phase"
    )


def jdbc_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the applicants to a database table over JDBC and read the table back."""
    database = database or Database.from_session(spark, or_in_memory=True)
    applicants = read_table(spark, data_dir, APPLICANT_SOURCE)
    database.append(applicants, APPLICANT_SOURCE)
    lower_bound, upper_bound = applicants.agg(
        F.min(APPLICANT_ID), F.max(APPLICANT_ID)
    ).first()
    exported_df = database.read(
        spark, APPLICANT_SOURCE, APPLICANT_ID, lower_bound or 0, upper_bound or 0
    )
    return (
        projections.lowercase_columns(exported_df)
        .to(APPLICATION_TRAIN.schema)
        .select(*listed_applicant())
    )
