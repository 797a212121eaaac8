"""Infer table definitions from delivered files and create the tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField, StructType

from riskloom.operators.file_profiles import STORED_TYPES, derive_column_definitions
from riskloom.schemas import MAX_TEXT_LENGTH
from riskloom.sources import storage
from riskloom.sources.constraints import Constraints
from riskloom.sources.deliveries import Delivery
from riskloom.sources.warehouse import Warehouse


def create_table_statement(table_name: str, columns: Sequence[Row]) -> str:
    """Build a standard SQL CREATE TABLE statement from the rows of :func:`derive_column_definitions`."""
    lines = [
        f"    {_identifier(c.column_name)} {c.sql_type} {c.column_rule or ''}".rstrip()
        for c in columns
    ]
    return f"CREATE TABLE {_identifier(table_name)} (\n" + ",\n".join(lines) + "\n);\n"


def _identifier(name: str) -> str:
    return (
        name
        if re.fullmatch(r"[a-z_][a-z0-9_]*", name)
        else '"' + name.replace('"', '""') + '"'
    )


def create_derived_tables(
    delivery: Delivery, warehouse: Warehouse, layer: str = "clean"
) -> DataFrame:
    """Infer each source's schema from its values, create ``<layer>.<source>`` and return the column definitions.

    Existing tables are left unchanged. Each definition is also written as a CREATE TABLE statement, for
    use in a relational database, to a new numbered file in ``definitions/<source>`` under the warehouse root.
    """
    definitions_table = warehouse[f"{layer}.column_definitions"]
    definitions_table.replace(derive_column_definitions(delivery))
    definitions = sorted(
        definitions_table.read().collect(),
        key=lambda column: (column.source_name, column.ordinal),
    )
    for source, group in groupby(definitions, key=lambda column: column.source_name):
        columns = list(group)
        ddl_path = storage.next_numbered_path(
            warehouse.spark, f"{warehouse.root}/definitions/{source}"
        )
        storage.write_text(
            warehouse.spark, f"{ddl_path}.sql", create_table_statement(source, columns)
        )
        schema = StructType(
            [
                StructField(column.column_name, STORED_TYPES[column.sql_type])
                for column in columns
            ]
        )
        primary_key = [
            column.column_name
            for column in columns
            if column.column_rule == "PRIMARY KEY"
        ]
        required_columns = [
            column.column_name for column in columns if column.column_rule == "NOT NULL"
        ]
        warehouse[f"{layer}.{source}"].create(
            schema, Constraints(primary_key, required_columns, MAX_TEXT_LENGTH)
        )
    return definitions_table.read()
