"""Helpers for building small test inputs. All rows and files created with them are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from riskloom.schemas import SCHEMAS
from riskloom.sources import storage
from riskloom.sources.deliveries import Delivery


def make_arrow_table(
    schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` may be a table name."""
    schema = SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def row_to_dict(row: Sequence | Mapping) -> dict:
        pairs = (
            row.items()
            if isinstance(row, Mapping)
            else zip(schema.names, row, strict=True)
        )
        return {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in pairs
        }

    return pa.Table.from_pylist(list(map(row_to_dict, rows)), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as :func:`make_arrow_table`."""
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(
        table, SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    )


def make_delivery(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> Delivery:
    """Build a delivery from a mapping of file names (``<source>_<suffix>``) to their lines."""
    rows = [
        (name, line_no, name.rpartition("_")[0], line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return Delivery.from_lines(make_df(spark, "landing_lines", rows).coalesce(2))


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@contextmanager
def stopped_at_commit(
    table_name: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or just ``after``) the job's ``number``-th commit to the table."""
    original_write_text = storage.write_text
    commit_counter = count(1)

    def write_or_fail(spark: SparkSession, location: str, text: str) -> None:
        should_fail = (
            f"/{table_name.replace('.', '/')}/_versions/" in location
            and next(commit_counter) == number
        )
        if after or not should_fail:
            original_write_text(spark, location, text)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(storage, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
