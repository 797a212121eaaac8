"""A layered warehouse of Parquet tables with atomic writes.

Overwriting a plain Parquet table loses data if the job fails. Instead, Spark writes every change to a new
folder, then commits a small version file listing the folders that make up the table. Files are never
deleted or overwritten. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom.functions.columns import quoted
from riskloom.operators.frames import union_all
from riskloom.session import run_concurrently
from riskloom.sources import storage
from riskloom.sources.constraints import Constraints

LAYERS = ("staging", "clean", "features")

# Upserts are stored as separate segments and merged on read. This many segments of the same level are merged
# into one, which keeps the segment count logarithmic. Only compaction rewrites the base data.
UPSERTS_PER_MERGE = 8


class WriteStep(NamedTuple):
    """Idempotency key for a write of a restartable job. A table skips steps up to the job's last committed one."""

    job: str
    number: int = 0


class _WriteSegment(NamedTuple):
    """Consecutive writes: appends in numbered subfolders, or upserts on ``keys`` merged into one subfolder."""

    folder: str
    n_writes: int
    keys: list[str]


@dataclass(frozen=True)
class _TableVersion:
    types: dict
    constraints: dict = field(default_factory=dict)
    parts: list[_WriteSegment] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    @classmethod
    def empty(
        cls, schema: StructType, constraints: Constraints = Constraints()
    ) -> _TableVersion:
        return cls(
            {
                column.name: column.dataType.jsonValue()
                for column in schema.toNullable()
            },
            asdict(constraints),
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(
            {
                "fields": [
                    {"name": name, "type": dtype} for name, dtype in self.types.items()
                ]
            }
        )

    def after(self, step: WriteStep | None) -> _TableVersion:
        return replace(self, steps=self.steps | dict([step])) if step else self


class Warehouse:
    """A collection of tables under one root folder, addressed as ``layer.table``.

    ``catalog_prefix`` is prepended to the layer names in Spark's catalog, so that several warehouses can be
    queried with SQL in one session.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.catalog_prefix = catalog_prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space that lasts for the lifetime of the application."""
        return cls(
            spark,
            storage.create_scratch_folder(spark),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self, name)

    def create_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create the folder and catalog schema for each layer that doesn't exist yet."""
        for layer in layers:
            schema = quoted(self.catalog_prefix + layer)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder",
                {"folder": f"{self.root}/{layer}"},
            )

    def tables(self) -> list[Table]:
        """List the tables in all layers."""

        def list_dir(folder: str) -> list[str]:
            return [
                name
                for name in storage.list_names(self.spark, folder)
                if name.isidentifier()
            ]

        candidates = [
            self[f"{layer}.{name}"]
            for layer in list_dir(self.root)
            for name in list_dir(f"{self.root}/{layer}")
        ]
        return [table for table in candidates if table.exists()]

    def replace_all(
        self, tables: Mapping[str, DataFrame], step: WriteStep | None = None
    ) -> None:
        """Run :meth:`Table.replace` on several tables, committing in the given order once all data is written."""
        self._change_all(Table._replaced_by, tables, step)

    def append_all(
        self, tables: Mapping[str, DataFrame], step: WriteStep | None = None
    ) -> None:
        """Run :meth:`Table.append` on several tables, committing in the given order once all data is written."""
        self._change_all(Table._extended_by, tables, step)

    def _change_all(
        self,
        stage_write: Callable[[Table, DataFrame], _TableVersion],
        tables: Mapping[str, DataFrame],
        step: WriteStep | None,
    ) -> None:
        pending = [self[name] for name in tables if not self[name].has_taken(step)]
        version_numbers = [table._version_number() for table in pending]
        new_versions = run_concurrently(
            self.spark, lambda table: stage_write(table, tables[table.name]), pending
        )
        for table, number, version in zip(pending, version_numbers, new_versions):
            table._publish(number + 1, version.after(step))


class Table:
    """A versioned table in a :class:`Warehouse`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.layer, _, self.short_name = name.partition(".")
        if not (self.layer.isidentifier() and self.short_name.isidentifier()):
            raise ValueError(
                f"expected a table name of the form layer.table, got {name!r}"
            )
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.sql_name = (
            f"{quoted(warehouse.catalog_prefix + self.layer)}.{quoted(self.short_name)}"
        )

    @property
    def rejects(self) -> Table:
        """The companion table that holds rejected rows."""
        return self.warehouse[f"{self.name}_rejects"]

    @property
    def schema(self) -> StructType:
        return self._existing().schema

    @property
    def constraints(self) -> Constraints:
        """The constraints enforced on every write. They are kept when the table is moved, truncated or replaced."""
        return (
            Constraints(**version.constraints)
            if (version := self._current())
            else Constraints()
        )

    @property
    def steps(self) -> dict[str, int]:
        """The last step committed by each job since the table was last truncated or replaced."""
        return version.steps if (version := self._current()) else {}

    def exists(self) -> bool:
        return self._current() is not None

    def has_taken(self, step: WriteStep | None) -> bool:
        return step is not None and self.steps.get(step.job, -1) >= step.number

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return a snapshot of the table; later writes don't affect the result.

        ``key_filter`` may filter on key columns only. It is pushed down to the scans, before upserts are merged.
        """
        version = self._existing()
        df = None
        for keys, segments in groupby(version.parts, key=lambda segment: segment.keys):
            if keys:
                upserts_df = _latest_per_key(
                    [
                        key_filter(self._scan(version, [segment]))
                        for segment in segments
                    ],
                    keys,
                )
                df = upserts_df.unionByName(df.join(upserts_df, keys, "left_anti"))
            else:
                appended_df = key_filter(self._scan(version, list(segments)))
                df = appended_df if df is None else df.union(appended_df)
        return self._scan(version, []) if df is None else df

    def create(
        self, schema: StructType, constraints: Constraints = Constraints()
    ) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._publish(
                self._version_number() + 1, _TableVersion.empty(schema, constraints)
            )

    def truncate(
        self, schema: StructType | None = None, step: WriteStep | None = None
    ) -> None:
        """Remove all rows. Passing ``schema`` also replaces the schema and drops the constraints."""
        if not self.has_taken(step):
            empty_version = (
                _TableVersion.empty(self.schema, self.constraints)
                if schema is None
                else _TableVersion.empty(schema)
            )
            self._publish(self._version_number() + 1, empty_version.after(step))

    def replace(self, rows: DataFrame, step: WriteStep | None = None) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        self.warehouse.replace_all({self.name: rows}, step)

    def append(self, rows: DataFrame, step: WriteStep | None = None) -> None:
        """Append rows by column name without rewriting existing data, creating the table if needed."""
        self.warehouse.append_all({self.name: rows}, step)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], step: WriteStep | None = None
    ) -> None:
        """Insert rows, or replace existing rows with matching keys, writing only the changed rows.

        The keys must be unique and non-null in ``rows``. The table is created if it doesn't exist.
        """
        self.warehouse._change_all(
            lambda table, df: table._merged_with(df, list(keys)),
            {self.name: rows},
            step,
        )

    def compact(self) -> None:
        """Rewrite the table into one folder to speed up reads after many small writes."""
        self._publish(
            self._version_number() + 1,
            replace(self._existing(), parts=[self._write(self.read())]),
        )

    def move_to(self, layer: str) -> Table:
        """Move the table to another layer without copying data. The old name is dropped last."""
        version = self._existing()
        target = self.warehouse[f"{layer}.{self.short_name}"]
        if layer == self.layer or target._current() not in (None, version):
            raise FileExistsError(f"table {target.name} exists already")
        target._publish(target._version_number() + 1, version)
        target.register()
        self._publish(self._version_number() + 1, None)
        self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")
        return target

    def register(self) -> None:
        """Register the current snapshot as a SQL view named :attr:`sql_name`."""
        version = self._existing()
        columns = ", ".join(map(quoted, version.schema.names))
        null_exprs = [
            f"CAST(NULL AS {col.dataType.simpleString()}) AS {quoted(col.name)}"
            for col in version.schema
        ]
        query = f"SELECT {', '.join(null_exprs)} WHERE false"
        for segment in version.parts:
            subfolders = ",".join(map(str, _subfolder_indices(segment)))
            scan = f"parquet.{quoted(self._path(segment.folder + '/{' + subfolders + '}'))}"
            if segment.keys:
                query = f"SELECT {columns} FROM ({query}) ANTI JOIN {scan} USING ({', '.join(map(quoted, segment.keys))})"
            query = f"{query} UNION ALL SELECT * FROM {scan}"
        self.warehouse.create_layers([self.layer])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")

    def _replaced_by(self, rows: DataFrame) -> _TableVersion:
        version = replace(
            _TableVersion.empty(rows.schema, self.constraints),
            parts=[self._write(rows)],
        )
        if constraints := self.constraints:
            constraints.check(self._scan(version, version.parts))
        return version

    def _extended_by(self, rows: DataFrame) -> _TableVersion:
        version = self._current() or _TableVersion.empty(rows.schema)
        segment = self._write(
            conform_to_schema(rows, version.schema), *version.parts[-1:]
        )
        if constraints := self.constraints:
            constraints.check(
                self._last_write(version, segment),
                self.read() if version.parts else None,
            )
        return replace(
            version,
            parts=[
                *(other for other in version.parts if other.folder != segment.folder),
                segment,
            ],
        )

    def _merged_with(self, rows: DataFrame, keys: list[str]) -> _TableVersion:
        version = self._current()
        if version is None or not version.parts:
            return self._extended_by(rows)
        prior_segments, segment = version.parts, self._write(
            conform_to_schema(rows, version.schema)
        )._replace(keys=keys)
        if constraints := self.constraints:
            written_df = self._last_write(version, segment)
            unchanged_df = (
                None
                if constraints.key == keys
                else self.read().join(written_df, keys, "left_anti")
            )
            constraints.check(written_df, unchanged_df)

        n_prior = UPSERTS_PER_MERGE - 1
        while [other[1:] for other in prior_segments[-n_prior:]] == [
            segment[1:]
        ] * n_prior:
            merged_df = _latest_per_key(
                [
                    self._scan(version, [seg])
                    for seg in [*prior_segments[-n_prior:], segment]
                ],
                keys,
            )
            segment = _WriteSegment(
                self._write(merged_df).folder,
                segment.n_writes * UPSERTS_PER_MERGE,
                keys,
            )
            prior_segments = prior_segments[:-n_prior]
        return replace(version, parts=[*prior_segments, segment])

    def _path(self, folder: str) -> str:
        return f"{self.warehouse.root}/{folder}"

    def _scan(
        self, version: _TableVersion, parts: Sequence[_WriteSegment]
    ) -> DataFrame:
        paths = [
            self._path(f"{segment.folder}/{index}")
            for segment in parts
            for index in _subfolder_indices(segment)
        ]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _last_write(self, version: _TableVersion, segment: _WriteSegment) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(
            self._path(f"{segment.folder}/{_subfolder_indices(segment)[-1]}")
        )

    def _write(
        self, rows: DataFrame, segment: _WriteSegment | None = None
    ) -> _WriteSegment:
        """Write rows as the next append to ``segment``, or to a new segment if a failed write left that path behind."""
        if (
            segment is None
            or segment.keys
            or storage.exists(
                self.spark, self._path(f"{segment.folder}/{segment.n_writes}")
            )
        ):
            segment = _WriteSegment(
                f"{self.layer}/{self.short_name}/{uuid.uuid4().hex}", 0, []
            )
        rows.write.parquet(self._path(f"{segment.folder}/{segment.n_writes}"))
        return segment._replace(n_writes=segment.n_writes + 1)

    def _version_file(self, number: int) -> str:
        return self._path(
            f"{self.layer}/{self.short_name}/_versions/{number:012d}.json"
        )

    def _version_number(self) -> int:
        """Find the latest version (numbered from 1) by exponential search, to avoid listing a stream's many commits."""

        def is_unused(number: int) -> bool:
            return not storage.exists(self.spark, self._version_file(number))

        upper_bound = next(filter(is_unused, (2**power for power in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _current(self) -> _TableVersion | None:
        """Return the latest version, or ``None`` if the table was never created or has been moved."""
        if number := self._version_number():
            metadata = json.loads(
                storage.read_text(self.spark, self._version_file(number))
            )
            return metadata and _TableVersion(
                **metadata
                | {"parts": list(map(_WriteSegment._make, metadata["parts"]))}
            )
        return None

    def _existing(self) -> _TableVersion:
        if version := self._current():
            return version
        raise LookupError(f"table {self.name} doesn't exist")

    def _publish(self, number: int, version: _TableVersion | None) -> None:
        """Commit a version file. Fails if another writer has already committed this version number."""
        storage.write_text(
            self.spark,
            self._version_file(number),
            json.dumps(version and asdict(version)),
        )


def _subfolder_indices(segment: _WriteSegment) -> range:
    return range(1 if segment.keys else segment.n_writes)


def _latest_per_key(upserts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the most recently upserted row for each key. A window partition has at most one row per upsert."""
    if len(upserts) == 1:
        return upserts[0]
    indexed_df = union_all(
        df.withColumn("_upsert", lit(index)) for index, df in enumerate(upserts)
    )
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("_upsert")))
    return (
        indexed_df.withColumn("_upsert", recency_rank)
        .where("_upsert = 1")
        .drop("_upsert")
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` with ``schema`` by column name. Missing columns become null; unknown columns raise an error."""
    if rows.schema.toNullable() == schema.toNullable():
        return rows
    input_columns = {name.lower() for name in rows.columns}
    if unknown_columns := input_columns - {name.lower() for name in schema.names}:
        raise ValueError(f"the table has no column {sorted(unknown_columns)}")
    return rows.to(schema.toNullable())
