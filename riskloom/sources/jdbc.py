"""Appends, full refreshes and partitioned reads of relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from riskloom.schemas import TEXT, TableSpec
from riskloom.session import is_local

SETTINGS_PREFIX = "spark.riskloom.jdbc."


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds Spark JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 5000

    @classmethod
    def from_session(cls, spark: SparkSession, or_in_memory: bool = False) -> Database:
        """The database that ``spark.riskloom.jdbc.url`` names; other settings there become options.

        With ``or_in_memory``, a local session that names none gets an empty one inside its own process.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if or_in_memory and is_local(spark):
            return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )

    def append(self, df: DataFrame, table: str) -> int:
        """Append by column name, creating the table if needed, and return the number of rows written.

        Each write task commits independently, so a task retried after its commit would insert duplicates.
        To detect this, the table is counted before and after, and any mismatch with the input raises an error.
        """
        spark = df.sparkSession
        self._write(df.limit(0), table)
        n_before = self.count(spark, table)
        self._write(df, table)
        n_added = self.count(spark, table) - n_before
        n_rows = df.count()
        if n_added != n_rows:
            raise RuntimeError(
                f"sent {n_rows} rows to {table}, but it grew by {n_added}"
            )
        return n_rows

    def refresh(self, df: DataFrame, table: str, spec: TableSpec) -> int:
        """Atomically replace all rows of a table and return the number of rows written.

        Rows are first written to a staging table and counted. A single transaction then replaces the target's rows,
        preserving its definition. If the target doesn't exist, it is created with the constraints in ``spec``.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        quote = (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier
        )
        types = {quote(name): self._sql_type(spec, name) for name in spec.columns}
        required = set(map(quote, [*spec.key, *spec.required]))
        primary_key = ", ".join(map(quote, spec.key))
        column_defs = [
            f"{name} {sql_type}{' NOT NULL' * (name in required)}"
            for name, sql_type in types.items()
        ]
        select_list = ", ".join(
            f"CAST({name} AS {sql_type})" for name, sql_type in types.items()
        )

        self._write(df.limit(0), staging_table)
        try:
            n_rows = self.append(df, staging_table)
            is_new_table = not self._has_table(spark, table)
            with self._transaction(spark) as statement:
                if is_new_table:
                    statement.execute(
                        f"CREATE TABLE {table} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"
                    )
                statement.execute(f"DELETE FROM {table}")
                insert_sql = f"INSERT INTO {table} ({', '.join(types)}) SELECT {select_list} FROM {staging_table}"
                if (n_inserted := statement.executeLargeUpdate(insert_sql)) != n_rows:
                    raise RuntimeError(
                        f"sent {n_rows} rows to {table}, but it took {n_inserted}"
                    )
        finally:
            with self._transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")
        return n_rows

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        query = f"SELECT CAST(COUNT(*) AS DECIMAL(19)) AS n_rows FROM {table}"
        return int(self._reader(spark).option("query", query).load().first()[0])

    def read(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read a table partitioned on its numeric ``key``. The bounds only control partitioning, not filtering."""
        partitioning = {
            "partitionColumn": key,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return (
            self._reader(spark)
            .options(dbtable=table, numPartitions=self.max_connections, **partitioning)
            .load()
        )

    def _sql_type(self, spec: TableSpec, name: str) -> str:
        if spec.types[name] != TEXT:
            return spec.types[name].simpleString().upper().removesuffix("_NTZ")
        if spec.max_text_length is None:
            raise ValueError(f"{spec.name} sets no limit for the text in {name}")
        # Derby counts a character outside the Basic Multilingual Plane as two characters.
        return f"VARCHAR({spec.max_text_length * (2 if self.url.startswith('jdbc:derby:') else 1)})"

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            getattr(spark._jvm, "java.sql.DriverManager").getConnection(
                self.url, properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            with self._transaction(spark) as statement:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=self.batch_size)
            .options(**self.options)
        )

    def _write(self, df: DataFrame, table: str) -> None:
        write_options = {
            "batchsize": self.batch_size,
            "numPartitions": self.max_connections,
        }
        writer = (
            df.write.format("jdbc")
            .options(url=self.url, dbtable=table, **write_options)
            .options(**self.options)
        )
        writer.mode("append").save()
