"""Constraints stored with a warehouse table's definition and validated here, since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, format_string
from pyspark.sql.types import StructType

from riskloom.functions.columns import quoted, sql_text
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.schemas import TEXT, TableSpec


class ConstraintViolation(ValueError):
    """Raised to reject an entire write when any of its rows violates a table constraint."""


@dataclass(frozen=True)
class Constraints:
    """A unique ``key``, other ``required`` (non-null) columns, and a maximum text length excluding trailing spaces."""

    key: Sequence[str] = ()
    required: Sequence[str] = ()
    max_text_length: int | None = None

    @classmethod
    def of(cls, spec: TableSpec) -> Constraints:
        return cls(
            spec.key if spec.unique_key else (), spec.required, spec.max_text_length
        )

    def __bool__(self) -> bool:
        return bool(self.key or self.required or self.max_text_length)

    def spec(self, name: str, schema: StructType) -> TableSpec:
        """Build the spec used to cast and validate raw text for a table with these constraints."""
        types = {column.name: column.dataType for column in schema}
        required = tuple(dict.fromkeys([*self.key, *self.required]))
        return TableSpec(
            name,
            types,
            tuple(self.key),
            required,
            self.max_text_length,
            unique_key=bool(self.key),
        )

    def fault(self, schema: StructType) -> Column:
        """Return a column describing a typed row's first row-level violation, or null if it has none."""
        spec = self.spec("", schema)
        limit = self.max_text_length
        checks = {
            f"{quoted(name)} IS NULL": f"{name} is null" for name in spec.required
        }
        for name in spec.columns_of(TEXT) if limit else ():
            too_long = f"octet_length({quoted(name)}) > {limit} AND length(rtrim({quoted(name)})) > {limit}"
            checks[too_long] = f"{name} has more than {limit} characters"
        violation_exprs = [
            f"if({condition}, {sql_text(message)}, NULL)"
            for condition, message in checks.items()
        ]
        return expr(f"coalesce({', '.join([*violation_exprs, 'string(NULL)'])})")

    def taken_keys(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys of ``df`` that are duplicated within it or already present in ``existing_df``."""
        key = list(map(quoted, self.key))
        key_counts = df.groupBy(*key).agg(count("*").alias("_n_rows"))
        if existing_df is None:
            return key_counts.where("_n_rows > 1").select(*key)
        new_keys = Lookup.of(key_counts, self.key, is_unique=True)
        return (
            new_keys.rows.where("_n_rows > 1")
            .select(*key)
            .union(new_keys.join(existing_df.select(*key), "left_semi"))
        )

    def check(self, df: DataFrame, existing_df: DataFrame | None = None) -> None:
        """Raise if appending ``df`` to ``existing_df`` would violate a constraint. Existing keys must be unique.

        Only the new keys are shuffled. They are used to filter the existing keys during the scan.
        """
        violations = [df.select(self.fault(df.schema).alias("fault")).dropna()]
        if key := list(map(quoted, self.key)):
            duplicates = self.taken_keys(df, existing_df)
            violations.append(
                duplicates.select(
                    format_string("key %s is taken", concat_ws(", ", *key)).alias(
                        "fault"
                    )
                )
            )
        if message := union_all(violations).agg(F.min("fault")).first()[0]:
            raise ConstraintViolation(message)
