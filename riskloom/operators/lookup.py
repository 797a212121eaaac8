"""Join a large, possibly skewed fact table to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.sources.storage import materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

# Minimum fraction of rows for a key to count as hot. There can be at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.001

# Size of the Bloom filter on the lookup keys, in 64-bit words. Each word is broadcast as one row.
FILTER_WORDS = 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose measured size determines the join strategy.

    A small lookup table is broadcast, so the fact table isn't shuffled. Otherwise both sides are shuffled,
    and hot keys are salted to spread their rows across all partitions. Set ``is_unique`` when the join key
    is unique in the fact table; this rules out skew, so hot key detection is skipped.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool
    is_unique: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, join_keys: Sequence[str], is_unique: bool = False
    ) -> Lookup:
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        materialized_df, n_bytes = materialize_and_measure(df)
        return cls(
            materialized_df, list(join_keys), n_bytes <= broadcast_limit, is_unique
        )

    def select(self, *expressions: str) -> Lookup:
        """Select the join keys plus SQL ``expressions``, which shouldn't be much wider than the measured columns."""
        return replace(self, rows=self.rows.selectExpr(*self.keys, *expressions))

    def where(self, condition: Column | str) -> Lookup:
        return replace(self, rows=self.rows.where(condition))

    def join(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``fact_df`` to the lookup table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        if self.is_unique:
            candidates_df = (
                self._may_match(fact_df) if how in ("inner", "left_semi") else fact_df
            )
            return candidates_df.join(self.rows.hint("merge"), self.keys, how)

        key_hash = xxhash64(*self.keys)
        hot_hashes = (
            fact_df.select(key_hash.alias("hash"))
            .freqItems(["hash"], HOT_KEY_SHARE)
            .first()[0]
        )
        is_hot = key_hash.isin(hot_hashes)
        n_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = fact_df.withColumn(
            "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
        )
        max_salt = when(is_hot, n_salts - 1).otherwise(0)
        replicated_df = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _may_match(self, fact_df: DataFrame) -> DataFrame:
        """Apply a Bloom filter on the lookup keys to drop most unmatched fact rows before the shuffle."""
        key_hash = xxhash64(*self.keys)
        word_index = pmod(shiftright(key_hash, 32), FILTER_WORDS)
        bit_positions = [
            pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
        ]
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [call_function("shiftleft", expr("1L"), n) for n in bit_positions],
        )
        bloom_filter_df = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return fact_df.join(broadcast(bloom_filter_df), might_contain, "left_semi")
