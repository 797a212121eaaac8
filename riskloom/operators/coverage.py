"""Applicant coverage statistics for each history table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from riskloom.functions.columns import name_at, sum_or_zero
from riskloom.operators.frames import union_all, union_with_label
from riskloom.schemas import APPLICANT_ID, HISTORY_SPECS


def _count_rows_per_applicant(
    histories: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    if table_name != "bureau_balance":
        return histories[table_name].groupBy(APPLICANT_ID).agg(count("*").alias("size"))
    credit_to_applicant = (
        histories["bureau"]
        .select("credit_id", APPLICANT_ID)
        .dropDuplicates(["credit_id"])
    )
    credit_counts = histories[table_name].groupBy("credit_id").count()
    return (
        credit_counts.join(credit_to_applicant, "credit_id")
        .groupBy(APPLICANT_ID)
        .agg(F.sum("count").alias("size"))
    )


def history_coverage(
    datasets: Mapping[str, DataFrame], histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Count applicants with history and their total, max and median rows, per dataset and history table.

    The median is exact and counts applicants without history as 0. It is computed from a histogram of
    per-applicant row counts, which has fewer than sqrt(2 * n) entries for a table of n rows.
    """
    tables = list(HISTORY_SPECS)
    counts = union_with_label(
        {
            i: _count_rows_per_applicant(histories, name)
            for i, name in enumerate(tables)
        },
        "position",
    )
    applicants = union_with_label(
        {name: df.select(APPLICANT_ID) for name, df in datasets.items()}, "dataset"
    )
    covered = (
        counts.join(applicants, APPLICANT_ID)
        .groupBy("dataset", "position", "size")
        .agg(count("*").alias("n"))
    )
    totals = union_with_label(
        {name: df.agg(count("*").alias("total")) for name, df in datasets.items()},
        "dataset",
    )
    totals_per_table = totals.withColumn(
        "position", explode(sequence(lit(0), lit(len(tables) - 1)))
    )

    # In descending order of row count, applicants without history rank last and contribute 0 to the median.
    window = Window.partitionBy("dataset", "position")
    histogram = union_all([covered, totals_per_table]).withColumns(
        {
            "total": F.max("total").over(window),
            "n_above": F.sum("n").over(window.orderBy(desc("size"))) - col("n"),
        }
    )
    middle_counts = [
        sum_or_zero(
            when(expr(f"{rank} BETWEEN n_above AND n_above + n - 1"), col("size"))
        )
        for rank in ("(total - 1) DIV 2", "total DIV 2")
    ]
    has_applicants = F.max("total") > 0
    coverage = histogram.groupBy("dataset", "position").agg(
        F.max("total").alias("n_applicants"),
        sum_or_zero("n").alias("n_with_history"),
        sum_or_zero(col("n") * col("size")).alias("n_rows"),
        when(has_applicants, coalesce(F.max("size"), lit(0))).alias("max_rows"),
        when(has_applicants, (middle_counts[0] + middle_counts[1]) / 2).alias(
            "median_rows"
        ),
    )
    return coverage.withColumn("position", name_at(tables)).withColumnRenamed(
        "position", "table_name"
    )
