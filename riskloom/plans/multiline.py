"""Load CSV files whose quoted fields may contain line breaks.

Spark's built-in reader processes such a file in a single task. This module reads the lines in parallel instead. A line
with an odd number of quotes opens or closes a multiline record, so a running count of these few lines identifies the
record boundaries. Line feeds in merged records are percent-encoded, so they can be parsed like any other record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    regexp_replace,
    sort_array,
    struct,
)

from riskloom.functions.columns import quoted
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import running_totals
from riskloom.operators.validation import (
    RAW_ROW,
    VALIDATION_COLUMNS,
    filter_invalid_rows,
    parse_and_validate,
    filter_valid_rows,
)
from riskloom.plans.loads import quarantine
from riskloom.schemas import TEXT, TableSpec
from riskloom.sources.deliveries import (
    PROVENANCE_COLUMNS,
    Delivery,
    assign_line_numbers,
)
from riskloom.sources.storage import materialize, short_lived_scratch
from riskloom.sources.warehouse import Table

# A stray quote would merge all lines up to the next one into a single record. Records over this limit fail the load.
MAX_RECORD_LINES = 1_000_000


def join_quoted_lines(
    lines: DataFrame, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Return one line per record, numbered by its first line, encoding ``%`` as ``%25`` and line feeds as ``%0A``.

    An unclosed quote merges no lines and leaves its own line malformed.
    """
    has_odd_quotes = (
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    boundary_lines = materialize(
        lines.where(has_odd_quotes).selectExpr(
            "file_name", "line_no", "1L AS n", "line_no AS odd_line"
        )
    )
    closing_lines = running_totals(
        boundary_lines, "line_no", ["n"], ["file_name"], ["odd_line"]
    ).where("n_below % 2 = 1")
    error_expr = "raise_error(format_string('%s has a stray quote at line %d', file_name, odd_line_below))"
    line_range_expr = f"if(line_no - odd_line_below < {max_record_lines}, sequence(odd_line_below, line_no), {error_expr})"
    line_to_record = closing_lines.selectExpr(
        "file_name",
        "odd_line_below AS first_line",
        f"explode({line_range_expr}) AS line_no",
    )

    encoded_lines = lines.withColumn(
        "line_text", expr("replace(line_text, '%', '%25')")
    )
    tagged_lines = Lookup.of(
        line_to_record, ["file_name", "line_no"], is_unique=True
    ).join(encoded_lines, "left")
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text"))).line_text, "%0A"
    )
    grouped_lines = tagged_lines.where("first_line IS NOT NULL").groupBy(
        "file_name", "first_line", "source_name"
    )
    multiline_records = grouped_lines.agg(
        record_text.alias("line_text")
    ).withColumnRenamed("first_line", "line_no")
    all_records = multiline_records.unionByName(
        tagged_lines.where("first_line IS NULL").drop("first_line")
    )
    return all_records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def load_multiline_records(input_dir: str, table: Table, spec: TableSpec) -> None:
    """Overwrite a table with all records in a source's files, preserving duplicates and quoted line breaks.

    Empty fields become null, and all other text is kept verbatim, including tokens such as ``NA``. Malformed records,
    and those with invalid or missing required values in non-text columns, overwrite ``<table>_rejects``.
    """
    text_columns = spec.columns_of(TEXT)
    decode_exprs = {
        name: f"replace(replace({quoted(name)}, '%0A', '\\n'), '%25', '%')"
        for name in [*text_columns, "line_text"]
    }
    with short_lived_scratch(table.spark):
        raw_df = table.spark.read.text(
            input_dir, lineSep="\n", recursiveFileLookup=True
        )
        lines, _ = assign_line_numbers(raw_df, input_dir, [spec.name])
        delivery = Delivery.from_lines(materialize(join_quoted_lines(lines)))
        if table.exists() and delivery.files.rows.isEmpty():
            raise FileNotFoundError(
                f"no file of {spec.name} was delivered; {table.name} is unchanged"
            )
        records = delivery.text_table(
            spec.columns, keep=["line_text"]
        ).withColumnRenamed("line_text", RAW_ROW)
        validated_df = materialize(
            parse_and_validate(
                records,
                spec.only(set(spec.columns) - set(text_columns)),
                [*PROVENANCE_COLUMNS, *text_columns],
            )
        )

        valid_df = filter_valid_rows(validated_df).selectExpr(
            *[f"{decode_exprs.get(name, name)} AS {name}" for name in spec.columns]
        )
        rejected_df = quarantine(
            delivery,
            filter_invalid_rows(validated_df).select(
                *PROVENANCE_COLUMNS, *VALIDATION_COLUMNS, RAW_ROW
            ),
        )
        rejected_df = rejected_df.withColumn(
            "line_text", expr(decode_exprs["line_text"])
        )
        table.warehouse.replace_all(
            {table.rejects.name: rejected_df, table.name: valid_df}
        )
