"""Test raw text parsing and validation against Python's decimal and csv modules. Edge cases are synthetic."""

from __future__ import annotations

import csv
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest

from riskloom.functions import csv_lines, values
from riskloom.functions.columns import sql_text
from riskloom.operators.validation import validate_with_typed_keys, parse_and_validate
from riskloom.schemas import BIGINT, DECIMAL, SMALLINT, TEXT, TIMESTAMP, TableSpec
from tests.building import make_df
from tests.comparing import assert_same_rows

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)

EDGE_CASES = [
    *"7 007 7.0 7. 1e0 +1E3 70e-1 75e-1 -.5 1.5 0.0005 -0.0025 0.00029 0.00049999999999999999999999999999999".split(),
    *"32767 32768 -32768 -32769 9223372036854775807 9223372036854775808 -9223372036854775808.0".split(),
    *"9999999999.9995 99999999999.9994 99999999999.9995 -99999999999.9995 1e11 1e30 1e400 0e999 1e-999999999".split(),
    *"inf Infinity 12d 1f 0x10 1,250.00 1,2 . - + e1 1e 1e+ --1 1.2.3 1_000 １２ ٣ true".split(),
    *[
        " 7 ",
        " ",
        "7\n",
        "\t7",
        "7\x00",
        "1 2",
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
        "0" * 50 + "1",
        None,
    ],
    *values.MISSING_TOKENS,
]


def parse_exact_value(text: str | None, data_type) -> Decimal | int | None:
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return None
    number = Decimal(text)
    if number.copy_abs() > 10**20:
        return None
    if data_type == DECIMAL:
        rounded = number.quantize(Decimal("0.001"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**11 else None
    limit = 2**63 if data_type == BIGINT else 2**15
    return int(number) if number == int(number) and -limit <= number < limit else None


def make_text_df(spark, texts):
    """Build a text DataFrame, repartitioned so expressions use codegen instead of being constant-folded."""
    return make_df(spark, "text string", [(text,) for text in texts]).repartition(2)


def evaluate_sql_expr(spark, sql_expr: str, texts) -> dict:
    return dict(make_text_df(spark, texts).selectExpr("text", sql_expr).collect())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("0001459.-+e ", k=rng.randint(1, 8))) for _ in range(3000)
    ]
    return list({*EDGE_CASES, *random_texts})


@pytest.mark.parametrize(
    "data_type", [BIGINT, SMALLINT, DECIMAL], ids=lambda dtype: dtype.simpleString()
)
def test_numeric_parsing_matches_python_decimal_for_values_and_rows(
    spark, texts, data_type
):
    expected = {text: parse_exact_value(text, data_type) for text in texts}
    assert (
        evaluate_sql_expr(spark, values.parse_value("text", data_type), texts)
        == expected
    )

    df = make_text_df(spark, texts)
    spec = TableSpec("t", {"a": data_type, "b": data_type})
    for row in parse_and_validate(
        df.selectExpr("text", "text AS a", "'1' AS b"), spec, ["text"]
    ).collect():
        is_uncastable = expected[row.text] is None and row.text not in (
            None,
            *values.MISSING_TOKENS,
        )
        assert (row.a, row.b, row.bad_columns) == (
            expected[row.text],
            1,
            ["a"] if is_uncastable else None,
        ), row.text


def test_missing_tokens_are_case_and_whitespace_sensitive(spark):
    expected = dict.fromkeys([None, "", "NA", "null", "NaN", "None"], True)
    expected |= dict.fromkeys(["NAME", "na", " NA", " "], False)
    assert evaluate_sql_expr(spark, values.is_missing("text"), expected) == expected


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate_sql_expr(spark, values.parse_value("text", TIMESTAMP), expected)
        == expected
    )


def test_max_length_counts_code_points_and_truncates_only_trailing_spaces(spark):
    expected = {
        "abc": "abc",
        "abcd": None,
        "a    ": "a  ",
        " abc": None,
        "😀😀😀": "😀😀😀",
        "NA": None,
    }
    assert (
        evaluate_sql_expr(
            spark, values.parse_value("text", TEXT, max_text_length=3), expected
        )
        == expected
    )


def test_round_half_even_matches_numpy(spark):
    amounts = ["0.125", "1.015", "2.675", "-0.375", "135000.005"]
    assert evaluate_sql_expr(spark, values.round_half_even("text"), amounts) == {
        a: np.round(float(a), 2) for a in amounts
    }


def test_validation_reports_first_reason_and_all_invalid_columns(spark):
    column_types = {"id": BIGINT, "note": TEXT, "at": TIMESTAMP, "amount": DECIMAL}
    spec = TableSpec(
        "t", column_types, key=("id",), required=("id",), max_text_length=2
    )
    rows = [
        ("1", "ok", None, "NA"),
        ("NA", "long", None, "x"),
        ("3", "long", "x", "x"),
        ("4", "long", "x", "1"),
    ]
    staged_df = make_df(
        spark,
        "id string, note string, at string, amount string",
        [*rows, ("5.0", "long", None, "1")],
    )
    expected = [
        (1, None, None),
        (None, "missing_required", ["id", "note", "amount"]),
        (3, "bad_number", ["note", "at", "amount"]),
        (4, "bad_timestamp", ["note", "at"]),
        (5, "too_long", ["note"]),
    ]
    assert_same_rows(
        parse_and_validate(staged_df, spec).select("id", "reason", "bad_columns"),
        expected,
    )
    assert_same_rows(validate_with_typed_keys(staged_df, spec), expected)


def test_field_splitting_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    valid_line_pattern = re.compile(r'(("([^"]|"")*"|[^",]*),)+')
    fields = {
        line: next(csv.reader([line]))
        for line in lines
        if valid_line_pattern.fullmatch(line + ",")
    }

    field_counts = {line: len(fields[line]) if line in fields else -1 for line in lines}
    assert (
        evaluate_sql_expr(spark, csv_lines.count_fields("text"), lines) == field_counts
    )
    assert evaluate_sql_expr(spark, csv_lines.split_padded_fields("text"), fields) == {
        k: ["", *v, ""] for k, v in fields.items()
    }


def test_long_quoted_field_is_not_truncated(spark):
    note = 'said "no", twice; ' * 20_000
    line = '1,"' + note.replace('"', '""') + '",2'
    assert evaluate_sql_expr(spark, csv_lines.count_fields("text"), [line]) == {line: 3}
    assert evaluate_sql_expr(spark, csv_lines.split_padded_fields("text"), [line]) == {
        line: ["", "1", note, "2", ""]
    }


def test_special_characters_round_trip_through_sql_literals(spark):
    special_texts = [
        "it's",
        "back\\slash",
        "\\n",
        "${spark.app.name}",
        "100%_",
        "two\nlines",
        "😀",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql_text, special_texts)).first())
        == special_texts
    )
