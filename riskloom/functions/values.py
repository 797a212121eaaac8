"""SQL expressions for raw text values: missing-value detection, numeric validation and type conversion.

Spark's built-in casts are too lenient for a loader (``'12d'`` and ``'inf'`` are doubles, 1.5 becomes the
integer 1) and sometimes too strict (``'7.0'`` is not an integer). These parsers never raise: they return
null for missing or invalid values, and :func:`is_missing` distinguishes the two cases.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from riskloom.functions.columns import sql_text

# Null markers that spreadsheets, databases and statistics tools write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIGITS = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_INTEGER_LITERAL = r" *+[+-]?+\d++ *+"
_FIXED_POINT = rf" *+{_DIGITS} *+"
_NUMBER = rf" *+{_DIGITS}(?:[eE][+-]?+\d++)?+ *+"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Maximum number of digits guaranteed to fit in each integer type.
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}


def _matches(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'^{pattern}\z')"


def is_missing(text: str) -> str:
    """Check for null, an empty string or a missing-value token. Matching is case- and whitespace-sensitive."""
    return f"({text} IS NULL OR {text} IN ({', '.join(map(sql_text, MISSING_TOKENS))}))"


def is_number(text: str) -> str:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return _matches(text, _NUMBER)


def is_integer_literal(text: str) -> str:
    """Check for a 64-bit integer written without a decimal point or exponent."""
    return f"({_matches(text, _INTEGER_LITERAL)} AND try_cast({text} AS BIGINT) IS NOT NULL)"


def exceeds_scale(number: str, scale: int) -> str:
    """Check whether a number needs more than ``scale`` decimal places. Inspects the digits, so the check is exact."""
    integer_part = rf"regexp_extract({number}, r'^ *[+-]?(\d*)')"
    fractional_part = rf"regexp_extract({number}, r'\.(\d*)')"
    exponent = rf"try_cast(regexp_extract({number}, r'[eE]([+-]?\d+)') AS DOUBLE)"
    n_digits = f"length(trim(TRAILING '0' FROM {integer_part} || {fractional_part}))"
    return rf"""
        if(contains({number}, 'e') OR contains({number}, 'E'),
           {n_digits} > greatest(0, length({integer_part}) + {exponent} + {scale}),
           {number} RLIKE r'\.\d{{{scale}}}0*+[1-9]')
    """


def _parse_decimal(text: str, data_type: DecimalType) -> str:
    """Parse a decimal, rounding half away from zero to the type's scale. Return null on overflow."""
    # Exponents such as 1e-999999999 would make the exact cast build an enormous power of ten.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""
        try_cast(CASE WHEN {_matches(text, _FIXED_POINT)} THEN {text}
                      WHEN NOT {is_number(text)} THEN NULL
                      WHEN {magnitude} < 1e-{data_type.scale + 1} THEN '0'
                      WHEN {magnitude} < 1e39 THEN {text} END AS {data_type.simpleString()})
    """


def _parse_integer(text: str, data_type: IntegralType) -> str:
    """Parse an integer within the type's range, accepting forms such as ``007``, ``7.0`` and ``7e0``."""
    sql_type = data_type.simpleString()
    return f"""
        CASE WHEN {_matches(text, _INTEGER_LITERAL)} THEN try_cast({text} AS {sql_type})
             WHEN {text} IS NOT NULL AND {is_number(text)} AND NOT {exceeds_scale(text, 0)}
             THEN try_cast({_parse_decimal(text, DecimalType(20, 0))} AS {sql_type}) END
    """


def _parse_text(text: str, max_length: int | None) -> str:
    """Pass through non-missing text. As with VARCHAR, only trailing spaces may exceed ``max_length`` and are truncated."""
    if max_length is None:
        return f"if({is_missing(text)}, NULL, {text})"
    return f"""
        CASE WHEN {is_missing(text)} THEN NULL
             WHEN octet_length({text}) <= {max_length} THEN {text}
             WHEN length(rtrim({text})) <= {max_length} THEN substring({text}, 1, {max_length}) END
    """


def parse_value(
    text: str, data_type: DataType, max_text_length: int | None = None
) -> str:
    """Parse text as ``data_type``, returning null if it is missing or invalid for that type."""
    match data_type:
        case IntegralType():
            return _parse_integer(text, data_type)
        case DecimalType():
            return _parse_decimal(text, data_type)
        case DoubleType():
            return f"if({is_number(text)}, try_cast({text} AS DOUBLE), NULL)"
        case TimestampNTZType():
            return f"if({_matches(text, _TIMESTAMP)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"
        case StringType():
            return _parse_text(text, max_text_length)
    raise TypeError(f"text can't be parsed as {data_type.simpleString()}")


def is_uncastable(
    text: str, data_type: DataType, max_text_length: int | None = None
) -> str:
    """Check whether a value is present but cannot be parsed as ``data_type``."""
    return f"(NOT {is_missing(text)} AND {parse_value(text, data_type, max_text_length)} IS NULL)"


def are_plain_numbers(texts: str, size: int, data_type: DataType) -> str:
    """Check that an array of ``size`` strings contains only nulls and plain numbers guaranteed to fit ``data_type``.

    This is a fast path: one regex match validates the whole array, making Spark's built-in cast safe. Nearly all
    rows pass and skip the much slower per-value parsers. Always false for non-numeric types.
    """
    match data_type:
        case IntegralType():
            pattern = rf"-?+\d{{1,{_SAFE_DIGITS[data_type.simpleString()]}}}+"
        case DecimalType(precision=precision, scale=scale) if precision - scale > 1:
            pattern = rf"-?+\d{{1,{precision - scale - 1}}}+(?:\.\d*+)?+"
        case DoubleType():
            pattern = r"-?+\d++\.?+\d*+"
        case _:
            return "false"
    # Counting the delimiters catches values with embedded commas.
    return _matches(
        f"(array_join({texts}, ',', '0') || ',')", f"(?:{pattern},){{{size}}}+"
    )


def round_half_even(amount: str, decimals: int = 2) -> str:
    """Scale a double, round half to even and scale back, as NumPy does: 0.125 gives 0.12, 1.015 gives 1.01."""
    return f"(rint(double({amount}) * 1e{decimals}) / 1e{decimals})"
