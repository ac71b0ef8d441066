"""ID cleaning and exact arithmetic. Results are the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_substr,
    try_divide,
    typeof,
    when,
)

from starsmith.functions.columns import ColumnOrName, as_column, fail_on

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_BIGINT_DIGITS = 19
_PLAIN_NUMERAL = r"\A *+[+-]?[0-9]++\.?[0-9]*+ *+\z"
_NUMERAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ZERO_MANTISSA = r"\A[+-]?[0.]++[eE]"


def default_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace a float NaN or the string 'NaN' (case-insensitive) with null, preserving the data type."""
    value = as_column(value)
    return when(~value.cast("string").rlike(r"(?i)\A\s*nan\s*\z"), value)


def to_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``, raising on malformed input or overflow instead of returning null."""
    value = as_column(value)
    dtype = f"decimal({precision},{scale})"
    return when(
        value.isNotNull(),
        coalesce(value.try_cast(dtype), fail_on(value, f"Not a {dtype}")),
    )


def _rounded(numeric_text: Column) -> Column:
    return numeric_text.try_cast(f"decimal({_BIGINT_DIGITS},0)").try_cast("bigint")


def try_round_to_int(value: ColumnOrName) -> Column:
    """Round a number or numeric string to a bigint, half away from zero. Return null on invalid input or overflow.

    Numeric strings of any length are parsed exactly and rounded once. Floats use their string representation.
    """
    value = as_column(value)
    raw_text = value.cast("string")
    trimmed = btrim(raw_text, lit(_ASCII_WHITE_SPACE))
    length = F.length(trimmed)
    # Handle extreme exponents explicitly, because the cast would expand them digit by digit or fail.
    exponent = regexp_substr(trimmed, lit("(?<=[eE]).+")).try_cast("double")
    return (
        when(typeof(value).isin(*_INTEGER_TYPES), value.try_cast("bigint"))
        .when(raw_text.rlike(_PLAIN_NUMERAL), _rounded(raw_text))
        .when(~trimmed.rlike(_NUMERAL), None)
        .when(trimmed.rlike(_ZERO_MANTISSA) | (exponent < -length), 0)
        .when(exponent > length + _BIGINT_DIGITS, None)
        .otherwise(_rounded(trimmed))
    )


def round_to_int(value: ColumnOrName) -> Column:
    """Round like ``try_round_to_int``, but raise on malformed input or overflow. Nulls are preserved."""
    value = as_column(value)
    return when(
        value.isNotNull(),
        coalesce(try_round_to_int(value), fail_on(value, "Not a bigint")),
    )


def try_clean_id(staged: ColumnOrName) -> Column:
    """Clean a staged string, float or integer ID: map null and NaN to 0, '7.0' to 7, and malformed values to null."""
    return coalesce(try_round_to_int(staged), when(nan_to_null(staged).isNull(), 0))


def clean_id(staged: ColumnOrName) -> Column:
    """Clean an ID like ``try_clean_id``, but raise if it is malformed. Load jobs use this variant."""
    return coalesce(try_clean_id(staged), fail_on(staged, "Malformed id"))


def total(measure: ColumnOrName) -> Column:
    """Return the exact sum, treating nulls as 0 so the result is never null."""
    return default_zero(F.sum(measure))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero. Wide decimals would keep only six decimal places."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
