"""Tests for column expressions. The malformed ids are synthetic."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from starsmith.functions import dates, numbers, text
from starsmith.functions.sketches import frequent_values
from tests.samples import create_dataframe


def apply_column_function(spark, function, data_type, values):
    df = create_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    ).coalesce(1)
    return [row[0] for row in df.select(function("value")).collect()]


EXPECTED_PARSED_VALUES = {
    None: 0,
    "NaN": 0,
    " nAn\t": 0,
    "7": 7,
    "7.0": 7,
    "7.": 7,
    "\v\f 7\r\n": 7,
    "+007": 7,
    "7e0": 7,
    "70E-1": 7,
    ".5": 1,
    "2.5": 3,
    "-2.5": -3,
    "-0.4": 0,
    "0." + "4" + "9" * 60: 0,
    "0" * 60 + "12": 12,
    "0." + "0" * 60 + "12e62": 12,
    "0e99999999999": 0,
    "9e-99999999999": 0,
    "9007199254740993": 9007199254740993,
    "9223372036854775807.4": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
MALFORMED_VALUES = [
    *[
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        "4,0",
        "1 2",
        "7d",
        "0x10",
        "1_0",
        "n/a",
        "Infinity",
        "-NaN",
    ],
    *[" 7", "٧", "7\x00", "9223372036854775807.5", "1e19", "1e99999999999", "9" * 50],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_string_ids_are_parsed_or_null_when_malformed(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**EXPECTED_PARSED_VALUES, **dict.fromkeys(MALFORMED_VALUES)}
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, numbers.try_clean_id, "string", expected),
            )
        )
        == expected
    )


def test_numeric_ids_are_cleaned(spark):
    floats = [
        7.0,
        2.5,
        -2.5,
        0.49999999999999994,
        3e15,
        math.nan,
        None,
        math.inf,
        2.0**63,
    ]
    assert apply_column_function(spark, numbers.try_clean_id, "double", floats) == [
        7,
        3,
        -3,
        0,
        3 * 10**15,
        0,
        0,
        None,
        None,
    ]
    assert apply_column_function(
        spark, numbers.clean_id, "bigint", [2**63 - 1, None]
    ) == [2**63 - 1, 0]
    assert apply_column_function(
        spark, numbers.clean_id, "decimal(38,20)", ["1.5", "0"]
    ) == [2, 0]


@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,22}(\.[0-9]{0,45})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_numeric_strings_are_rounded_without_precision_loss(spark, raw_ids):
    def round_half_up(raw_id):
        value = Fraction(Decimal(raw_id))
        rounded_value = math.floor(abs(value) + Fraction(1, 2)) * (
            -1 if value < 0 else 1
        )
        return rounded_value if -(2**63) <= rounded_value < 2**63 else None

    assert apply_column_function(spark, numbers.try_clean_id, "string", raw_ids) == [
        round_half_up(raw_id) for raw_id in raw_ids
    ]


@pytest.mark.parametrize(
    ("function", "value", "message"),
    [
        (numbers.clean_id, "7d", "Malformed id: '7d'"),
        (numbers.round_to_int, "1e30", "Not a bigint"),
        (lambda value: numbers.to_decimal(value, 4, 2), "123.4", "Not a decimal"),
    ],
)
def test_strict_conversions_fail_even_without_ansi_mode(
    spark, configure, function, value, message
):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match=message):
        apply_column_function(spark, function, "string", ["1", value])


def test_conversions_preserve_precision_and_nulls(spark):
    prices = apply_column_function(
        spark,
        lambda value: numbers.to_decimal(value, 19, 4),
        "string",
        ["12.3456", None],
    )
    assert prices == [Decimal("12.3456"), None]
    assert apply_column_function(
        spark, numbers.round_to_int, "double", [2.5, None]
    ) == [3, None]
    assert apply_column_function(
        spark, numbers.nan_to_null, "double", [math.nan, 1.5]
    ) == [None, 1.5]


def test_defaults_replace_only_null(spark):
    assert apply_column_function(
        spark, text.default_text, "string", [None, "", " a"]
    ) == ["UNKNOWN", "", " a"]
    assert apply_column_function(spark, numbers.default_zero, "bigint", [None, -1]) == [
        0,
        -1,
    ]


def test_name_concatenation_skips_or_propagates_nulls(spark):
    names_df = create_dataframe(
        spark, "first string, last string", [("Ada", None), (None, None), ("", " B")]
    )
    full_names_df = names_df.select(
        text.concat_skip_nulls("first", "last"), text.concat_strict("first", "last")
    )
    assert [tuple(row) for row in full_names_df.collect()] == [
        ("Ada ", None),
        (" ", None),
        ("  B", "  B"),
    ]


def test_normalize_name_changes_only_case_and_spaces(spark):
    assert apply_column_function(
        spark, text.normalize_name, "string", ["  ZOË   A\tB ", "é"]
    ) == ["zoë a\tb", "é"]


def test_date_parts_ignore_week_based_years_and_time_zone_gaps(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    timestamps = ["2024-12-30 23:59:59.997", "2011-12-30 00:00", None]
    assert apply_column_function(spark, dates.to_day, "timestamp_ntz", timestamps) == [
        date(2024, 12, 30),
        date(2011, 12, 30),
        None,
    ]
    assert apply_column_function(
        spark, dates.date_key, "timestamp_ntz", timestamps
    ) == [20241230, 20111230, None]
    assert apply_column_function(
        spark, dates.month_name, "timestamp_ntz", timestamps
    ) == ["December", "December", None]
    next_month_keys = apply_column_function(
        spark,
        lambda day: dates.month_key_at(dates.month_index(day) + 1),
        "timestamp_ntz",
        timestamps,
    )
    assert next_month_keys == [202501, 201201, None]


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    )
    estimated_counts = dict(
        spark.range(300_000).agg(frequent_values(value_col, 0.0075)).first()[0]
    )
    assert estimated_counts == {-1: pytest.approx(3000, abs=150)}
