from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rationcast.functions.labels import card_type_name, commodity_name, encode_card_type
from rationcast.functions.metrics import error_metrics
from rationcast.functions.months import MonthSpan, shift_month
from rationcast.functions.numbers import is_close, net_sum, to_number, whole
from rationcast.sources.workspace import create_small_df
from tests import brute_force
from tests.compare import assert_same_rows


def apply_column_function(spark, function, values, dtype="string") -> list:
    df = create_small_df(spark, [{"x": value} for value in values], f"x {dtype}")
    return [value for (value,) in df.select(function(F.col("x"))).collect()]


def test_to_number_parses_decimal_and_scientific_notation(spark):
    cases = {
        "5": 5,
        " 2.50 ": 2.5,
        "+.5": 0.5,
        "-3.": -3,
        "1E2": 100,
        "2.0e-1": 0.2,
        "007": 7,
    }
    assert apply_column_function(spark, to_number, cases) == list(cases.values())


def test_to_number_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed quantities.
    raw_values = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "5 kg",
        "5d",
        "0x1p3",
        "\t5",
        "5\n",
        "१०",
        ".",
        "2..5",
    ]
    assert apply_column_function(spark, to_number, raw_values) == [None] * len(
        raw_values
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("019.eE+- dfN\n", max_size=7), min_size=100, max_size=200))
def test_to_number_matches_python_reference(spark, raw_values):
    assert apply_column_function(spark, to_number, raw_values) == [
        brute_force.parse_number(value) for value in raw_values
    ]


def test_whole_accepts_only_32_bit_integers(spark):
    numbers = [41.0, -(2.0**31), 41.5, 2.0**31, 1e300, None]
    assert apply_column_function(spark, whole, numbers, "double") == [
        41,
        -(2**31),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("terms", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None], 0.0),
        ([1e-20], 1e-20),
        ([1e6, -1e6, 0.25], 0.25),
        ([1e13, 5.0, -1e13], 5.0),
        ([100.1, -100.0], 0.1),
        ([1e305], 1e305),
    ],
)
def test_net_sum_is_zero_only_when_terms_cancel(spark, terms, total):
    assert apply_column_function(spark, net_sum, terms, "double") == [total]


def test_is_close_uses_relative_tolerance(spark):
    results = apply_column_function(
        spark,
        lambda total: is_close(total, F.lit(1000.0)),
        [1000.009, 1000.011],
        "double",
    )
    assert results == [True, False]


def test_code_lookups_fall_back_for_unknown_codes(spark):
    assert apply_column_function(
        spark, encode_card_type, ["A", "PH", "S", "a", "A ", None]
    ) == [0, 1, 2, 1, 1, 1]
    assert apply_column_function(spark, card_type_name, ["S", "TMP"]) == [
        "State Priority",
        "TMP",
    ]
    assert apply_column_function(spark, commodity_name, [43, -7], "int") == [
        "Wheat",
        "-7",
    ]


def test_month_span():
    span = MonthSpan.covering([date(2025, 2, 28), None, date(2024, 11, 30)])
    assert span.months() == [
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
    assert len(span.extended(2)) == 6
    assert shift_month(date(2025, 1, 31), -13) == date(2023, 12, 1)
    assert not MonthSpan.covering([None]).extended(3)


@pytest.mark.parametrize(
    ("outcomes", "scores"),
    [
        ([(0, 0), (10, 12), (20, 15)], (7 / 3, (29 / 3) ** 0.5, 22.5, 0.855)),
        ([(5, 4)], (1, 1, 20, None)),
        ([(0, 0), (0, 0)], (0, 0, None, 1)),
        ([(-2, 0), (-2, 0)], (2, 2, None, 0)),
    ],
    ids=["ordinary", "one row", "constant and perfect", "constant and wrong"],
)
def test_error_metrics(spark, outcomes, scores):
    df = create_small_df(
        spark, [{"a": a, "p": p} for a, p in outcomes], "a double, p double"
    )
    assert_same_rows(df.select(error_metrics("a", "p")), [scores])
