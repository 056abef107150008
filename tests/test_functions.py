"""Tests for column functions and strict type coercion."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from railtide.functions import calendar, numbers, text
from railtide.operators.counts import coerce_types
from tests.support import make_df


def evaluate_column(spark, values, data_type, column):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column).collect()]


def test_iso_week_can_roll_over_before_calendar_year(spark):
    df = make_df(spark, [(date(2024, 12, 30), 24)], "date date, hour int")
    assert df.select(*calendar.calendar_parts().values()).first() == (
        0,
        2024,
        12,
        30,
        4,
        1,
    )
    assert df.select(calendar.hour_timestamp()).first() == (datetime(2024, 12, 31),)


def test_peak_hours_are_on_weekdays_only(spark):
    friday = date(2025, 5, 9)
    saturday = date(2025, 5, 10)
    df = make_df(
        spark, [(friday, 9), (friday, 10), (saturday, 9)], "date date, hour int"
    )
    actual_df = df.select(
        calendar.is_peak(), calendar.is_peak([10]), calendar.weekend_hour()
    )
    assert actual_df.collect() == [
        (True, False, 0),
        (False, True, 0),
        (False, False, 9),
    ]


def test_holiday_windows_are_right_inclusive(spark):
    expected = {
        -999: -1,
        -3: 0,
        -2: 1,
        -1: 1,
        0: 2,
        1: 3,
        2: 4,
        3: 4,
        4: 5,
        999: 5,
        1000: -1,
    }
    assert evaluate_column(
        spark, expected, "int", calendar.holiday_window("value")
    ) == list(expected.values())


def test_passenger_rounding_and_truncation(spark):
    estimates = [2.5, 2.7, 3.5, -0.5, -1.7]
    rounded = numbers.round_passengers("value")
    truncated = numbers.truncate_passengers("value")
    assert evaluate_column(spark, estimates, "double", rounded) == [2, 3, 4, 0, -2]
    assert evaluate_column(spark, estimates, "double", truncated) == [2, 2, 3, 0, -1]


def test_population_std_avoids_catastrophic_cancellation(spark):
    value = col("value")
    std = numbers.population_std(
        F.sum(value), F.sum(numbers.exact_square(value)), lit(2)
    )
    assert evaluate_column(spark, [10**15 + 1, 10**15 + 3], "long", std) == [1.0]


def test_parse_date_requires_valid_complete_iso_date(spark):
    # Synthetic, deliberately malformed values.
    invalid = [
        "2025-02-29",
        "2025-6-3",
        "2024-02-29x",
        "2024-02-29\n",
        "0000-01-01",
        "",
        None,
    ]
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29T", "2024-02-29 any\nrest"]
    parsed_date = text.parse_date("value")
    assert evaluate_column(spark, invalid, "string", parsed_date) == [None] * len(
        invalid
    )
    assert evaluate_column(spark, ["2025-06", "03/06/2025"], "string", parsed_date) == [
        None,
        None,
    ]
    assert evaluate_column(spark, valid, "string", parsed_date) == [
        date(2024, 2, 29)
    ] * len(valid)


def test_numbers_must_be_plain_ascii_digits(spark):
    # Synthetic, deliberately malformed values.
    invalid = ["-1", "+1", "1.0", "1,204", "８", "7\n", "\t7", "1234567890", "", None]
    parsed_count = text.parse_count("value")
    assert evaluate_column(spark, invalid, "string", parsed_count) == [None] * len(
        invalid
    )
    assert evaluate_column(spark, [" 007 ", "999999999"], "string", parsed_count) == [
        7,
        999999999,
    ]
    assert evaluate_column(
        spark, ["023", "24"], "string", text.parse_hour("value")
    ) == [23, None]


def test_coerce_types_casts_strings_and_preserves_nulls(spark):
    df = make_df(
        spark, [("2025-05-12 23:59", "8"), (None, None)], "date string, hour string"
    )
    assert coerce_types(df).collect() == [(date(2025, 5, 12), 8), (None, None)]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("2025-05", "8"), "Malformed date: 2025-05"),
        (("2025-05-12", "noon"), "Malformed hour: noon"),
    ],
)
def test_coerce_types_error_includes_malformed_value(spark, row, complaint):
    with pytest.raises(PySparkException, match=complaint):
        coerce_types(make_df(spark, [row], "date string, hour string")).collect()
