"""Tests for SQL expressions against exact arithmetic and Python's string and CSV handling."""

import csv
import io
import itertools
import math
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from subtide.functions import csv_text
from subtide.functions.dates import whole_months_between
from subtide.functions.numeric import percent, ratio
from subtide.functions.parsing import (
    is_out_of_range,
    parse_flag,
    parse_number,
    parse_time,
)
from subtide.functions.text import WHITESPACE, null_if_missing, strip, title_case


def evaluate(spark, expression: str, rows: list[tuple], schema: str) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    results = evaluate(spark, expression, [(text,) for text in expected], "text string")
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_percent_rounds_exact_value_half_away_from_zero(spark, digits):
    pairs = list(
        itertools.product(range(-60, 61), [-80, -8, 3, 7, 16, 80, 200, 400, 4000])
    )
    pairs.append((5 * 10**13 - 1, 10**16 * 10**digits))

    def expected_percent(numerator: int, denominator: int) -> float:
        exact = Fraction(100 * numerator, denominator) * 10**digits
        return (
            math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact) / 10**digits
        )

    results = evaluate(
        spark, percent("part", "whole", digits), pairs, "part long, whole long"
    )
    assert results == [expected_percent(*pair) for pair in pairs]


@pytest.mark.parametrize("digits", [None, 2])
def test_percent_can_exceed_bigint_range(spark, digits):
    pairs = [(9 * 10**18, 3)]
    results = evaluate(
        spark, percent("part", "whole", digits), pairs, "part long, whole long"
    )
    assert results == [pytest.approx(3e20, rel=1e-15)]


@pytest.mark.parametrize("digits", [None, 1])
def test_ratio_is_null_for_zero_divisor_or_null_operand(spark, digits):
    pairs = [(1, 0), (1, None), (None, 1)]
    assert (
        evaluate(spark, ratio("a", "b", digits), pairs, "a long, b long") == [None] * 3
    )


def test_whole_months_between_matches_spark_timestampdiff(spark):
    dates = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(0, 130)]
    reference_sql = (
        "timestampdiff(MONTH, CAST(a AS TIMESTAMP_NTZ), CAST(b AS TIMESTAMP_NTZ))"
    )
    pairs = list(itertools.product(dates, dates))
    assert all(
        evaluate(
            spark,
            f"{whole_months_between('a', 'b')} = {reference_sql}",
            pairs,
            "a date, b date",
        )
    )


def test_end_of_shorter_month_does_not_count_as_whole_month(spark):
    pairs = [
        (date(2023, 1, 31), date(2023, 2, 28)),
        (date(2023, 1, 31), date(2023, 3, 1)),
    ]
    assert evaluate(spark, whole_months_between("a", "b"), pairs, "a date, b date") == [
        0,
        1,
    ]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITESPACE) == spaces - separators


def test_strips_whitespace_and_nulls_only_exact_missing_markers(spark):
    expected = {
        f"{WHITESPACE}a \n b{WHITESPACE}": "a \n b",
        "voilà": "voilà",
        "\t": None,
        " nan ": None,
        "NaN": None,
        "None": None,
        "NAN": "NAN",
        "NA": "NA",
        "NULL": "NULL",
    }
    assert_evaluates_to(spark, null_if_missing(strip("text")), expected)


def test_title_case_matches_python_str_title(spark):
    texts = [
        "self-serve",
        "b2b",
        "DevTools",
        "éNERGIE  verte",
        "o'neil & co.",
        "3d_print",
        "$0 a",
    ]
    assert_evaluates_to(
        spark, title_case("text"), {text: text.title() for text in texts}
    )


def test_parses_flags(spark):
    expected = {
        **dict.fromkeys(["TRUE", "1", "Yes", "y", "1.0"], 1),
        **dict.fromkeys(["false", "0", "NO", "N", "0.0"], 0),
        **dict.fromkeys(["t", "2", "1.00", "-1", None]),
    }
    assert_evaluates_to(spark, parse_flag("text"), expected)


def test_parses_integers(spark):
    expected = {
        **{
            "5.0": 5,
            "+7": 7,
            "1e3": 1000,
            "2.5": 3,
            "-2.5": -3,
            "2.4999": 2,
            ".5": 1,
            "5.": 5,
        },
        **{"2147483647.4": 2147483647, "0e99": 0, "1e-99999999": 0, "0" * 60 + "8": 8},
        **dict.fromkeys(
            ["2147483647.5", "1e99999999999", "1,250", "$9", "12d", "1f", "inf"]
        ),
        **dict.fromkeys(["NAN", "0x10", "1e", ".", "--1", "1 2", "\u0665", "5\n"]),
    }
    assert_evaluates_to(spark, parse_number("text", "int"), expected)


def test_parses_decimals_without_double_rounding(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
    }
    assert_evaluates_to(spark, parse_number("text", "decimal(12,2)"), expected)


def test_range_check_uses_unrounded_values_and_ignores_unparseable_input(spark):
    scores = {
        **dict.fromkeys(
            ["0.96", "5.04", "5.00000000000000000001", "-1", "1e1", "100"], True
        ),
        **dict.fromkeys(["1", "5", "50e-1", "good", None], False),
    }
    assert_evaluates_to(spark, is_out_of_range("text", 1, 5), scores)
    counts = {
        "-0.1": True,
        "-1e-200": True,
        "-0": False,
        "-0.0e5": False,
        "-12d": False,
    }
    counts |= {"-1e15": True, "1e15": False}
    assert_evaluates_to(spark, is_out_of_range("text", 0), counts)


def test_parses_timestamps_and_dates(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "45321", "03/04/2024", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2024-02-29 24:00:00", "2024-02-29 10:00", "2024-02-29 10:00:00Z", "now"]
        ),
    }
    assert_evaluates_to(spark, parse_time("text", "timestamp_ntz"), expected)
    expected_dates = {
        text: timestamp and timestamp.date() for text, timestamp in expected.items()
    }
    assert_evaluates_to(spark, parse_time("text", "date"), expected_dates)


def test_parses_custom_timestamp_formats(spark):
    expected = {
        "2024-03-04": datetime(2024, 3, 4),
        "03/04/2024": datetime(2024, 3, 4),
        "04.11.2018 at 00:30": datetime(2018, 11, 4, 0, 30),
        "13/04/2024": None,
        "3/4/2024": None,
    }
    formats = ["MM/dd/yyyy", "dd.MM.yyyy 'at' HH:mm"]
    assert_evaluates_to(spark, parse_time("text", "timestamp_ntz", formats), expected)


CELL_STRATEGY = strategies.text(alphabet=',"\\\r\n aé\U0001f600', max_size=6)
FILE_STRATEGY = strategies.tuples(
    strategies.lists(
        strategies.lists(CELL_STRATEGY, min_size=1, max_size=4), max_size=5
    ),
    strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    strategies.sampled_from(["\n", "\r\n", "\r\n\r\n"]),
)


def parse_files(spark, file_contents: list[str]) -> list:
    fields_sql = csv_text.split_fields("record")
    records_sql = f"transform({csv_text.split_records('text')}, record -> {fields_sql})"
    return evaluate(
        spark, records_sql, [(text,) for text in file_contents], "text string"
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(strategies.lists(FILE_STRATEGY, min_size=20, max_size=40))
def test_csv_text_round_trip(spark, files):
    file_contents = []
    for records, quoting, line_terminator in files:
        buffer = io.StringIO(newline="")
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        file_contents.append(buffer.getvalue())
    assert parse_files(spark, file_contents) == [records for records, _, _ in files]


def test_csv_text_preserves_literal_quotes_and_large_fields(spark):
    large_field = 'line "quoted",\n' * 100_000
    file_contents = ['5" disk,b\nc,d', 'a,"' + large_field.replace('"', '""') + '"']
    assert parse_files(spark, file_contents) == [
        [['5" disk', "b"], ["c", "d"]],
        [["a", large_field]],
    ]
