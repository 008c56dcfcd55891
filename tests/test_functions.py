"""Tests for the scalar SQL expression helpers."""

import csv
import itertools
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from siltworks.functions import times
from siltworks.functions.sql import fingerprint, literal, in_list_sql, quoted
from siltworks.functions.typed import parse_as_type, shown
from tests.helpers import june


@pytest.fixture
def value(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${env:HOME}", "a\nb", "é😀", "100%_", ""]
)
def test_string_literal_round_trips(value, text):
    assert value(literal(text)) == text


def test_quoted_identifier_escapes_special_characters(spark):
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).columns == [
        "a.b `c`"
    ]


def test_empty_in_list_is_false(value):
    assert value(in_list_sql("1", [])) is False


def test_fingerprint_distinguishes_null_positions(frame):
    df = frame("a string, b string", ("x", None), (None, "x"))
    assert df.selectExpr(fingerprint("ab")).distinct().count() == 2


def test_durations_count_second_boundaries(value):
    start = literal(june(1, second=0.9))
    end = literal(june(1, second=1.1))
    assert value(times.seconds_between(start, end)) == 1
    assert value(times.seconds_between(end, start)) == -1


def test_timestamp_in_dst_gap_is_not_shifted(value):
    new_york_gap_ts = literal(datetime(2024, 3, 10, 2, 30, 0, 250_000))
    assert value(times.truncate_to_hour(new_york_gap_ts)) == datetime(2024, 3, 10, 2)
    assert (
        value(times.microsecond_text(new_york_gap_ts)) == "2024-03-10 02:30:00.250000"
    )


@pytest.mark.parametrize(
    "text, data_type, expected",
    [
        (" 007\t", IntegerType(), 7),
        ("2147483648", IntegerType(), None),
        ("1.0", LongType(), None),
        ("+1", LongType(), None),
        ("1.2500", DecimalType(5, 2), Decimal("1.25")),
        ("\v\f\r-1.5\n\t ", DecimalType(5, 2), Decimal("-1.5")),
        ("\v\f\r-15\n\t ", LongType(), -15),
        ("\N{NO-BREAK SPACE}15", LongType(), None),
        ("\v\f2024-06-02\r\n", TimestampNTZType(), june(2)),
        ("1.255", DecimalType(5, 2), None),
        ("1000", DecimalType(5, 2), None),
        ("1.", DecimalType(5, 2), None),
        ("2024-06-02", TimestampNTZType(), june(2)),
        ("2024-06-02 \t03:04:05", TimestampNTZType(), june(2, 3, 4, 5)),
        ("2024-06-02 23:59:60", TimestampNTZType(), None),
        ("2024-06-31", TimestampNTZType(), None),
    ],
)
def test_parse_as_type_allows_only_lossless_casts(value, text, data_type, expected):
    assert value(parse_as_type(literal(text), data_type)) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_small_decimals_are_formatted_without_scientific_notation(
    value, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    assert value(shown("0.00000001BD")) == "0.00000001"
