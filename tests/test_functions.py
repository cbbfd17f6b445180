"""Tests for column expressions. All email addresses and phone numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from reelhouse.functions import text, times
from reelhouse.functions.amounts import safe_ratio
from reelhouse.functions.parsing import parse_strictly
from reelhouse.functions.ratings import classify_ratings
from reelhouse.operators.frames import create_literal_df
from reelhouse.schema import DATE, INT, TIMESTAMP
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `{input or input tuple: expected}`."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = create_literal_df(
            spark, rows, ", ".join(f"c{i} {input_type}" for i in range(len(rows[0])))
        )
        results = df.select(column_fn(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_rating_thresholds_are_inclusive(check):
    labels = {"9.9": "Excellent", "4.5": "Excellent", "4.4": "Good", "4.0": "Good"}
    labels |= {"3.9": "Average", "3.0": "Average", "2.9": "Poor", "-1.0": "Poor"}
    cases = {Decimal(rating): label for rating, label in labels.items()}
    check(classify_ratings, "decimal(2,1)", {**cases, None: "Poor"})


def test_safe_ratio_rounds_half_away_from_zero(check):
    cases = {
        (201, 200): Decimal("1.01"),
        (-201, 200): Decimal("-1.01"),
        (1, 3): Decimal("0.33"),
    }
    check(safe_ratio, "bigint", {**cases, (1, 0): None, (None, 2): None})


def test_normalize_phone_keeps_up_to_fifteen_unicode_digits(check):
    cases = {
        "+0 (555) 01-00 x7": "055501007",
        "５٥5": "５٥5",
        "𝟏" * 16: "𝟏" * 15,
        "²½": "",
    }
    check(text.normalize_phone, "string", {**cases, None: None})


def test_identifying_phone_is_null_for_placeholder_numbers(check):
    cases = {
        "555-0100": "5550100",
        "555010": None,
        "000-0000": None,
        "５５５０１００": None,
    }
    check(text.identifying_phone, "string", cases)


def test_mailbox_strips_plus_tags_and_lowercases_only_ascii(check):
    valid = {" Ann+a+b@Mail+x.test ": "ann@mail+x.test", "É@mail.test": "É@mail.test"}
    check(
        text.mailbox,
        "string",
        valid | dict.fromkeys(["+a@mail.test", "a@", "a@b@c", "none"]),
    )


def test_integers_are_parsed_strictly(check):
    valid = {" +02 ": 2, "-2147483648": -(2**31), "0" * 50 + "7": 7}
    invalid = ["2147483648", "2.0", "2\n", "\t2", "２", "1e3", "", None]
    check(
        lambda value: parse_strictly(value, INT),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_decimals_are_parsed_strictly(check):
    valid = {
        "-8.495": "-8.50",
        "99999.994": "99999.99",
        "0.004" + "9" * 60: "0.00",
        "18": "18.00",
    }
    invalid = ["99999.995", "9" * 60, ".5", "5.", "1e2", "NaN", "19,98"]
    cases = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    check(lambda value: parse_strictly(value, DecimalType(7, 2)), "string", cases)


def test_timestamps_and_dates_are_parsed_strictly(check):
    valid = {"2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000)}
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-09 10:00:60",
        "0000-01-01 00:00:00",
        "2025-03-09",
        "now",
    ]
    check(
        lambda value: parse_strictly(value, TIMESTAMP),
        "string",
        valid | dict.fromkeys(invalid),
    )
    date_cases = {"2025-03-09": date(2025, 3, 9), "2025-3-9": None}
    check(lambda value: parse_strictly(value, DATE), "string", date_cases)


def test_time_arithmetic_ignores_daylight_saving(check):
    check(
        times.month_start, "timestamp_ntz", {at(30): datetime(2025, 3, 1), None: None}
    )
    duration_cases = {
        (at(-1), at(61, 1)): Decimal("3720.000001"),
        (at(1), at()): Decimal(-60),
    }
    check(times.seconds_between, "timestamp_ntz", duration_cases)
    check(
        lambda ts: ts == times.timestamp_ntz_literal(at(30)),
        "timestamp_ntz",
        {at(30): True},
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check):
    birth_date = date(2008, 2, 29)
    ages = {date(2026, 2, 28): 17, date(2026, 3, 1): 18, date(2028, 2, 29): 20}
    check(
        times.completed_years,
        "date",
        {(birth_date, as_of): age for as_of, age in ages.items()},
    )
