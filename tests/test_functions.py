from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegerType, ShortType

from stockflow.functions import arithmetic, parsing
from stockflow.functions.dates import DateSpan
from stockflow.schemas import COVER, PRICE, UNITS
from stockflow.settings import PolicySettings


def evaluate_function(spark, function, inputs):
    """Map each input to its ``function`` result. Tuples are unpacked as multiple arguments."""
    exprs = [
        function(*map(lit, args if isinstance(args, tuple) else [args]))
        for args in inputs
    ]
    return dict(zip(inputs, spark.range(1).select(*exprs).first()))


def test_parse_day_requires_valid_date_prefix(spark):
    # These dates are intentionally malformed.
    malformed = [
        "2023-02-29",
        "31.06.2026",
        "2026-4-7",
        " 2026-04-07",
        "0000-01-01",
        "2026",
        "",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29T23:59:59": date(2024, 2, 29),
        "07.04.2026 06:45": date(2026, 4, 7),
    } | dict.fromkeys(malformed)
    assert evaluate_function(spark, parsing.parse_day, expected) == expected


def test_decimal_parsing_rounds_half_away_from_zero_or_returns_null(spark):
    expected = {
        " 2.675 ": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        ".5": Decimal("0.50"),
        "+1.2e2": Decimal("120.00"),
        "99999999.994": Decimal("99999999.99"),
    } | dict.fromkeys(
        ["99999999.995", "1,250.00", "12 pcs", "NaN", "1d", "\t1", "1\n", "٣", "."]
    )
    assert (
        evaluate_function(
            spark, lambda text: parsing.parse_as_type(text, PRICE), expected
        )
        == expected
    )


def test_integer_parsing_truncates_or_returns_null(spark):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "2.99999999999999999999": 2,
        "25e-1": 2,
        " 007 ": 7,
        "2147483647.9": 2147483647,
    } | dict.fromkeys(["2147483648", "1e10", "n/a"])
    assert (
        evaluate_function(
            spark, lambda text: parsing.parse_as_type(text, IntegerType()), expected
        )
        == expected
    )
    expected_short = {"32767": 32767, "32768": None}
    assert (
        evaluate_function(
            spark, lambda text: parsing.parse_as_type(text, ShortType()), expected_short
        )
        == expected_short
    )


def test_to_decimal_rounds_near_ties_to_even(spark):
    expected = {
        2.675: Decimal("2.68"),
        2.665: Decimal("2.66"),
        2.66500005: Decimal("2.66"),
        2.6650005: Decimal("2.67"),
        -0.125: Decimal("-0.12"),
        9_999_999_999.99: Decimal("9999999999.99"),
    }
    assert (
        evaluate_function(
            spark, lambda value: arithmetic.to_decimal(value, UNITS), expected
        )
        == expected
    )
    cover = evaluate_function(
        spark, lambda value: arithmetic.to_decimal(value, COVER), [10.65]
    )
    assert cover == {10.65: Decimal("10.6")}


def test_rounded_percent_uses_exact_quotient(spark):
    expected = {
        (8005, 10_000): 80.1,
        (8005 * 10**14 - 1, 10**18): 80.0,
        (-8005, 10_000): -80.1,
        (1, -3): -33.3,
        (5, 0): None,
    }
    assert evaluate_function(spark, arithmetic.rounded_percent, expected) == expected


def test_clip_lower_preserves_nulls(spark):
    clipped = evaluate_function(
        spark, lambda value: arithmetic.clip_lower(value.cast("int"), 0), [-1, 2, None]
    )
    assert clipped == {-1: 0, 2: 2, None: None}


def test_population_stddev_does_not_overflow_at_max_int(spark):
    units = (col("id") % 2 * (2**31 - 1)).cast("int")
    stddev = arithmetic.population_stddev(
        count("*"), F.sum(units), F.sum(arithmetic.square(units))
    )
    assert spark.range(1000).agg(stddev).first()[0] == (2**31 - 1) / 2


def test_sums_of_products_are_exact_beyond_long_range(spark):
    min_int = lit(-(2**31))
    max_int = lit(2**31 - 1)
    sums = arithmetic.sum_of_squares(min_int), arithmetic.sum_of_products(
        min_int + 3, max_int
    )
    assert spark.range(9).agg(*sums).first() == (
        9 * 2**62,
        9 * (3 - 2**31) * (2**31 - 1),
    )


def test_two_year_date_span_has_731_days():
    span = DateSpan.years_until(date(2026, 6, 1), 2)
    assert (span.start, span.length) == (date(2024, 6, 1), 731)


def test_date_span_splits_at_month_boundaries():
    months = DateSpan(date(2023, 12, 31), date(2024, 3, 1)).by_month()
    assert [month.length for month in months] == [1, 31, 29, 1]


def test_date_span_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateSpan(date(2026, 4, 2), date(2026, 4, 1))


@pytest.mark.parametrize("setting", [{"policy_window": 0}, {"safety_factor": -1}])
def test_policy_settings_reject_invalid_values(setting):
    with pytest.raises(ValueError):
        PolicySettings(**setting)
