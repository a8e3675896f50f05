"""Rounding, ratios and sums that are independent of partitioning and floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    lit,
    rint,
    shiftright,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from stockflow.schemas import TOTAL

# Computed values this close to a threshold or rounding boundary are treated as equal to it.
TOLERANCE = 1e-7

WIDE_INTEGER = DecimalType(38, 0)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def clip_lower(value: Column | str, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower_bound, lower_bound).otherwise(value)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded percentage, or null if ``whole`` is zero."""
    return safe_ratio(as_column(part).cast("double") * 100, whole)


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return the percentage to one decimal, ties away from zero, or null if ``whole`` is zero.

    The last digit comes from integer division, so 80.05 is never rounded down to 80.0.
    """
    part, whole = (as_column(value).cast(DecimalType(30, 2)) for value in (part, whole))
    tenths = call_function("div", F.abs(part) * 2000 + F.abs(whole), F.abs(whole) * 2)
    sign = when((part < 0) == (whole < 0), 1).otherwise(-1)
    return when(whole != 0, tenths * sign / 10)


def round_half_up(amount: Column | str) -> Column:
    """Round a decimal to a long, with ties away from zero."""
    return F.round(amount).cast("long")


def round_half_even(value: Column, scale: int = 0) -> Column:
    """Round a double half-even to a long in units of ``10**-scale``, treating near-ties as ties.

    The value is first quantised to a fine grid that includes every tie, which changes it by at
    most TOLERANCE.
    """
    grid_factor = round(0.5 / TOLERANCE)
    return rint(rint(value * grid_factor) / (grid_factor // 10**scale)).cast("long")


def to_decimal(value: Column | str, data_type: DecimalType) -> Column:
    """Round a double half-even to a decimal type, avoiding Spark's slow string-based cast."""
    unscaled = round_half_even(as_column(value), data_type.scale)
    quantum = Decimal(1).scaleb(-data_type.scale)
    return (unscaled.cast(DecimalType(data_type.precision, 0)) * lit(quantum)).cast(
        data_type
    )


def monetary_value(
    units: Column | str, rate: Column | str, data_type: DecimalType = TOTAL
) -> Column:
    """Multiply two decimals exactly and round the product half-even to cents."""
    return bround(as_column(units) * as_column(rate), 2).cast(data_type)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def decimal_sum(value: Column | str) -> Column:
    """Return :func:`total` cast to the decimal type used in reports."""
    return total(value).cast(TOTAL)


def sum_daily_amounts(amount: Column | str) -> Column:
    """Sum a two-decimal column exactly over one SKU's days; null if it has no non-null values.

    Summing hundredths as longs is much faster in a hash aggregation than summing wide decimals.
    A long can hold 250 years of the largest value that a ledger column can store.
    """
    hundredths = F.sum((as_column(amount) * 100).cast("long"))
    return hundredths.cast(DecimalType(19, 0)) * lit(Decimal("0.01"))


def sum_of_products(left: Column | str, right: Column | str) -> Column:
    """Sum the products of two int columns exactly, even if the result would overflow a long.

    The high and low 32 bits of the products are summed separately to avoid slow wide decimals.
    """
    product = as_column(left).cast("long") * as_column(right)
    high_sum = F.sum(shiftright(product, 32))
    low_sum = F.sum(product.bitwiseAND(2**32 - 1))
    return high_sum.cast(DecimalType(19, 0)) * 2**32 + low_sum


def sum_of_squares(value: Column | str) -> Column:
    return sum_of_products(value, value)


def square(value: Column | str) -> Column:
    """Square an integer, returning a type wide enough to sum without overflow."""
    value = as_column(value).cast("long")
    return (value * value).cast(DecimalType(20, 0))


def scaled_variance(
    count: Column | str, sum_values: Column | str, sum_squares: Column | str
) -> Column:
    """Return ``count**2`` times the population variance, computed exactly from integer sums."""
    count, sum_values, sum_squares = (
        as_column(value).cast(WIDE_INTEGER)
        for value in (count, sum_values, sum_squares)
    )
    return count * sum_squares - sum_values * sum_values


def population_stddev(
    count: Column | str, sum_values: Column | str, sum_squares: Column | str
) -> Column:
    """Return the population standard deviation, bit-identical for any summation order."""
    return safe_ratio(sqrt(scaled_variance(count, sum_values, sum_squares)), count)
