"""Calendar periods and day counts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    date_sub,
    datediff,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
)

DAYS_PER_YEAR = 365
BLOCK_DAYS = 64


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def years_until(cls, end: date, years: float) -> "DateSpan":
        """Return the span that starts ``years * 365`` days before ``end``."""
        return cls(end - timedelta(days=round(years * DAYS_PER_YEAR)), end)

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> Column:
        return sequence(lit(self.start), lit(self.end))

    def holds(self, day: Column) -> Column:
        return day.between(date_literal(self.start), date_literal(self.end))

    def by_month(self) -> Iterator["DateSpan"]:
        """Split the span at calendar month boundaries."""
        start = self.start
        while start <= self.end:
            next_month = (start.replace(day=1) + timedelta(days=31)).replace(day=1)
            yield DateSpan(start, min(self.end, next_month - timedelta(days=1)))
            start = next_month


def date_literal(day: date | None) -> Column:
    """Build a literal for a date read from the data.

    ``F.lit`` fails on years below 1000, which typos can produce.
    """
    return lit(day and day.isoformat()).cast("date")


def date_isin(day: Column, dates: Iterable[date]) -> Column:
    """Apply ``isin`` to dates read from the data, using :func:`date_literal`."""
    return day.isin([date_literal(value) for value in dates])


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def inclusive_day_count(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def day_block_start(day: Column | str) -> Column:
    """Truncate a date to the start of its BLOCK_DAYS-day block, aligned to the Unix epoch."""
    return date_sub(day, pmod(unix_date(day), lit(BLOCK_DAYS)))


def day_bitmap_agg(day: Column | str) -> Column:
    """Aggregate the dates of one :func:`day_block_start` group into a long with one bit per day.

    This records which days a SKU has while shuffling one row per block instead of one per day.
    """
    bit_index = pmod(unix_date(day), lit(BLOCK_DAYS))
    return bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
