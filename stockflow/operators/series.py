"""Daily demand series from each SKU's first to last date, with missing days treated as 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    first,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockflow.functions.arithmetic import (
    WIDE_INTEGER,
    population_stddev,
    square,
    sum_of_squares,
)
from stockflow.functions.dates import DateSpan, inclusive_day_count
from stockflow.functions.stock import MIN_POLICY_DEMAND
from stockflow.functions.windows import (
    sku_date_window,
    sku_day_number_window,
    trailing_sum,
)
from stockflow.operators.partitioning import repartition_by_sku
from stockflow.settings import DEFAULT_POLICY


def series_length_days() -> Column:
    """Return an aggregate expression for the length of a SKU's series in days."""
    return inclusive_day_count(F.min("date"), F.max("date"))


def sku_calendar(skus: DataFrame, span: DateSpan) -> DataFrame:
    """Return one row per SKU and date in ``span``."""
    return repartition_by_sku(skus).withColumn("date", explode(span.days()))


def fill_gaps(demand: DataFrame) -> DataFrame:
    """Add a zero-demand row for each missing day within a SKU's series."""
    days_until_next = coalesce(
        datediff(lead("date").over(sku_date_window()), "date"), lit(1)
    )
    return (
        demand.withColumn("days", days_until_next)
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "sku_id",
            date_add("date", "offset").alias("date"),
            when(col("offset") == 0, col("demand_units"))
            .otherwise(0)
            .alias("demand_units"),
        )
    )


def recent_demand(
    demand: DataFrame, days: int = DEFAULT_POLICY.recent_window
) -> DataFrame:
    """Compute mean demand per SKU and date over the trailing ``days``, including that date."""
    window_days = least(row_number().over(sku_day_number_window()), lit(days))
    return fill_gaps(demand).withColumns(
        {
            "window_days": window_days,
            "recent_demand": trailing_sum("demand_units", days) / window_days,
        }
    )


def demand_moments(
    demand: DataFrame, days: int = DEFAULT_POLICY.policy_window, from_end: bool = False
) -> DataFrame:
    """Compute the length, sum, mean and standard deviation of each SKU's first (or last) ``days``.

    The period spans at most ``days`` rows, and Spark applies that row limit before the shuffle.
    """
    date_window = Window.partitionBy("sku_id").orderBy(
        desc("date") if from_end else asc("date")
    )
    in_window = F.abs(datediff("date", first("date").over(date_window))) < days
    window_days = least(series_length_days(), lit(days))
    mean, stddev = policy_moments(window_days, F.sum("units"), sum_of_squares("units"))
    return (
        demand.withColumn("place", row_number().over(date_window))
        .filter(col("place") <= days)
        .withColumn("units", when(in_window, col("demand_units")))
        .groupBy("sku_id")
        .agg(
            window_days.alias("window_days"),
            F.sum("units").alias("window_demand"),
            mean.alias("mean_demand"),
            stddev.alias("sd_demand"),
        )
    )


def policy_moments(
    day_count: Column, total_units: Column, sum_squares: Column
) -> tuple[Column, Column]:
    """Compute the mean and population standard deviation of daily demand from exact sums.

    The mean is clamped to at least ``MIN_POLICY_DEMAND``.
    """
    return greatest(total_units / day_count, lit(MIN_POLICY_DEMAND)), population_stddev(
        day_count, total_units, sum_squares
    )


def demand_series(demand: DataFrame) -> DataFrame:
    """Return one row per SKU with its ``first_date`` and a dense array of daily ``demand``.

    The array has one entry per calendar day and is the input to the daily recurrences.
    """
    rows = col("rows")

    def prepend_gap_zeros(row: Column, index: Column) -> Column:
        gap_days = when(
            index > 0, datediff(row["date"], get(rows, index - 1)["date"]) - 1
        )
        return array_append(
            array_repeat(lit(0), gap_days.otherwise(0)), row["demand_units"]
        )

    return (
        demand.groupBy("sku_id")
        .agg(sort_array(collect_list(struct("date", "demand_units"))).alias("rows"))
        .select(
            "sku_id",
            rows[0]["date"].alias("first_date"),
            flatten(transform(rows, prepend_gap_zeros)).alias("demand"),
        )
    )


def array_total(units: Column) -> Column:
    """Sum an array of daily demand."""
    return aggregate(units, lit(0).cast("long"), lambda acc, x: acc + x)


def array_demand_stats(units: Column) -> Column:
    """Summarise a demand array as a struct of its length, sum and sum of squares.

    The fields are named ``days``, ``units`` and ``squares``.
    """
    zero = lit(0).cast(WIDE_INTEGER)
    return struct(
        size(units).alias("days"),
        array_total(units).alias("units"),
        aggregate(units, zero, lambda acc, x: acc + square(x)).alias("squares"),
    )
