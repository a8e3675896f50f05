"""What customers wanted on sold-out days, for books that record sales but not unmet demand."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    unix_date,
    when,
)

from stockflow.functions.arithmetic import safe_ratio
from stockflow.functions.windows import unbounded_frame
from stockflow.operators.partitioning import repartition_by_row_count

LEVEL_WINDOW_DAYS = 56
LEVEL_PRIOR_DAYS = 5
WEEKDAY_PRIOR_DAYS = 10
MAX_COEFF_OF_VARIATION = 0.5


def estimate_lost_demand(ledger: DataFrame) -> DataFrame:
    """An ``estimated_demand`` for each day that ended without stock, from sales and stock alone.

    Days that ended with stock show true demand. The usual demand of a sold-out day is their mean
    within NEARBY_DAYS times the SKU's weekday factor, each leaning on the SKU's overall mean where
    days are few. If stock ran out during the day, demand is known to have reached the sales, and
    the estimate is the median above them of a logistic spread around the usual demand.
    """
    seen = when(col("on_hand_units") > 0, col("units_sold"))
    history = unbounded_frame(_date_ordered_window())

    def leaning_mean(over: Callable[[Column], Column], prior_days: int) -> Column:
        units = over(F.sum(seen)) + prior_days * col("mean")
        return units / (over(count(seen)) + prior_days)

    mean, mean_square = (
        safe_ratio(F.sum(value).over(history), count(seen).over(history))
        for value in (seen, seen * seen)
    )
    level = leaning_mean(_sliding_window_total, LEVEL_PRIOR_DAYS)
    weekday = leaning_mean(_weekday_total, WEEKDAY_PRIOR_DAYS)
    variation = safe_ratio(sqrt(greatest(mean_square - mean * mean, lit(0))), mean)
    sold = col("units_sold").cast("double")
    usual = col("usual")
    scale = (
        usual * least("variation", lit(MAX_COEFF_OF_VARIATION)) * math.sqrt(3) / math.pi
    )
    cut_short = when(
        (sold > 0) & (scale > 0), _truncated_logistic_median(sold, usual, scale)
    )
    return (
        repartition_by_row_count(ledger, "sku_id")
        .withColumn("day", unix_date("date"))
        .withColumns({"mean": mean, "variation": variation})
        .withColumn("usual", level * safe_ratio(weekday, "mean"))
        .filter((col("on_hand_units") == 0) & col("units_sold").isNotNull())
        .select(
            "sku_id",
            "date",
            "units_sold",
            col("demand_units").alias("actual_demand"),
            greatest(sold, "mean").alias("baseline_demand"),
            greatest(sold, usual, cut_short).alias("estimated_demand"),
        )
    )


def _date_ordered_window() -> WindowSpec:
    """Ordered by a column, as windows that are ordered by an expression each sort afresh."""
    return Window.partitionBy("sku_id").orderBy("day")


def _sliding_window_total(total: Column) -> Column:
    """A sum or count as the difference of two running ones; a sliding frame is summed per row."""

    def until(offset: int) -> Column:
        frame = _date_ordered_window().rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(total.over(frame), lit(0))

    return until(LEVEL_WINDOW_DAYS) - until(-LEVEL_WINDOW_DAYS - 1)


def _weekday_total(total: Column) -> Column:
    return coalesce(total.over(Window.partitionBy("sku_id", F.weekday("date"))), lit(0))


def _truncated_logistic_median(floor: Column, centre: Column, scale: Column) -> Column:
    """``floor + scale * ln(2 + exp((centre - floor) / scale))``, in a form that cannot overflow."""
    far_tail = floor + scale * math.log(2)
    return greatest(centre, far_tail) + scale * log1p(
        exp(-F.abs(centre - far_tail) / scale)
    )
