"""Per-SKU demand forecasts for intermittent and bulk items."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    element_at,
    lag,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from stockflow.functions.stock import is_serialised
from stockflow.functions.windows import sku_date_window, unbounded_frame
from stockflow.operators import recurrences
from stockflow.operators.joins import filter_known_skus
from stockflow.operators.series import array_total, demand_series
from stockflow.schemas import FACTOR

SMOOTHING_WEIGHTS = tuple(Decimal("0.01") * step for step in range(1, 51))
TIE_TOLERANCE = 1e-9


def croston_forecast(
    demand: DataFrame, skus: DataFrame, alpha: float = 0.1
) -> DataFrame:
    """Forecast serialised SKUs with Croston's method: smoothed size divided by smoothed interval.

    Smoothing with a fixed ``alpha`` expands to a weighted sum, so no recurrence is needed.
    """
    first_dates_df = demand.groupBy("sku_id").agg(F.min("date").alias("first_date"))
    sales_df = (
        first_dates_df.join(skus.filter(is_serialised()), "sku_id")
        .join(demand.filter(col("demand_units") > 0), "sku_id", "left")
        .withColumn("number", row_number().over(sku_date_window()))
    )
    previous_date = coalesce(
        lag("date").over(sku_date_window()), date_sub("first_date", 1)
    )
    num_later_sales = count("*").over(unbounded_frame(sku_date_window())) - col(
        "number"
    )
    decay_weight = when(col("number") == 1, 1).otherwise(alpha) * F.pow(
        1 - alpha, num_later_sales
    )
    daily_forecast = coalesce(col("smoothed_size") / col("smoothed_interval"), lit(0.0))
    return (
        sales_df.withColumns(
            {"interval": datediff("date", previous_date), "share": decay_weight}
        )
        .groupBy("sku_id", "lead_time_days")
        .agg(
            count("date").alias("demand_days"),
            F.sum(col("share") * col("demand_units")).alias("smoothed_size"),
            F.sum(col("share") * col("interval")).alias("smoothed_interval"),
        )
        .withColumn("daily_forecast", daily_forecast)
        .withColumn("lead_time_forecast", daily_forecast * col("lead_time_days"))
        .drop("lead_time_days")
    )


def smoothing_forecast(
    demand: DataFrame,
    skus: DataFrame,
    weights: Sequence[Decimal] = SMOOTHING_WEIGHTS,
    warm_up_days: int = 28,
) -> DataFrame:
    """Forecast bulk SKUs with exponential smoothing.

    Each SKU uses the weight with the lowest squared error; ties go to the smallest weight.
    """
    weights = sorted(weights)
    evaluation_days = size("demand") - warm_up_days
    series = (
        filter_known_skus(demand_series(demand), skus.filter(~is_serialised()))
        .filter(evaluation_days > 0)
        .select(
            "sku_id",
            evaluation_days.alias("days"),
            (array_total(F.slice("demand", 1, warm_up_days)) / warm_up_days).alias(
                "opening_level"
            ),
            F.slice("demand", warm_up_days + 1, evaluation_days).alias("demand"),
        )
    )
    evaluate_weights = partial(
        recurrences.smoothing_trials,
        carried=["sku_id", "days"],
        weights=list(map(float, weights)),
    )
    trials_df = series.mapInArrow(
        evaluate_weights,
        "sku_id string, days int, levels array<double>, squared_errors array<double>",
    )
    is_min_error = transform(
        "squared_errors", lambda error: error <= col("least") * (1 + TIE_TOLERANCE)
    )
    best_index = col("best")
    return (
        trials_df.withColumn("least", array_min("squared_errors"))
        .withColumn("best", array_position(is_min_error, True).cast("int"))
        .select(
            "sku_id",
            element_at(lit(weights), best_index).cast(FACTOR).alias("alpha"),
            element_at("levels", best_index).alias("daily_forecast"),
            sqrt(element_at("squared_errors", best_index) / col("days")).alias("rmse"),
        )
    )
