"""Demand profiling: planned and fitted curves, pattern classification, drift and spike detection.

Zero-demand days do not affect sums, so these operators use the stored rows without filling gaps.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    greatest,
    lit,
    sqrt,
    unix_date,
    when,
)

from stockflow.functions.arithmetic import (
    WIDE_INTEGER,
    clip_lower,
    decimal_sum,
    population_stddev,
    percent,
    safe_ratio,
    scaled_variance,
    square,
    sum_of_products,
    sum_of_squares,
)
from stockflow.functions.dates import DAYS_PER_YEAR, DateSpan
from stockflow.functions.stock import (
    is_overstock,
    planned_demand,
    is_stockout,
    weekly_seasonality,
)
from stockflow.functions.windows import (
    sku_date_window,
    sku_day_number_window,
    trailing_sum,
    unbounded_frame,
)
from stockflow.operators.series import series_length_days, sku_calendar
from stockflow.settings import DEFAULT_POLICY

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = Decimal("1.32")
SIZE_CV2_THRESHOLD = Decimal("0.49")

MIN_FITTED_BASE = 0.001


def expected_demand(skus: DataFrame, span: DateSpan) -> DataFrame:
    """Return each SKU's planned demand for every day of the span."""
    planned_units = planned_demand(col("date"), lit(span.start))
    return sku_calendar(skus, span).select(
        "sku_id", "date", planned_units.alias("expected_units")
    )


def plan_accuracy(demand: DataFrame, skus: DataFrame) -> DataFrame:
    """Compare planned with actual demand per SKU, over the days that have a demand record."""
    planned_units = planned_demand(col("date"), col("first_date"))
    total_abs_error = F.sum(F.abs(col("demand_units") - col("planned")))
    return (
        demand.withColumn("first_date", first("date").over(sku_date_window()))
        .join(skus, "sku_id")
        .withColumn("planned", planned_units)
        .groupBy("sku_id")
        .agg(
            count("*").alias("days"),
            F.sum("demand_units").alias("actual_units"),
            F.sum("planned").alias("planned_units"),
            percent(total_abs_error, F.sum("demand_units")).alias("error_pct"),
        )
    )


def demand_pattern_classes(demand: DataFrame) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy by frequency and size variation."""
    sums_df = demand.groupBy("sku_id").agg(
        series_length_days().cast("long").alias("days"),
        count_if(col("demand_units") > 0).alias("demand_days"),
        F.sum("demand_units").cast(WIDE_INTEGER).alias("units"),
        sum_of_squares("demand_units").alias("squares"),
    )
    scaled_size_variance = scaled_variance("demand_days", "units", "squares")
    units_squared = col("units") * col("units")
    is_frequent = col("days") < col("demand_days") * ADI_THRESHOLD
    threshold_numerator, threshold_denominator = SIZE_CV2_THRESHOLD.as_integer_ratio()
    has_low_cv2 = (
        scaled_size_variance * threshold_denominator
        < units_squared * threshold_numerator
    )
    return sums_df.select(
        "sku_id",
        "days",
        "demand_days",
        safe_ratio("days", "demand_days").alias("mean_interval"),
        safe_ratio(scaled_size_variance, units_squared).alias("size_cv2"),
        when(col("demand_days") == 0, "none")
        .when(is_frequent & has_low_cv2, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_cv2, "intermittent")
        .otherwise("lumpy")
        .alias("pattern"),
    )


def demand_drift_outcomes(
    demand: DataFrame,
    ledger: DataFrame,
    window_days: int = DEFAULT_POLICY.policy_window,
) -> DataFrame:
    """Compare demand in each SKU's first and last ``window_days``, with recent stock outcomes."""
    is_early = (
        datediff("date", F.min("date").over(unbounded_frame(sku_date_window())))
        < window_days
    )
    is_late = (
        datediff(F.max("date").over(unbounded_frame(sku_date_window())), "date")
        < window_days
    )
    window_totals_df = (
        demand.withColumns({"is_early": is_early, "is_late": is_late})
        .groupBy("sku_id")
        .agg(
            series_length_days().alias("days"),
            F.max("date").alias("last_date"),
            F.sum(when(col("is_early"), col("demand_units"))).alias("early_demand"),
            F.sum(when(col("is_late"), col("demand_units"))).alias("late_demand"),
        )
        .filter(col("days") >= 2 * window_days)
    )
    stock_issues_df = ledger.filter(
        is_stockout() | is_overstock() | (col("lost_sales_value") != 0)
    )
    is_recent = datediff("last_date", "date").between(0, window_days - 1)
    early = col("early_demand")
    late = col("late_demand")
    drift = (
        when(late > early, "growing").when(late < early, "shrinking").otherwise("flat")
    )
    return (
        window_totals_df.join(stock_issues_df, "sku_id", "left")
        .groupBy("sku_id", "early_demand", "late_demand")
        .agg(
            safe_ratio(late, early).alias("drift_ratio"),
            drift.alias("drift"),
            count_if(is_recent & is_stockout()).alias("stockout_days"),
            count_if(is_recent & is_overstock()).alias("overstock_days"),
            decimal_sum(when(is_recent, col("lost_sales_value"))).alias(
                "lost_sales_value"
            ),
        )
    )


def demand_spikes(
    demand: DataFrame,
    ledger: DataFrame,
    window_days: int = DEFAULT_POLICY.recent_window,
    z_threshold: int = 3,
) -> DataFrame:
    """Return days whose demand z-score over the preceding ``window_days`` exceeds ``z_threshold``.

    The standard deviation is floored at 1. The comparison uses integer arithmetic, so it is exact.
    """
    units = col("demand_units")
    trailing_sums_df = demand.withColumns(
        {
            "age": datediff("date", first("date").over(sku_day_number_window())),
            "units": trailing_sum(units, window_days + 1) - units,
            "squares": trailing_sum(square(units), window_days + 1) - square(units),
        }
    )
    scaled_excess = (units.cast("long") * window_days - col("units")).cast(WIDE_INTEGER)
    spikes_df = trailing_sums_df.filter(
        (col("age") >= window_days)
        & (scaled_excess > z_threshold * window_days)
        & (
            scaled_excess * scaled_excess
            > scaled_variance(lit(window_days), "units", "squares") * z_threshold**2
        )
    )
    stockouts_df = ledger.filter(is_stockout()).select("sku_id", "date", "is_stockout")
    stddev = greatest(population_stddev(lit(window_days), "units", "squares"), lit(1))
    return spikes_df.join(stockouts_df, ["sku_id", "date"], "left").select(
        "sku_id",
        "date",
        "demand_units",
        (col("units") / window_days).alias("baseline_mean"),
        safe_ratio(scaled_excess, stddev * window_days).alias("score"),
        col("is_stockout").isNotNull().alias("stocked_out"),
    )


def fit_demand_shape(demand: DataFrame, min_days: int = 28) -> DataFrame:
    """Estimate each SKU's base rate, yearly trend, weekly amplitude and noise by least squares.

    Centring time and the weekly seasonal term reduces the normal equations to a 2x2 system.
    """
    time_time, time_wave, wave_wave, time_units, wave_units = map(
        col, ("time_time", "time_wave", "wave_wave", "time_units", "wave_units")
    )
    determinant = time_time * wave_wave - time_wave * time_wave
    fitted_df = _centred_products(demand, min_days).withColumns(
        {
            "slope": (time_units * wave_wave - wave_units * time_wave) / determinant,
            "swing": (wave_units * time_time - time_units * time_wave) / determinant,
        }
    )
    slope, amplitude = col("slope"), col("swing")
    intercept = (
        col("mean_units") - slope * col("mean_time") - amplitude * col("mean_wave")
    )
    valid_intercept = when(intercept > MIN_FITTED_BASE, intercept)
    residual_ss = clip_lower(
        col("units_units") - slope * time_units - amplitude * wave_units, 0
    )
    return fitted_df.select(
        "sku_id",
        "days",
        intercept.alias("base_daily_demand"),
        (slope * DAYS_PER_YEAR / valid_intercept).alias("trend_per_year"),
        (amplitude / valid_intercept).alias("weekly_amplitude"),
        safe_ratio(sqrt(residual_ss / col("days")), "mean_units").alias("noise_cv"),
    )


def _centred_products(demand: DataFrame, min_days: int) -> DataFrame:
    """Compute per-SKU means and centred cross-product sums of time, seasonality (wave) and units.

    The sums that involve demand come from a single aggregation. The calendar-only sums have closed
    forms, because a series covers consecutive days and the seasonal term repeats weekly.
    """
    units = col("demand_units")
    sums_df = (
        demand.groupBy("sku_id")
        .agg(
            F.min("date").alias("first_date"),
            series_length_days().cast("long").alias("days"),
            F.sum(units).cast(WIDE_INTEGER).alias("units"),
            sum_of_squares(units).alias("squares"),
            sum_of_products(units, unix_date("date")).alias("dated"),
            F.sum(units * weekly_seasonality("date")).alias("waved"),
        )
        .filter(col("days") >= min_days)
    )
    days = col("days").cast("double")
    mean_time = (days - 1) / 2
    mean_units = col("units") / days
    wave_sum = wave_squares = time_wave = lit(0.0)
    for offset in range(7):
        weekday_count = ceil((days - offset) / 7)
        wave = weekly_seasonality(date_add("first_date", offset))
        wave_sum += weekday_count * wave
        wave_squares += weekday_count * wave * wave
        time_wave += (
            weekday_count * wave * (offset + 7 * (weekday_count - 1) / 2 - mean_time)
        )
    twice_midpoint = unix_date("first_date") * 2 + col("days") - 1
    return sums_df.withColumns(
        {
            "mean_time": mean_time,
            "mean_wave": wave_sum / days,
            "mean_units": mean_units,
            "time_time": days * (days * days - 1) / 12,
            "time_wave": time_wave,
            "time_units": (col("dated") * 2 - col("units") * twice_midpoint) * 0.5,
            "wave_wave": wave_squares - wave_sum * wave_sum / days,
            "wave_units": col("waved") - mean_units * wave_sum,
            "units_units": scaled_variance("days", "units", "squares") / days,
        }
    )
