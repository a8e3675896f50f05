"""Daily demand forecasting with a pooled model trained across all SKUs."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    concat,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
)

from stockflow.functions.arithmetic import total
from stockflow.functions.dates import date_literal, inclusive_day_count
from stockflow.functions.stock import is_serialised
from stockflow.operators.series import array_total, demand_series
from stockflow.settings import DEFAULT_POLICY
from stockflow.sources.workspace import checkpoint

HISTORY_WEEKS = 16
HISTORY_DAYS = HISTORY_WEEKS * 7
LEVEL_DAYS = 28
MEDIAN_DAYS = 35
NUM_GROUPS = 4
MIN_RELATIVE_GAIN = 0.03

# Offsets from the demand level: last week's mean, HISTORY_WEEKS mean, median and weekday effect.
FEATURES = ("last_week", "history", "median", "weekday")


def demand_forecast(
    demand: DataFrame,
    skus: DataFrame,
    horizon: int = 28,
    policy_window: int = DEFAULT_POLICY.policy_window,
) -> DataFrame:
    """Forecast the last ``horizon`` days as a holdout, with actuals and the policy's baseline mean.

    SKUs are grouped by serialised or bulk, and by regular or intermittent demand. A group's
    forecast is the mean of the last four weeks, adjusted by a weighted sum of FEATURES. The weights
    are fitted on rolling forecast origins from every SKU, however short its history. The median or
    the baseline mean replaces that rate only where it was clearly better on the training data.
    """
    cutoff = date_sub(date_literal(demand.agg(F.max("date")).first()[0]), horizon)
    series = demand_series(demand.filter(col("date") <= cutoff))
    history = checkpoint(
        series.join(skus.select("sku_id", "tracking_type"), "sku_id", "left")
    )
    training_rows = _build_training_rows(history, horizon, policy_window)
    candidates = _candidate_forecasts(_fit_feature_weights(training_rows))
    forecast = array(*candidates)[
        lit(_select_best_methods(training_rows, candidates))[col("group")]
    ]

    age_days = inclusive_day_count("first_date", cutoff)
    zero_padding = array_repeat(
        lit(0), least(age_days - size("demand"), lit(HISTORY_DAYS))
    )
    series_at_cutoff = history.filter(age_days >= policy_window).withColumns(
        {"demand": concat("demand", zero_padding), "age": age_days}
    )
    features = _build_series_features(
        series_at_cutoff, size("demand"), policy_window, "sku_id"
    )
    holdout = demand.filter(col("date") > cutoff).join(features, "sku_id")
    return _with_weekday(holdout, datediff("date", cutoff) - 1).select(
        "sku_id",
        "date",
        col("demand_units").alias("actual_units"),
        "baseline_units",
        forecast.alias("forecast_units"),
    )


def _build_training_rows(
    history: DataFrame, horizon: int, policy_window: int
) -> DataFrame:
    """Build training rows pairing the features at rolling origins with the subsequent demand."""
    series_length = size("demand")
    age_days = col("age")
    last_origin = greatest(series_length - horizon, ceil(series_length / 2)).cast("int")
    origins = history.withColumn(
        "age", explode(sequence(last_origin, lit(1), lit(-horizon)))
    )
    origins = origins.withColumn("following", F.slice("demand", age_days + 1, horizon))
    features = checkpoint(
        _build_series_features(origins, age_days, policy_window, "following")
    )
    daily_rows = features.select("*", posexplode("following").alias("ahead", "actual"))
    return _with_weekday(daily_rows, col("ahead"))


def _build_series_features(
    series: DataFrame, end: Column, policy_window: int, carried: str
) -> DataFrame:
    """Compute each series' group, level, features and baseline from the days up to ``end``.

    ``series`` must have an ``age`` column, in days. The ``carried`` column is passed through.
    """

    def observed_days(days: int) -> Column:
        return least("age", lit(days))

    def trailing_mean(days: int) -> Column:
        return array_total(F.slice("recent", -days, days)) / observed_days(days)

    def weekday_effect(offset: Column) -> Column:
        """Return the weekday effect, shrunk towards 0 when few weeks are observed."""
        weekday_indices = sequence(offset, lit(HISTORY_DAYS - 1), lit(7))
        units = array_total(transform(weekday_indices, lambda day: get("recent", day)))
        weeks = floor((observed_days(HISTORY_DAYS) + offset) / 7)
        return (units - weeks * col("long_level")) / HISTORY_WEEKS

    padded_demand = concat(array_repeat(lit(0), HISTORY_DAYS), "demand")
    sorted_recent = sort_array(
        F.slice("recent", -observed_days(MEDIAN_DAYS), MEDIAN_DAYS)
    )
    baseline_mean = array_total(
        F.slice("demand", 1, observed_days(policy_window))
    ) / observed_days(policy_window)
    level, median = col("level"), col("median")
    return (
        series.withColumn("recent", F.slice(padded_demand, end + 1, HISTORY_DAYS))
        .withColumns(
            {
                "level": trailing_mean(LEVEL_DAYS),
                "long_level": trailing_mean(HISTORY_DAYS),
                "median": sorted_recent[shiftright(observed_days(MEDIAN_DAYS), 1)],
            }
        )
        .select(
            carried,
            "level",
            (2 * is_serialised().cast("int") + (median > 0).cast("int")).alias("group"),
            (trailing_mean(7) - level).alias("last_week"),
            (col("long_level") - level).alias("history"),
            (median - level).alias("median"),
            transform(sequence(lit(0), lit(6)), weekday_effect).alias("weekdays"),
            baseline_mean.alias("baseline_units"),
        )
    )


def _with_weekday(df: DataFrame, day_offset: Column) -> DataFrame:
    return df.withColumn("weekday", get("weekdays", day_offset % 7))


def _fit_feature_weights(training_rows: DataFrame) -> np.ndarray:
    """Fit each group's least-squares FEATURES weights from a Gram matrix built in a single pass.

    Rows are down-weighted by their level, so that squared error approximates absolute error.
    """
    terms = [*map(col, FEATURES), col("actual") - col("level")]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = _sum_by_group(
        training_rows,
        [terms[i] * terms[j] / (1 + col("level")) for i, j in index_pairs],
    )
    gram = np.zeros((NUM_GROUPS, len(terms), len(terms)))
    for (i, j), values in zip(index_pairs, sums.T):
        gram[:, i, j] = gram[:, j, i] = values
    # Ridge regularization keeps a group with few samples close to its unadjusted level.
    return np.linalg.solve(gram[:, :-1, :-1] + np.eye(len(FEATURES)), gram[:, :-1, -1:])


def _candidate_forecasts(weights: np.ndarray) -> list[Column]:
    """Return the candidate forecasts: adjusted rate, recent median and baseline mean."""
    weight_columns = (
        lit(group_weights)[col("group")]
        for group_weights in weights[:, :, 0].T.tolist()
    )
    rate = col("level") + sum(
        col(name) * weight for name, weight in zip(FEATURES, weight_columns)
    )
    median = rint(col("level") + col("median"))
    return [greatest(rate, lit(0.0)), median, col("baseline_units")]


def _select_best_methods(
    training_rows: DataFrame, candidates: list[Column]
) -> list[int]:
    """Return the index of each group's best candidate. A rate can drive orders but a zero median
    cannot, so an alternative must save MIN_RELATIVE_GAIN of the absolute error over all groups.
    """
    errors = _sum_by_group(
        training_rows, [F.abs(col("actual") - candidate) for candidate in candidates]
    )
    errors[:, 1:] += MIN_RELATIVE_GAIN * errors[:, 0].sum()
    return errors.argmin(axis=1).tolist()


def _sum_by_group(df: DataFrame, values: list[Column]) -> np.ndarray:
    """Sum ``values`` by group in integer thousandths, so results do not depend on partitioning."""
    fixed_point_sums = (
        total(rint(value * 1000).cast("decimal(28,0)")) for value in values
    )
    sums = np.zeros((NUM_GROUPS, len(values)))
    for group, *thousandths in df.groupBy("group").agg(*fixed_point_sums).collect():
        sums[group] = np.array(thousandths, float) / 1000
    return sums
