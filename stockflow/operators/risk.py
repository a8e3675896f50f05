"""Predict near-term stockout risk with a model trained on the ledger."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    greatest,
    last,
    least,
    lit,
    log,
    log1p,
    sqrt,
    tanh,
    when,
)

from stockflow.functions.dates import date_literal
from stockflow.functions.stock import date_if, is_serialised, is_stockout
from stockflow.functions.windows import (
    sku_day_number_window,
    so_far,
    trailing_sum,
    unbounded_frame,
)
from stockflow.settings import DEFAULT_POLICY
from stockflow.sources.workspace import stage

RECENT_DAYS = DEFAULT_POLICY.recent_window
L2_PENALTY = 1e-4
CONVERGENCE_TOLERANCE = 1e-3


def build_stockout_examples(
    ledger: DataFrame, skus: DataFrame, horizon: int = 7
) -> DataFrame:
    """Build a ``label`` and feature columns for each non-stockout day with a known outcome.

    The label indicates whether a stockout followed within ``horizon`` days. To avoid leakage,
    features use only the item master and the ledger up to and including that day. They are never
    null.
    """
    history_window = so_far(sku_day_number_window())
    horizon_window = sku_day_number_window().rangeBetween(1, horizon)
    demand = greatest("demand_units", lit(0))
    recent_rate = trailing_sum(demand, RECENT_DAYS) / trailing_sum(lit(1), RECENT_DAYS)
    stockout_flag = is_stockout().cast("int")

    def forward_fill(name: str) -> Column:
        return greatest(
            last(name, ignorenulls=True).over(history_window).cast("double"), lit(0)
        )

    def days_since(condition: Column) -> Column:
        return datediff("date", F.max(date_if(condition)).over(history_window))

    daily_stats = ledger.select(
        "sku_id",
        "date",
        "is_stockout",
        datediff(
            F.max("date").over(unbounded_frame(sku_day_number_window())), "date"
        ).alias("days_left"),
        coalesce(F.max(stockout_flag).over(horizon_window), lit(0)).alias("label"),
        forward_fill("on_hand_units").alias("stock"),
        forward_fill("reorder_point").alias("point"),
        (forward_fill("in_transit_units") > 0).alias("awaiting"),
        recent_rate.alias("recent_rate"),
        avg(demand).over(history_window).alias("overall_rate"),
        avg(stockout_flag).over(history_window).alias("stockout_rate"),
        days_since(col("order_placed_units") > 0).alias("since_order"),
        days_since(is_stockout()).alias("since_stockout"),
    )
    examples = daily_stats.filter(
        (col("is_stockout") == 0) & (col("days_left") >= horizon)
    )
    features = [
        coalesce(feature.cast("float"), lit(0).cast("float")).alias(name)
        for name, feature in _feature_columns(horizon).items()
    ]
    return examples.join(skus, "sku_id", "left").select(
        "sku_id", "date", "label", *features
    )


def stockout_risk(
    ledger: DataFrame, skus: DataFrame, horizon: int = 7, scored_days: int = 63
) -> DataFrame:
    """Score the examples from the last ``scored_days`` days with a logistic regression.

    Training data ends ``horizon`` days before the split, so no label leaks from the scored period.
    """
    split_date = date_sub(
        date_literal(ledger.agg(F.max("date")).first()[0]), scored_days
    )
    examples = stage(build_stockout_examples(ledger, skus, horizon), "stockout-cases")
    risk = _fit_logistic_regression(
        examples.filter(col("date") <= date_sub(split_date, horizon))
    )
    return examples.filter(col("date") > split_date).select(
        "sku_id", "date", "label", risk.alias("risk")
    )


def _feature_columns(horizon: int) -> dict[str, Column]:
    stock = col("stock")
    has_open_order = col("awaiting")
    demand_rate = 0.75 * col("recent_rate") + 0.25 * col("overall_rate") + 0.01
    days_until_due = greatest(
        col("lead_time_days").cast("long") - col("since_order"), lit(1)
    )
    days_until_supply = when(
        has_open_order, least(days_until_due, lit(horizon))
    ).otherwise(horizon)

    def headroom(days: Column) -> Column:
        """Return the tanh of an approximate z-score of stock against demand over ``days``."""
        expected_demand = demand_rate * days
        return tanh(
            (stock - expected_demand)
            / (2 * sqrt(expected_demand) + 0.4 * expected_demand)
        )

    lead_time = greatest("lead_time_days", lit(1))
    return {
        "headroom_until_supply": headroom(days_until_supply),
        "headroom_over_horizon": headroom(lit(horizon)),
        "log_cover": log1p(stock / demand_rate),
        "log_rate": log(demand_rate),
        "awaiting_order": has_open_order,
        "unsupplied_share": days_until_supply / horizon,
        "log_lead_time": log(lead_time),
        "reorder_point_cover": tanh(col("point") / (demand_rate * lead_time)),
        "stockout_habit": sqrt("stockout_rate"),
        "stockout_recency": exp(-col("since_stockout") / RECENT_DAYS),
        "serialised": is_serialised(),
    }


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Return the fitted probability as a column, or the base rate if there is only one class."""
    base_rate = training.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return lit(base_rate)
    feature_names = training.drop("sku_id", "date", "label").columns
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(training)
    model = LogisticRegression(regParam=L2_PENALTY, tol=CONVERGENCE_TOLERANCE).fit(
        assembled
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_names, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
