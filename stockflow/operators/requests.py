"""Customer request events. Data can be heavily skewed, so no SKU is confined to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    to_date,
    when,
)

from stockflow.functions.arithmetic import total
from stockflow.functions.dates import DateSpan
from stockflow.functions.windows import reaches_cumulative_share
from stockflow.operators.actions import latest_state
from stockflow.operators.ordered import OrderedBlocks
from stockflow.operators.series import sku_calendar
from stockflow.schemas import UNITS


def is_valid_request() -> Column:
    """Return whether an event has a SKU, a request timestamp and a positive quantity."""
    return (
        col("sku_id").isNotNull()
        & col("requested_at").isNotNull()
        & (col("demand_units") > 0)
    )


def deduplicate_requests(events: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid requests with their id, SKU, request ``date``, quantity and ``columns``.

    Duplicate events are identical in all columns, so ``distinct`` is enough to remove them.
    """
    request_date = to_date("requested_at").alias("date")
    return (
        events.filter(is_valid_request())
        .select("event_id", "sku_id", request_date, "demand_units", *columns)
        .distinct()
    )


def aggregate_daily_requests(events: DataFrame, span: DateSpan) -> DataFrame:
    """Sum requested units per SKU and date within ``span``, omitting days without requests."""
    return (
        deduplicate_requests(events)
        .filter(span.holds(col("date")))
        .groupBy("sku_id", "date")
        .agg(F.sum("demand_units").alias("demand_units"))
    )


def densify_demand(demand: DataFrame, skus: DataFrame, span: DateSpan) -> DataFrame:
    """Return demand for every SKU and date in ``span``, filling missing days with 0."""
    calendar = sku_calendar(skus.select("sku_id"), span)
    return calendar.join(demand, ["sku_id", "date"], "left").fillna({"demand_units": 0})


def late_demand_report(events: DataFrame, closing_pct: int = 99) -> DataFrame:
    """Report late-arriving and duplicate events per request date.

    ``days_to_close`` is the number of days until ``closing_pct`` percent of the units had arrived.
    """
    request_date = to_date("requested_at")
    delay = col("delay")
    requests = (
        events.filter(is_valid_request())
        .groupBy(
            "event_id",
            request_date.alias("date"),
            datediff(to_date("received_at"), request_date).alias("delay"),
            "demand_units",
        )
        .agg(count("*").alias("copies"))
    )
    totals_by_delay = requests.groupBy("date", "delay").agg(
        count("*").alias("requests"),
        F.sum(col("copies") - 1).alias("repeats"),
        F.sum("demand_units").alias("units"),
    )
    delay_window = Window.partitionBy("date").orderBy("delay")
    return (
        totals_by_delay.withColumn(
            "closes", reaches_cumulative_share("units", closing_pct, delay_window)
        )
        .groupBy("date")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("repeats").alias("repeated_rows"),
            F.sum("units").alias("demand_units"),
            total(when(delay >= 1, col("units"))).alias("late_units"),
            total(when(delay >= 7, col("units"))).alias("week_late_units"),
            F.min(when(col("closes"), delay)).alias("days_to_close"),
        )
    )


def allocate_stock(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Allocate on-hand stock, then in-transit stock, to requests in FIFO order."""
    supply = latest_state(ledger).select(
        "sku_id",
        greatest("on_hand_units", lit(0)).alias("stock"),
        greatest("in_transit_units", lit(0)).alias("transit"),
    )
    requests = deduplicate_requests(events, "requested_at").drop("date")
    request_blocks = OrderedBlocks.of(
        requests, ["requested_at", "event_id"], by=["sku_id"]
    )
    cumulative_requests = request_blocks.running_total(
        "demand_units", "asked", per_group=supply
    )
    requested = col("demand_units")

    def allocate_from(available: Column) -> Column:
        return least(
            requested, greatest(available - (col("asked") - requested), lit(0))
        )

    from_stock = allocate_from(col("stock"))
    allocated = allocate_from(col("stock") + col("transit"))
    return cumulative_requests.select(
        "event_id",
        "sku_id",
        "demand_units",
        from_stock.cast(UNITS).alias("from_stock"),
        (allocated - from_stock).cast(UNITS).alias("from_transit"),
        (requested - allocated).cast(UNITS).alias("uncovered_units"),
    )
