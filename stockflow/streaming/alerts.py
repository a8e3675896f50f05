"""Alert on the requests that bring a SKU's stock down to its reorder point or below zero.

A stateful function keyed by SKU would send all of a hot SKU's requests to one task. To avoid that
skew, each batch is aggregated per SKU, and requests are sorted only for SKUs that cross a threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from stockflow.operators.actions import latest_state
from stockflow.operators.joins import salted_join
from stockflow.operators.ordered import OrderedBlocks
from stockflow.operators.partitioning import salt
from stockflow.schemas import TOTAL, UNITS, Table, build_schema
from stockflow.sources.change_log import ChangeLog
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import table_path
from stockflow.sources.workspace import stage
from stockflow.streaming.events import deduplicate_events
from stockflow.streaming.feeds import for_each_batch

ALERTS = Table(
    name="reorder_alerts",
    schema=build_schema(
        sku_id=StringType(),
        alert=StringType(),
        event_id=LongType(),
        received_at=TimestampNTZType(),
        balance_units=TOTAL,
    ),
    key=("sku_id", "alert"),
)

BALANCES = Table(
    name="alert_balances",
    schema=build_schema(
        sku_id=StringType(),
        reorder_point=UNITS,
        stock=UNITS,
        taken=LongType(),
        last=build_schema(received_at=TimestampNTZType(), event_id=LongType()),
    ),
    key=("sku_id",),
)

_EVENT_ORDER_COLUMNS = ["received_at", "event_id"]


def start_reorder_alerts_query(
    events: DataFrame, ledger: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each alert type to ALERTS once per SKU, starting from its latest stock in ``ledger``.

    Alerts cannot be retracted, so a SKU's new events must sort after those of earlier batches by
    ``received_at`` and ``event_id``; otherwise the query fails. Retries are idempotent: a replayed
    batch starts from the same BALANCES and overwrites only its own alerts.
    """
    spark = events.sparkSession
    balance_log = ChangeLog(spark, f"{output_dir}/progress", BALANCES)
    initial_balances = (
        latest_state(ledger)
        .dropna(subset=["on_hand_units", "reorder_point"])
        .withColumns(
            {"stock": col("on_hand_units"), "taken": lit(0), "last": lit(None)}
        )
        .select(*(col(field.name).cast(field.dataType) for field in BALANCES.schema))
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        sort_key = struct(*_EVENT_ORDER_COLUMNS)
        batch_totals = requests.groupBy("sku_id").agg(
            F.sum("demand_units").alias("units"),
            F.min(sort_key).alias("from"),
            F.max(sort_key).alias("to"),
        )
        prior_balances = (
            balance_log.look_up(batch_totals.select("sku_id"), batch_id)
            if batch_id
            else initial_balances
        )
        updates = {
            "taken_before": col("taken"),
            "taken": col("taken") + coalesce("units", lit(0)),
            "overtaken": col("from") < col("last"),
            "last": coalesce("to", "last"),
        }
        balances = stage(
            prior_balances.join(batch_totals, "sku_id", "left").withColumns(updates),
            "balances",
        )
        if late_row := balances.filter("overtaken").first():
            raise ValueError(
                f"event {late_row['from'].event_id} of {late_row.sku_id} came out of order"
            )
        new_alerts = _detect_new_alerts(
            requests, balances.select(*BALANCES.columns[:-1], "taken_before")
        )
        new_alerts.write.parquet(
            f"{table_path(output_dir, ALERTS.name)}/batch={batch_id}", "overwrite"
        )
        balance_log.append(balances, batch_id)

    demand_events = events.filter(col("demand_units") > 0)
    requests = deduplicate_events(
        demand_events, "sku_id", "demand_units", "received_at"
    )
    return for_each_batch(requests, process_batch, output_dir, ALERTS.name, interval)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts raised so far."""
    return StoredTable(spark, output_dir, ALERTS).read().drop("batch")


def _detect_new_alerts(requests: DataFrame, balances: DataFrame) -> DataFrame:
    triggered_skus = balances.filter(size(_newly_triggered_alerts()) > 0).drop("taken")
    salted = requests.withColumn("salt", salt(requests, "event_id"))
    ordered = OrderedBlocks.of(
        salted_join(salted, triggered_skus, ["sku_id"], "salt"),
        _EVENT_ORDER_COLUMNS,
        ["sku_id"],
    )
    return (
        ordered.running_total("demand_units", "in_batch")
        .withColumn("taken", col("taken_before") + col("in_batch"))
        .withColumn("alert", explode(_newly_triggered_alerts()))
        .groupBy("sku_id", "alert")
        .agg(
            min_by("event_id", "taken").alias("event_id"),
            min_by("received_at", "taken").alias("received_at"),
            (F.max("stock") - F.min("taken")).cast(TOTAL).alias("balance_units"),
        )
    )


def _newly_triggered_alerts() -> Column:
    """Return the alerts that are active at cumulative demand ``taken`` but not ``taken_before``.

    Balances only decrease, so no earlier batch can have raised these alerts.
    """

    def active_alerts(cumulative_demand: Column) -> Column:
        balance = when(cumulative_demand > 0, col("stock") - cumulative_demand)
        reorder_alert = when(balance <= col("reorder_point"), "reorder")
        return array_compact(array(reorder_alert, when(balance < 0, "stockout")))

    return array_except(active_alerts(col("taken")), active_alerts(col("taken_before")))
