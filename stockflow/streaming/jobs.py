"""Entry points for the streaming jobs that read from landing directories.

Each job processes the available files and returns its output table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import EVENTS, LEDGER
from stockflow.sources.change_log import ChangeLog
from stockflow.sources.warehouse import Warehouse
from stockflow.streaming import alerts, demand, demand_files, exposure, ledger
from stockflow.streaming.events import extract_unique_requests
from stockflow.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    read_csv_stream,
    read_parquet_stream,
)


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger interval and batch size limit for a streaming job.

    Attributes:
        interval: Keep running and trigger a batch at this interval, such as ``"1 minute"``.
        batch_bytes: Maximum input size per micro-batch, in bytes.
    """

    interval: str | None = None
    batch_bytes: int = DEFAULT_BATCH_BYTES


DEFAULT_TRIGGER = TriggerSettings()


def stream_daily_demand(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily demand per SKU from requests, handling duplicate and late events."""
    requests = extract_unique_requests(
        read_parquet_stream(spark, events_dir, EVENTS, pace.batch_bytes)
    )
    demand.start_daily_demand_query(
        requests, output_dir, pace.interval
    ).awaitTermination()
    return ChangeLog(spark, output_dir, demand.DAILY_DEMAND).read()


def stream_recent_demand(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each SKU's demand rate over 28-day windows that slide weekly."""
    requests = extract_unique_requests(
        read_parquet_stream(spark, events_dir, EVENTS, pace.batch_bytes)
    )
    demand.start_demand_windows_query(
        requests, output_dir, pace.interval
    ).awaitTermination()
    return ChangeLog(spark, output_dir, demand.DEMAND_WINDOWS).read()


def stream_load_demand(
    spark: SparkSession,
    csv_dir: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load demand CSV files as they land, keeping only SKUs in the item master in ``data_dir``."""
    lines = read_csv_stream(spark, csv_dir, pace.batch_bytes)
    skus = Warehouse(spark, data_dir).skus
    demand_files.start_demand_load_query(
        lines, skus, output_dir, pace.interval
    ).awaitTermination()
    return demand_files.read_loaded_demand(spark, output_dir)


def stream_action_list(
    spark: SparkSession,
    rows_dir: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update the action list incrementally as ledger rows arrive, without rescanning the history."""
    ledger_stream = read_parquet_stream(spark, rows_dir, LEDGER, pace.batch_bytes)
    skus = Warehouse(spark, data_dir).skus
    ledger.start_action_list_query(
        ledger_stream, skus, output_dir, pace.interval
    ).awaitTermination()
    return ledger.read_action_list(spark, output_dir)


def stream_service_level(
    spark: SparkSession,
    rows_dir: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain weekly service level and lost sales per category as ledger rows arrive."""
    ledger_stream = read_parquet_stream(spark, rows_dir, LEDGER, pace.batch_bytes)
    skus = Warehouse(spark, data_dir).skus
    ledger.start_weekly_service_query(
        ledger_stream, skus, output_dir, pace.interval
    ).awaitTermination()
    return ChangeLog(spark, output_dir, ledger.WEEKLY_SERVICE).read()


def stream_reorder_alerts(
    spark: SparkSession,
    events_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Alert on the requests that bring a SKU's stock down to its reorder point or below zero.

    Files that land together have no guaranteed order, so they are always processed in one batch.
    """
    events = read_parquet_stream(spark, events_dir, EVENTS, batch_bytes=None)
    ledger_df = Warehouse(spark, data_dir).ledger
    alerts.start_reorder_alerts_query(
        events, ledger_df, output_dir, interval
    ).awaitTermination()
    return alerts.read_alerts(spark, output_dir)


def stream_stockout_exposure(
    spark: SparkSession,
    events_dir: str,
    lines_dir: str,
    output_dir: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Match requests with raw ledger lines to count the accounts affected by each stockout day."""
    requests = extract_unique_requests(
        read_parquet_stream(spark, events_dir, EVENTS, pace.batch_bytes), "account_id"
    )
    ledger_lines = read_parquet_stream(spark, lines_dir, LEDGER.raw, pace.batch_bytes)
    exposure.start_stockout_exposure_query(
        requests, ledger_lines, output_dir, pace.interval
    ).awaitTermination()
    return ChangeLog(spark, output_dir, exposure.EXPOSURE).read()
