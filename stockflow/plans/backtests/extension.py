"""Incrementally extend the ledger with new demand, one month at a time, from saved state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow.functions.dates import DateSpan
from stockflow.operators import continuation
from stockflow.operators.replay import MOVEMENT_COLUMNS
from stockflow.operators.requests import aggregate_daily_requests
from stockflow.schemas import LEDGER, Table
from stockflow.sources.paths import Location
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workspace import discarding_stages, new_temp_path, stage

EXTENDED_LEDGER = Table(
    name="extended_ledger",
    schema=StructType(
        [
            LEDGER.schema[name]
            for name in (*LEDGER.key, "demand_units", *MOVEMENT_COLUMNS)
        ]
    ),
    key=LEDGER.key,
    dated_by="date",
)


@discarding_stages()
def extend_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2026, 4, 1),
    end: date = date(2026, 6, 30),
) -> DataFrame:
    """Replay a period's requests from the ledger's closing state and return the new daily rows.

    Each month's closing state is written after its rows and acts as the completion marker.
    A rerun with the same ``output_dir`` and ``start`` skips completed months.
    """
    span = DateSpan(start, end)
    output_dir = output_dir or new_temp_path(spark, "extended-ledger")
    warehouse = Warehouse(spark, data_dir)
    extended_ledger = StoredTable(spark, output_dir, EXTENDED_LEDGER)
    state_dir = Location(spark, f"{output_dir}/closing_state")
    saved_dates = [
        name for name in state_dir.names() if (state_dir / name / "_SUCCESS").exists()
    ]
    last_completed_date = max(map(date.fromisoformat, saved_dates), default=date.min)
    pending_months = [
        month for month in span.by_month() if month.end > last_completed_date
    ]
    if not pending_months:
        return extended_ledger.read_slice(span)

    demand = stage(
        aggregate_daily_requests(
            warehouse.events, DateSpan(pending_months[0].start, end)
        ),
        "new-demand",
    )
    state = continuation.closing_state(warehouse.ledger, warehouse.skus, span)
    for month in pending_months:
        if month.start > start:
            previous_month_end = month.start - timedelta(days=1)
            state = spark.read.schema(state.schema).parquet(
                f"{state_dir.path}/{previous_month_end}"
            )
        partition_dir = extended_ledger.period_folder(month.start.replace(day=1))
        movements = continuation.continue_ledger(state, demand, month)
        movements.write.mode("overwrite").parquet(partition_dir.path)
        closing_state = continuation.advance_state(
            state, extended_ledger.read_slice(month)
        )
        closing_state.write.mode("overwrite").parquet(f"{state_dir.path}/{month.end}")
    return extended_ledger.read_slice(span)
