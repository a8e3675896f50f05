"""Deduplicate event streams, regardless of how often or how late events are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from stockflow.operators.requests import is_valid_request
from stockflow.streaming.feeds import pre_deduplicate


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, deduplicated by ``event_id``.

    Ids are never evicted from the state store, so files may arrive in any order.
    """
    return pre_deduplicate(events.select("event_id", *columns)).dropDuplicates(
        ["event_id"]
    )


def extract_unique_requests(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated valid requests with event id, SKU, ``date``, units and ``extra_cols``."""
    requests = events.filter(is_valid_request()).withColumn(
        "date", to_date("requested_at")
    )
    return deduplicate_events(requests, "sku_id", "date", "demand_units", *extra_cols)
