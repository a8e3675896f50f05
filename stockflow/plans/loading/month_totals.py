"""Cached ledger totals per SKU and month. A merge recomputes only the months it affects."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.functions.dates import date_isin
from stockflow.operators.merging import sku_month_totals
from stockflow.schemas import Table
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.workspace import checkpoint


class MonthlyTotalsCache:
    """Monthly totals, stored in a hidden ledger subdirectory so that a full reload discards them.

    Months are marked stale before the ledger changes and cleared after their totals are written,
    so the next merge after a crash also recomputes any totals left stale.
    """

    def __init__(self, ledger: StoredTable) -> None:
        self._ledger = ledger
        cache_dir = ledger.location / "_totals"
        schema = sku_month_totals(ledger.read()).schema
        table = Table("sku_months", schema, ("sku_id", "month"), "month", period="year")
        self._stored = StoredTable(ledger.spark, cache_dir.path, table)
        self._stale = cache_dir / "stale_months"

    def mark_stale(self, delivered: DataFrame) -> None:
        """Mark the months of the rows about to be merged as stale."""
        if self._stale_months():
            self.refreshed()
        self._stale.write_text(
            " ".join(map(str, self._ledger.distinct_periods(delivered)))
        )

    def refreshed(self) -> DataFrame:
        """Bring the cached totals up to date with the ledger and return them."""
        if self._stored.is_written():
            stale_month_rows = self._ledger.read(
                date_isin(col("month"), self._stale_months())
            )
            self._stored.upsert(checkpoint(sku_month_totals(stale_month_rows)))
        else:
            self._stored.replace(sku_month_totals(self._ledger.read()))
        self._stale.write_text("")
        return self._stored.read()

    def _stale_months(self) -> list[date]:
        marker_text = self._stale.read_text() if self._stale.exists() else ""
        return [date.fromisoformat(month) for month in marker_text.split()]
