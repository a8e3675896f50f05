"""Per-SKU window specs, and frames that let several window functions share one sort."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return Window.partitionBy("sku_id").orderBy("date")


def sku_day_number_window() -> WindowSpec:
    """Return :func:`sku_date_window` ordered by epoch day, so range frames count calendar days."""
    return Window.partitionBy("sku_id").orderBy(unix_date("date"))


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame that includes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame that excludes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame that covers the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_sum(value: Column | str, days: int) -> Column:
    """Compute a per-SKU rolling sum over the current and preceding ``days - 1`` calendar days.

    Subtracting two running sums costs the same for any window length, whereas Spark recomputes
    a sliding frame for every row. Intended for integers and decimals, where the result is exact.
    """

    def running_sum(offset: int) -> Column:
        frame = sku_day_number_window().rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value).over(frame), lit(0))

    return running_sum(Window.currentRow) - running_sum(-days)


def reaches_cumulative_share(
    weight: Column | str, pct: int, window: WindowSpec
) -> Column:
    """Check exactly whether a histogram's cumulative weight reaches ``pct`` percent of its total."""
    return (
        F.sum(weight).over(so_far(window)) * 100
        >= F.sum(weight).over(unbounded_frame(window)) * pct
    )
