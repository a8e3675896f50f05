"""Simulate a reorder policy against daily demand.

Each day's order depends on the stock left by earlier orders, so a run is sequential. Runs are
independent, however: each is one row holding a SKU's series, so Spark processes them in parallel.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, greatest, lit, struct, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from stockflow.functions.arithmetic import round_half_even, to_decimal
from stockflow.functions.stock import is_serialised
from stockflow.operators import recurrences
from stockflow.operators.policy import filter_orderable_skus
from stockflow.operators.series import demand_series
from stockflow.schemas import UNITS, build_schema
from stockflow.settings import DEFAULT_POLICY

MOVEMENT_COLUMNS = ("units_sold", *recurrences.FLOW_COLUMNS)

_DAILY_SCHEMA = build_schema(
    day=IntegerType(),
    demand_units=IntegerType(),
    recent_demand=DoubleType(),
    **dict.fromkeys(recurrences.FLOW_COLUMNS, DoubleType()),
)
_TOTALS_SCHEMA = build_schema(
    demand_units=LongType(),
    lost_units=DoubleType(),
    stockout_days=LongType(),
    order_count=LongType(),
    mean_stock=DoubleType(),
)


def build_sku_series(demand: DataFrame, skus: DataFrame) -> DataFrame:
    """Return one row per orderable SKU with its attributes and demand series."""
    return demand_series(demand).join(filter_orderable_skus(skus), "sku_id")


def levels_effective_from(
    day: Column | int, reorder_point: Column, order_up_to_level: Column
) -> Column:
    """Build a :attr:`PolicySimulation.levels` entry that takes effect on ``day`` (zero-based)."""
    return struct(
        lit(day).alias("day"),
        _to_hundredths(reorder_point).alias("reorder_point"),
        _to_hundredths(order_up_to_level).alias("order_up_to_level"),
    )


def fixed_levels() -> Column:
    """Build a constant schedule from a row's ``reorder_point`` and ``order_up_to_level``."""
    return array(
        levels_effective_from(0, col("reorder_point"), col("order_up_to_level"))
    )


@dataclass(frozen=True)
class OpeningState:
    """The initial stock and open order of a run; the order arrives on day ``due``."""

    stock: Column
    on_order: Column
    due: Column


@dataclass(frozen=True)
class PolicySimulation:
    """A simulation configured by expressions over each row of :func:`build_sku_series`.

    Each day, any order that is due is received and demand is filled from stock; unmet demand is
    lost. Then, if no order is open and stock is at or below the reorder point, an order is placed
    to reach the order-up-to level, in whole units for serialised items.

    Attributes:
        levels: An array of :func:`levels_effective_from` entries, starting at day 0.
        delivery_days: The name of the column holding the lead time in days.
        opening: The initial state. Defaults to stock at the order-up-to level and no open order.
    """

    levels: Column
    delivery_days: str = "lead_time_days"
    opening: OpeningState | None = None

    def days(
        self,
        series: DataFrame,
        *carried: str,
        recent_window: int = DEFAULT_POLICY.recent_window,
        every_day: bool = True,
    ) -> DataFrame:
        """Return demand, its trailing mean and unrounded ``MOVEMENT_COLUMNS`` per run and date."""
        carried = ("sku_id", "first_date", *carried)
        kernel = partial(
            recurrences.daily_flows,
            carried=carried,
            recent_window=recent_window,
            every_day=every_day,
        )
        return (
            self._run(series, carried, kernel, _DAILY_SCHEMA)
            .withColumn("date", date_add("first_date", "day"))
            .withColumn("units_sold", col("demand_units") - col("stockout_units"))
            .drop("first_date", "day")
        )

    def totals(self, series: DataFrame, *carried: str) -> DataFrame:
        """Return demand, lost units, stockout days, order count and mean closing stock per run."""
        carried = ("sku_id", *carried)
        return self._run(
            series,
            carried,
            partial(recurrences.run_totals, carried=carried),
            _TOTALS_SCHEMA,
        )

    def _run(
        self,
        series: DataFrame,
        carried: tuple[str, ...],
        kernel: partial,
        result_schema: StructType,
    ) -> DataFrame:
        if self.opening is None:
            order_up_to = greatest(col("levels")[0]["order_up_to_level"], lit(0))
            rounded_units = round_half_even(order_up_to / recurrences.UNIT_SCALE)
            stock = when(is_serialised(), _to_hundredths(rounded_units)).otherwise(
                order_up_to
            )
            on_order, due_day = lit(0), lit(0)
        else:
            stock = _to_hundredths(self.opening.stock)
            on_order = self.opening.on_order
            due_day = self.opening.due
        runs = series.withColumn("levels", self.levels).select(
            *carried,
            "demand",
            "levels",
            stock.alias("opening_stock"),
            _to_hundredths(on_order).alias("opening_order"),
            due_day.cast("long").alias("opening_due"),
            col(self.delivery_days).cast("long").alias("delivery_days"),
            is_serialised().alias("whole_units"),
        )
        return runs.mapInArrow(
            kernel, StructType([*runs.select(*carried).schema, *result_schema])
        )


def to_ledger_movements(daily_results: DataFrame) -> DataFrame:
    """Convert the output of :meth:`PolicySimulation.days` to the ledger's columns and types."""
    movements = [to_decimal(name, UNITS).alias(name) for name in MOVEMENT_COLUMNS]
    return daily_results.select("sku_id", "date", "demand_units", *movements)


def _to_hundredths(units: Column) -> Column:
    return (units * recurrences.UNIT_SCALE).cast("double")
