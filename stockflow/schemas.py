"""Warehouse table definitions: the star schema, its source CSV files and three feeds."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
RATE = DecimalType(10, 3)
UNITS = DecimalType(12, 2)
UNIT_DIFFERENCE = DecimalType(14, 2)
COVER = DecimalType(12, 1)
VALUE = DecimalType(14, 2)
SUBTOTAL = DecimalType(26, 2)
TOTAL = DecimalType(38, 2)
FACTOR = DecimalType(3, 2)


def build_schema(**types: DataType) -> StructType:
    """Build a flat schema from ``name=type`` pairs."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    return build_schema(**dict.fromkeys(names, StringType()))


@dataclass(frozen=True)
class Table:
    """A table definition. If ``dated_by`` is set, it is partitioned by that column's ``period``."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    dated_by: str | None = None
    period: str = "month"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, kw_only=True)
class StarTable(Table):
    """A star schema table, with the validation rules for its source CSV file."""

    file_stem: str
    required: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    not_negative: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.file_stem}.csv"

    @property
    def is_fact(self) -> bool:
        return self.dated_by is not None

    @property
    def raw(self) -> Table:
        """The raw table for the source file: all fields as strings, keyed by ``line_no``."""
        schema = StructType(
            [*build_schema(line_no=LongType()), *build_string_schema(self.columns)]
        )
        return Table(f"raw_{self.file_stem}", schema, ("line_no",))


SKUS = StarTable(
    name="dim_sku",
    schema=build_schema(
        sku_id=StringType(),
        sku_name=StringType(),
        category=StringType(),
        tracking_type=StringType(),
        supplier=StringType(),
        unit_cost=PRICE,
        unit_price=PRICE,
        lead_time_days=IntegerType(),
        base_daily_demand=RATE,
        trend_per_year=RATE,
        weekly_amplitude=RATE,
        noise_cv=RATE,
    ),
    key=("sku_id",),
    file_stem="skus",
    required=(
        "sku_id",
        "category",
        "tracking_type",
        "unit_cost",
        "unit_price",
        "lead_time_days",
    ),
)

DEMAND = StarTable(
    name="fact_daily_demand",
    schema=build_schema(
        sku_id=StringType(), date=DateType(), demand_units=IntegerType()
    ),
    key=("sku_id", "date"),
    dated_by="date",
    file_stem="daily_demand",
    required=("sku_id", "date", "demand_units"),
    not_null=("demand_units",),
    not_negative=("demand_units",),
)

LEDGER = StarTable(
    name="fact_inventory",
    schema=build_schema(
        sku_id=StringType(),
        date=DateType(),
        demand_units=IntegerType(),
        units_sold=UNITS,
        stockout_units=UNITS,
        on_hand_units=UNITS,
        in_transit_units=UNITS,
        order_placed_units=UNITS,
        received_units=UNITS,
        overstock_units=UNITS,
        days_of_cover=COVER,
        reorder_point=UNITS,
        order_up_to_level=UNITS,
        safety_stock=UNITS,
        is_stockout=ShortType(),
        is_overstock=ShortType(),
        lost_sales_value=VALUE,
        on_hand_value=VALUE,
        overstock_value=VALUE,
    ),
    key=("sku_id", "date"),
    dated_by="date",
    file_stem="inventory_ledger",
    required=("sku_id", "date", "on_hand_units", "stockout_units"),
    not_negative=("on_hand_units", "stockout_units"),
)

STAR_TABLES = (SKUS, DEMAND, LEDGER)

EVENTS = Table(
    name="demand_events",
    schema=build_schema(
        event_id=LongType(),
        sku_id=StringType(),
        requested_at=TimestampNTZType(),
        demand_units=IntegerType(),
        account_id=LongType(),
        received_at=TimestampNTZType(),
    ),
    key=("event_id",),
)

COUNTS = Table(
    name="stock_counts",
    schema=build_schema(
        count_id=LongType(),
        sku_id=StringType(),
        date=DateType(),
        counted_units=UNITS,
        remark=StringType(),
    ),
    key=("count_id",),
)

SUPPLIER_TERMS = Table(
    name="supplier_terms",
    schema=build_schema(
        supplier=StringType(), min_lead_days=IntegerType(), max_lead_days=IntegerType()
    ),
    key=("supplier",),
)
