"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from stockflow.schemas import DEMAND, Table

FIRST_DAY = date(2024, 1, 1)
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return FIRST_DAY + timedelta(days=day_number - 1)


def make_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order; omitted columns are null."""
    decimal_columns = {
        field.name for field in table.schema if isinstance(field.dataType, DecimalType)
    }

    def coerce_row(row: dict | tuple) -> dict:
        values = row if isinstance(row, dict) else dict(zip(table.columns, row))
        assert set(values) <= set(table.columns)
        return {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in values.items()
        }

    return pa.Table.from_pylist(
        [coerce_row(row) for row in rows], to_arrow_schema(table.schema)
    )


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_parquet(
    directory: Path, table: Table, rows: Iterable[dict | tuple], name: str | None = None
) -> None:
    """Write rows as one Parquet file, named after the table unless ``name`` is given."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), directory / f"{name or table.name}.parquet"
    )


def make_demand_rows(**series: Sequence[int | None]) -> list[tuple]:
    """Build daily demand rows per SKU, starting at day 1; ``None`` omits that day's row."""
    return [
        (sku, day(day_number), units)
        for sku, daily_units in series.items()
        for day_number, units in enumerate(daily_units, start=1)
        if units is not None
    ]


def make_demand_df(spark: SparkSession, **series: Sequence[int | None]) -> DataFrame:
    return make_df(spark, DEMAND, make_demand_rows(**series))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, converting decimals to floats for easy comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the output of :func:`collect_rows`, sorted with nulls first."""
    return sorted(collect_rows(df, *columns), key=_nulls_first_key)


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each file under a directory, keyed by relative path."""
    files = [path for path in directory.rglob("*") if path.is_file()]
    assert files
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def run_duckdb_query(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        scan = f"read_parquet('{files}', hive_partitioning = false)"
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
    return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that ``df`` matches the DuckDB query's schema and rows; return the row count.

    Row order is checked if the query has a top-level ``ORDER BY``. Doubles are compared with a
    small tolerance; all other values must match exactly.
    """
    expected, actual = run_duckdb_query(query, data_dir), df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    if sort_keys and not re.search(r"^ORDER BY", query, re.MULTILINE):
        expected, actual = expected.sort_by(sort_keys), actual.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for row, expected_value in zip(actual.to_pylist(), expected[name].to_pylist()):
            assert _values_match(
                row[name], expected_value
            ), f"{name} should be {expected_value} in {row}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
