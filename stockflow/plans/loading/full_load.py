"""Full loads of the star schema. Tables are overwritten only after a delivery passes validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stockflow.functions.parsing import is_non_empty
from stockflow.operators import actions, cleaning, validation
from stockflow.operators.joins import union_by_name
from stockflow.operators.load_check import post_load_check
from stockflow.plans.loading.cleaning import quarantine_rejected_lines
from stockflow.schemas import LEDGER, SKUS, STAR_TABLES, StarTable
from stockflow.sources import csv_files
from stockflow.sources.csv_records import DeliveryError
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import Warehouse, write_report
from stockflow.sources.workspace import (
    run_concurrently,
    discarding_stages,
    new_temp_path,
    stage,
)


@discarding_stages()
def clean_and_load(
    spark: SparkSession, csv_dir: str, output_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load the three CSV files in ``csv_dir`` into a new star schema and return its row counts.

    ``date_formats`` lists Spark datetime patterns to accept in addition to ISO and ``dd.MM.yyyy``.
    """
    load_lines(
        _read_delivery_files(spark, csv_dir, STAR_TABLES, date_formats), output_dir
    )
    return validation.row_counts(Warehouse(spark, output_dir).star)


@discarding_stages()
def load_and_check(
    spark: SparkSession, csv_dir: str, output_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load the three CSV files, then write a report of counts, service level and costliest days."""
    load_lines(
        _read_delivery_files(spark, csv_dir, STAR_TABLES, date_formats), output_dir
    )
    report = post_load_check(Warehouse(spark, output_dir).star)
    return write_report(report, output_dir, "load_check")


@discarding_stages()
def files_to_action_list(
    spark: SparkSession, csv_dir: str, output_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load the item and ledger files, then write and return the resulting action list."""
    load_lines(
        _read_delivery_files(spark, csv_dir, (SKUS, LEDGER), date_formats), output_dir
    )
    warehouse = Warehouse(spark, output_dir)
    action_list = actions.action_list(warehouse.ledger, warehouse.skus)
    return actions.order_by_impact(write_report(action_list, output_dir, "action_list"))


@discarding_stages()
def land_delivery(
    spark: SparkSession, csv_dir: str, data_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Ingest the three CSV files as raw tables in ``data_dir`` for later validation and merges."""

    def write_raw_table(table: StarTable, lines: DataFrame) -> DataFrame:
        stored = write_report(
            csv_files.with_sequential_line_numbers(lines), data_dir, table.raw.name
        )
        return stored.agg(
            lit(table.raw.name).alias("table_name"), F.count("*").alias("lines")
        )

    delivery = _read_delivery_files(spark, csv_dir, STAR_TABLES, date_formats)
    return union_by_name(run_concurrently(write_raw_table, delivery.items()))


def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rule violations in the raw tables and load them only if no violation is blocking."""
    output_dir = output_dir or new_temp_path(spark, "strict-load")
    delivery = Warehouse(spark, data_dir).delivery
    validated_keys = {
        table: cleaning.validate_keys(lines, table, delivery.skus)
        for table, lines in delivery.by_table()
    }
    report = write_report(
        validation.delivery_violations(validated_keys), output_dir, "load_violations"
    )
    if report.filter("blocks_load").isEmpty():
        load_lines(dict(delivery.by_table()), output_dir)
    return report


@discarding_stages()
def load_lines(delivery: dict[StarTable, DataFrame], output_dir: str) -> None:
    """Clean raw lines, enforce constraints, and overwrite the tables and their quarantine output.

    The item lines are required; both fact tables are optional.
    """
    spark = delivery[SKUS].sparkSession

    def validate_and_stage(table: StarTable, lines: DataFrame) -> DataFrame:
        return stage(
            cleaning.validate_keys(lines, table, delivery[SKUS]),
            f"assessed-{table.name}",
        )

    validated_keys = dict(
        zip(delivery, run_concurrently(validate_and_stage, delivery.items()))
    )
    cleaned = {
        table: cleaning.accepted_rows(keys, table)
        for table, keys in validated_keys.items()
    }
    enforce_constraints(cleaned)

    def write_table(table: StarTable, lines: DataFrame) -> None:
        quarantine_rejected_lines(lines, validated_keys[table], table, output_dir)
        StoredTable(spark, output_dir, table).replace(cleaned[table])

    run_concurrently(write_table, delivery.items())


def enforce_constraints(tables: dict[StarTable, DataFrame]) -> None:
    """Raise :class:`DeliveryError` on any primary key, not-null or foreign key violation."""
    violations = (
        validation.constraint_violations(tables).filter(col("violations") > 0).collect()
    )
    if violations:
        raise DeliveryError(
            "; ".join(f"{table}: {rule} in {n} rows" for table, rule, n in violations)
        )


def screen_ledger_files(
    spark: SparkSession, csv_dir: str, names: Sequence[str]
) -> DataFrame:
    """Validate the header of each expected ledger file, ``<name>.csv``.

    Accepted files also get a row count and counts of non-empty on-hand and sold values.
    """

    def check_file(name: str) -> DataFrame:
        file = csv_files.check_header(spark, f"{csv_dir}/{name}.csv", LEDGER)
        status_cols = [
            lit(name).alias("file_name"),
            lit(file.verdict).alias("verdict"),
            lit(",".join(file.problem_columns) or None)
            .cast("string")
            .alias("problem_columns"),
        ]
        counts = {
            "row_count": F.count("*"),
            "on_hand_filled": count_if(is_non_empty(col("on_hand_units"))),
            "sold_filled": count_if(is_non_empty(col("units_sold"))),
        }
        if file.accepted:
            count_cols = (count.alias(column) for column, count in counts.items())
            return csv_files.read_lines(spark, file, LEDGER).agg(
                *status_cols, *count_cols
            )
        return spark.range(1).select(
            *status_cols, *(lit(None).cast("long").alias(c) for c in counts)
        )

    if not names:
        raise ValueError("name at least one file to screen")
    return union_by_name(run_concurrently(check_file, zip(names)))


def _read_delivery_files(
    spark: SparkSession,
    csv_dir: str,
    tables: Sequence[StarTable],
    date_formats: Sequence[str],
) -> dict[StarTable, DataFrame]:
    return {
        table: cleaning.normalize_dates(lines, date_formats) if table.is_fact else lines
        for table, lines in zip(
            tables, csv_files.read_delivery(spark, csv_dir, *tables)
        )
    }
