"""Read and write star schema CSV files with headers.

A path may also be a directory of part files, which are read in name order.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_csv, lit
from pyspark.sql.types import StructType

from stockflow.functions.windows import before
from stockflow.schemas import StarTable, Table, build_string_schema
from stockflow.sources.csv_records import (
    LINE_READ_OPTIONS,
    DeliveryError,
    with_split_location,
    records,
)
from stockflow.sources.paths import Location
from stockflow.sources.workspace import run_concurrently, stage

# RFC 4180 quoting, with whitespace preserved. An empty field is null; "" is an empty string.
DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads "" as null unless nullValue is a sentinel that never appears in the data.
READ_OPTIONS = DIALECT_OPTIONS | {"nullValue": uuid.uuid4().hex}

ACCEPTED = "accepted"


@dataclass(frozen=True)
class HeaderCheck:
    """Result of validating a CSV header against a table, with any missing or unknown columns."""

    path: str
    verdict: str
    header: tuple[str, ...] = ()
    problem_columns: tuple[str, ...] = ()

    @property
    def accepted(self) -> bool:
        return self.verdict == ACCEPTED

    def __str__(self) -> str:
        message = f"{self.verdict.replace('_', ' ')} {', '.join(self.problem_columns)}"
        return f"{self.path}: {message.rstrip()}"


def csv_path(directory: str, table: StarTable) -> str:
    return f"{directory}/{table.file_name}"


def check_header(spark: SparkSession, path: str, table: StarTable) -> HeaderCheck:
    """Validate that a file's header has all required columns and no unknown ones."""
    if not Location(spark, path).exists():
        return HeaderCheck(path, "missing_file")
    header = tuple(spark.read.options(**DIALECT_OPTIONS).csv(path).columns)
    if missing := set(table.required) - set(header):
        return HeaderCheck(path, "missing_columns", header, tuple(sorted(missing)))
    if unknown := set(header) - set(table.columns):
        return HeaderCheck(path, "unknown_columns", header, tuple(sorted(unknown)))
    return HeaderCheck(path, ACCEPTED, header)


def read_lines(spark: SparkSession, check: HeaderCheck, table: StarTable) -> DataFrame:
    """Read a validated file as strings, mapping fields to table columns by header name.

    Columns missing from the file are null. ``line_no`` holds the record's position (part file,
    split byte offset, sequence) and sorts in file order regardless of input splits. A record
    with the wrong number of fields fails the read, because its values may be misaligned.
    """
    parsed_df = _read_text_records(spark, check.path, check.header).select(
        "line_no", "fields.*"
    )
    null_string = lit(None).cast("string")
    return parsed_df.select(
        "line_no",
        *(
            col(name) if name in check.header else null_string.alias(name)
            for name in table.columns
        ),
    )


def read_delivery(
    spark: SparkSession, directory: str, *tables: StarTable
) -> list[DataFrame]:
    """Read each table's CSV file, raising a :class:`DeliveryError` that lists all invalid files.

    Each file is parsed once and staged. Input splits depend on the available executors, so a
    second scan could assign a different ``line_no`` to the same record.
    """
    checks = run_concurrently(
        check_header, [(spark, csv_path(directory, t), t) for t in tables]
    )
    if errors := [str(check) for check in checks if not check.accepted]:
        raise DeliveryError("; ".join(errors))

    def stage_file(check: HeaderCheck, table: StarTable) -> DataFrame:
        return stage(read_lines(spark, check, table), table.raw.name)

    return run_concurrently(stage_file, zip(checks, tables))


def with_sequential_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``line_no`` in :func:`read_delivery` output with a 1-based record number.

    Only the input splits are sorted, which avoids a global sort of the records.
    """
    preceding_splits = before(Window.orderBy("part", "split"))
    split_offsets = (
        lines.groupBy("line_no.part", "line_no.split")
        .agg(count("*").alias("records"), F.min("line_no.sequence").alias("first"))
        .withColumn(
            "earlier", coalesce(F.sum("records").over(preceding_splits), lit(0))
        )
    )
    return (
        lines.select("*", "line_no.*")
        .join(split_offsets, ["part", "split"])
        .withColumn("line_no", col("earlier") + col("sequence") - col("first") + 1)
        .select(*lines.columns)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write lossless UTF-8 CSV part files with headers. By default, fail if the path exists."""
    df.write.mode(mode).options(**DIALECT_OPTIONS, lineSep="\n").csv(path)


def export_table(df: DataFrame, directory: str, table: StarTable) -> None:
    """Export a table to CSV in schema column order, overwriting any previous export."""
    write_csv(df.select(*table.columns), csv_path(directory, table), "overwrite")


def read_export(spark: SparkSession, directory: str, table: StarTable) -> DataFrame:
    """Read a CSV export using the table's schema. A malformed record fails the read.

    Fields are read as strings and cast, which is much faster than the CSV reader's decimal parsing.
    """
    parsed_df = _read_text_records(
        spark, csv_path(directory, table), table.columns
    ).select("fields.*")
    return parsed_df.select(
        *(col(field.name).cast(field.dataType) for field in table.schema)
    )


def parse_rows_permissive(lines: DataFrame, table: Table) -> DataFrame:
    """Parse lines from :func:`~csv_records.with_split_location` into typed rows.

    The header must match the table's columns. A record with the wrong number of fields gets its
    raw text in the last column, so it is detectably corrupt rather than silently wrong.
    """
    schema = StructType([*table.schema, *build_string_schema(["_corrupt_record"])])
    *leading_cols, last_col = table.columns
    parsed_df = _parse_fields(
        records(lines, table.columns), schema, "PERMISSIVE"
    ).select("fields.*")
    return parsed_df.select(
        *leading_cols, coalesce("_corrupt_record", last_col).alias(last_col)
    )


def _parse_fields(records_df: DataFrame, schema: StructType, mode: str) -> DataFrame:
    fields_col = from_csv("text", schema.toDDL(), READ_OPTIONS | {"mode": mode})
    return records_df.select("line_no", fields_col.alias("fields"))


def _read_text_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    lines = with_split_location(spark.read.options(**LINE_READ_OPTIONS).text(path))
    return _parse_fields(
        records(lines, header), build_string_schema(header), "FAILFAST"
    )
