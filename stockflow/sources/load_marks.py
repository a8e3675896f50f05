"""Marker files that track each partition's load status, so readers skip incomplete partitions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader

from stockflow.sources.paths import Location

MARKERS_DIR = "_loads"
STARTED, FINISHED = ".started", ".finished"


@contextmanager
def hidden_until_done(table: Location, period: str) -> Iterator[None]:
    """Hide a partition from readers until the block has completed successfully in any run."""
    (table / MARKERS_DIR / f"{period}{STARTED}").write_text("")
    yield
    (table / MARKERS_DIR / f"{period}{FINISHED}").write_text("")


def list_completed_partitions(table: Location) -> set[str]:
    """Return the directory names of fully loaded partitions."""
    return _list_partitions_in_state(table, FINISHED)


def list_incomplete_partitions(table: Location) -> set[str]:
    """Return the directory names of partitions whose load has started but not finished."""
    started = _list_partitions_in_state(table, STARTED)
    return started and started - list_completed_partitions(table)


def read_completed_partitions(reader: DataFrameReader, table: Location) -> DataFrame:
    """Read a Parquet table, skipping incomplete partitions without listing their files."""
    incomplete = list_incomplete_partitions(table)
    if not incomplete:
        return reader.parquet(table.path)
    completed_paths = [
        f"{table.path}/{name}"
        for name in table.names()
        if "=" in name and name not in incomplete
    ]
    return reader.option("basePath", table.path).parquet(*completed_paths)


def _list_partitions_in_state(table: Location, state: str) -> set[str]:
    return {
        name.removesuffix(state)
        for name in (table / MARKERS_DIR).names()
        if name.endswith(state)
    }
