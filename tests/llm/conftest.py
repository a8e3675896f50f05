from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stockflow.llm import arrays


@pytest.fixture(autouse=True, scope="package")
def small_parts() -> Iterator[None]:
    """Lower PART_BYTES so that tasks split small test batches as they would production batches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "PART_BYTES", 100_000)
        yield


@pytest.fixture
def folder_with(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes DataFrames as Parquet tables in a temporary data directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> list[tuple]:
    """Return the sample corpus as ``(doc_id, text)`` tuples."""
    columns = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))
