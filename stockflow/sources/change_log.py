"""Merge-on-read tables that a stream updates by writing only each micro-batch's changes."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from stockflow.schemas import Table
from stockflow.sources.paths import Location

FAN_IN = 16
BATCH_COLUMN = "batch"
_COMMIT_MARKER_PREFIX = "_BATCHES-"


class ChangeLog:
    """A table stored as Parquet segments of changed rows under ``<root>/<name>.changes``.

    Reads merge the rows for each key with ``fold``, which keeps the latest by default. Compaction
    is tiered: every 16th batch merges the level-0 segments into its own, every 256th also merges
    the level-1 segments, and so on. This keeps write amplification low, and a batch never
    overwrites a segment that readers still need.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        fold: Callable[[str], Column] = lambda column: max_by(column, BATCH_COLUMN),
    ) -> None:
        self._spark = spark
        self._table = table
        self._fold = fold
        self._folder = Location(spark, f"{root}/{table.name}.changes")

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. Safe to replay after a crash; batch IDs start at 0."""
        typed_cols = (
            col(field.name).cast(field.dataType) for field in self._table.schema
        )
        old_segments = set(_segment_names(batch_id))
        new_segments = set(_segment_names(batch_id + 1))
        batch_df = changes.select(
            *typed_cols, lit(batch_id).cast("long").alias(BATCH_COLUMN)
        )
        target = self._folder / (new_segments - old_segments).pop()
        sort_cols = filter(None, [self._table.dated_by, *self._table.key])
        compacted_df = self._folded(
            batch_df.unionByName(self._stored(old_segments - new_segments))
        )
        compacted_df.sortWithinPartitions(*sort_cols).write.parquet(
            target.path, "overwrite"
        )
        (target / f"{_COMMIT_MARKER_PREFIX}{batch_id + 1}").write_text("")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        file_names = (
            name
            for segment in self._folder.names()
            for name in (self._folder / segment).names()
        )
        batch_counts = [
            int(name.removeprefix(_COMMIT_MARKER_PREFIX))
            for name in file_names
            if name.startswith(_COMMIT_MARKER_PREFIX)
        ]
        return self._folded(
            self._stored(set(_segment_names(max(batch_counts, default=0))))
        ).drop(BATCH_COLUMN)

    def look_up(
        self, keys: DataFrame, num_batches: int, predicate: Column | None = None
    ) -> DataFrame:
        """Look up rows by key prefix after ``num_batches`` batches; ``predicate`` prunes files."""
        df = self._stored(set(_segment_names(num_batches)))
        df = df if predicate is None else df.filter(predicate)
        return self._folded(df.join(keys, keys.columns, "left_semi")).drop(BATCH_COLUMN)

    def _stored(self, segments: set[str]) -> DataFrame:
        schema = StructType(list(self._table.schema)).add(BATCH_COLUMN, "long")
        paths = [f"{self._folder.path}/{name}" for name in sorted(segments)]
        return self._spark.read.schema(schema).parquet(*paths)

    def _folded(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self._table.columns if name not in self._table.key
        ]
        merged_df = df.groupBy(*self._table.key).agg(
            *(self._fold(name).alias(name) for name in value_cols),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        )
        return merged_df.select(*self._table.columns, BATCH_COLUMN)


def _segment_names(num_batches: int) -> Iterator[str]:
    """Yield the names of the active segments after ``num_batches`` batches.

    Each base-``FAN_IN`` digit of the batch count gives the number of segments at that level.
    """
    level = 0
    while num_batches:
        num_batches, num_segments = divmod(num_batches, FAN_IN)
        yield from (f"level{level}-{index:02}" for index in range(num_segments))
        level += 1
