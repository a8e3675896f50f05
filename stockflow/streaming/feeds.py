"""Read landing directories as streams and process them in restartable micro-batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stockflow.schemas import Table
from stockflow.session import ROCKSDB_STATE_STORE_CONF
from stockflow.sources.change_log import ChangeLog
from stockflow.sources.csv_records import LINE_READ_OPTIONS, with_split_location
from stockflow.sources.workspace import discarding_stages

DEFAULT_BATCH_BYTES = 64 * 1024**3

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first and up to ``batch_bytes`` per batch."""
    return _file_stream_reader(spark, batch_bytes).schema(table.schema).parquet(folder)


def read_csv_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream CSV lines from a directory, tagged by :func:`~csv_records.with_split_location`."""
    return with_split_location(
        _file_stream_reader(spark, batch_bytes)
        .options(**LINE_READ_OPTIONS)
        .text(folder)
    )


def pre_deduplicate(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, ahead of an exact deduplication.

    Spark does no map-side combine before the shuffle in a streaming deduplication, so all copies of
    a heavily duplicated row would otherwise go to one task.
    """

    def distinct_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(distinct_per_batch, stream.schema)


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None = None,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that calls ``handle(batch_df, batch_id)``, which must be idempotent.

    Each batch is transformed by ``prepare`` and materialized before it is passed to ``handle``.
    Streaming state is therefore updated only once however often the batch is read, and ``handle``
    gets adaptive query execution, which streaming disables. State is kept in RocksDB unless the
    session configures another state store.
    """
    spark = stream.sparkSession
    progress_dir = f"{output_dir}/progress/{name}"

    @discarding_stages()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = prepare(batch_df)
        batch_df.write.mode("overwrite").parquet(f"{progress_dir}/batch")
        handle(
            spark.read.schema(batch_df.schema).parquet(f"{progress_dir}/batch"),
            batch_id,
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{progress_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_change_log_query(
    aggregated_df: DataFrame, output_dir: str, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append the updated rows of a streaming aggregation to a change log after each batch."""
    change_log = ChangeLog(aggregated_df.sparkSession, output_dir, table)
    return for_each_batch(
        aggregated_df, change_log.append, output_dir, table.name, interval, "update"
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults to unset state store configs; a query copies them on start.

    Spark's default store holds all state on the heap, copies it for each batch and reloads it row
    by row after a restart. It does not scale to unbounded state such as event ids.
    """
    unset_keys = [
        key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )
