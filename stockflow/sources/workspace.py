"""Checkpointing and staging of intermediate results in shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.paths import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_scoped_stages: ContextVar[list["_Stage"]] = ContextVar("own_stages")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer to :func:`checkpoint` for large data or partial reads."""
    staging_dir = _Stage(rows.sparkSession, label)
    _scoped_stages.get([]).append(staging_dir)
    rows.write.parquet(staging_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def discarding_stages() -> Iterator[None]:
    """On exit, delete only the directories that :func:`stage` created within this context.

    Use for work that writes its results to tables. DataFrames backed by staged data must not be
    used after the context exits.
    """
    token = _scoped_stages.set([])
    try:
        yield
    finally:
        staging_dirs = _scoped_stages.get()
        _scoped_stages.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.discard()


def run_concurrently(func: Callable, arg_tuples: Iterable[tuple]) -> list:
    """Evaluate ``[func(*args) for args in arg_tuples]`` in threads, running Spark jobs concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrap_target = inheritable_thread_target(SparkSession.active())
        futures = [
            pool.submit(copy_context().run, wrap_target(func), *args)
            for args in arg_tuples
        ]
        return [future.result() for future in futures]


class _Stage(Location):
    """A staging directory. Its unique random name makes it the only location safe to delete."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, new_temp_path(spark, label))

    def discard(self) -> None:
        self._files.delete(self._path, True)
