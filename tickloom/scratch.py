"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], object]]] = ContextVar("releases")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder and register it for cleanup."""
    folder = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    register_cleanup(lambda: _remove_scratch_folder(spark, folder))
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Clean up the scratch folders and workspaces created in the block if it succeeds.

    DataFrames read from them lazily, so write or collect any results before the block exits.
    """
    callbacks: list[Callable[[], object]] = []
    token = _CLEANUP_CALLBACKS.set(callbacks)
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
    for callback in reversed(callbacks):
        callback()


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``releasing_scratch``, if any, succeeds."""
    _CLEANUP_CALLBACKS.get([]).append(callback)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path that is deleted on success and kept for recovery on failure."""
    folder = new_scratch_path(spark, purpose)
    yield folder
    _remove_scratch_folder(spark, folder)


def stage(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new folder as Parquet and return a DataFrame that reads them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch folder for reuse within the block."""
    with scratch_folder(rows.sparkSession, purpose) as folder:
        yield stage(rows, folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a large, reused result to Parquet so readers can prune columns and push down filters."""
    return stage(rows, new_scratch_path(rows.sparkSession, purpose))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Compute a small result once, as a reliable checkpoint that Spark itself cleans up."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder returned by ``new_scratch_path`` in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
