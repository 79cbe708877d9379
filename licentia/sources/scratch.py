"""Scratch folders for materializing intermediate results on storage shared by all executors."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from licentia.session import run_concurrently
from licentia.sources.filesystem import ManagedFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()
_step_folder: ContextVar[ManagedFolder | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, deleted on application exit or by an enclosing :func:`short_lived_scratch`."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = ManagedFolder(spark, shared_folder(spark), "licentia")
            folder.remove_at_exit()
            _application_folders[app_id] = folder
    return join_path(
        (_step_folder.get() or _application_folders[app_id]).path,
        f"{label}-{uuid4().hex}",
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created inside the block. Intended for long-running jobs."""
    folder = ManagedFolder(spark, shared_folder(spark), "licentia-step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, so nothing is recomputed when an executor is lost. It also gives the
    optimizer the table's actual size, so it is broadcast only if it is small.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent tables concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda label: materialize(tables[label], label), tables
    )
