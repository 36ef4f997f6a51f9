"""Cluster utilities: scratch storage that survives executor loss, and concurrent job execution."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waybill.sinks.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[Folder | None] = ContextVar("scope", default=None)
_root_dirs: dict[str, Folder] = {}
_materialized_dirs: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_session_writes: WeakKeyDictionary[SparkSession, tuple[int, str]] = WeakKeyDictionary()
_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It must be configured on a cluster. Local sessions fall back to the warehouse directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory.

    Results are read lazily from these paths, so they are retained until the enclosing `scratch`
    block exits or, outside such a block, until the process exits.
    """
    parent_dir = _scratch_scope.get() or _get_root_dir(spark)
    return (parent_dir / f"{prefix}-{uuid.uuid4().hex}").path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Open a scope that deletes its intermediate tables on exit. Write results before it exits."""
    scratch_dir = Folder(spark, new_scratch_path(spark, "scratch"))
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.discard()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, avoids recomputing a result
    with multiple consumers, and gives the optimizer accurate size statistics for join planning.
    """
    return _store(df, new_scratch_path(df.sparkSession, prefix))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Run `step`, materialize its result, and delete the intermediate tables it created."""
    path = new_scratch_path(spark, prefix)
    with scratch(spark):
        return _store(step(), path)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them afterwards."""
    for df in dfs:
        _materialized_dirs.pop(df).discard()


def run_concurrently(
    spark: SparkSession, task: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run `task` on each item as concurrent Spark jobs and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _store(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = Folder(spark, path)
    return materialized_df


def _get_root_dir(spark: SparkSession) -> Folder:
    """Return this application's scratch root under the shared directory."""
    prefix = f"{get_shared_dir(spark)}/waybill-{spark.sparkContext.applicationId}"
    with _lock:
        if prefix not in _root_dirs:
            _root_dirs[prefix] = Folder(spark, f"{prefix}-{uuid.uuid4().hex[:8]}")
            atexit.register(_root_dirs[prefix].remover())
        return _root_dirs[prefix]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes in this block, without waiting for garbage collection.

    The setting is session-wide, so concurrent writes are reference-counted and the last one to
    finish restores the original value.
    """
    with _lock:
        ref_count, original_value = _session_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY),
        )
        _session_writes[spark] = ref_count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _session_writes.pop(spark)
            if ref_count > 1:
                _session_writes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)
