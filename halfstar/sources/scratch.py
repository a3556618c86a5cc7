"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage in a way that survives executor loss, and gives downstream
steps column pruning and accurate size statistics.
"""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar import settings
from halfstar.sources import files

_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
# Once a result is on shared storage, its shuffle files are no longer needed for retries.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_callbacks: weakref.WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    weakref.WeakKeyDictionary()
)


def _get_scratch_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    return files.create_temporary_folder(spark, root)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark, _get_scratch_root(spark)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the application or enclosing `scratch_scope` exits."""
    return f"{_get_current_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables that this thread writes inside the block when the block completes."""
    with files.temporary_folder(spark, _get_scratch_root(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage, clean up its shuffle files, and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    cleanup = files.reserve_path(spark, path)
    # Dictionary encoding pays off for strings. For IDs, hashes and fitted values it only slows down the write.
    dictionary_options = {
        f"{_PARQUET_DICTIONARY_KEY}#{name}": True
        for name, dtype in frame.dtypes
        if dtype == "string"
    }
    with settings.with_default_options(spark, _SHUFFLE_CLEANUP_OPTIONS):
        frame.write.options(
            **{_PARQUET_DICTIONARY_KEY: False}, **dictionary_options
        ).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def materialize_observing(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return table-level aggregates observed during the write."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get
