"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_RUN_FOLDER = f"playlens-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_paths: ContextVar[list[str]] = ContextVar("to_remove")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="playlens-"))
    )
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


@cache
def _register_exit_cleanup(spark: SparkSession, own_folder: str) -> str:
    fs, path = _get_filesystem_and_path(spark, own_folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return own_folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused location in this run's own folder under ``spark.checkpoint.dir``, which lasts as long as the run."""
    run_folder = _register_exit_cleanup(
        spark, f"{_get_checkpoint_root(spark)}/{_RUN_FOLDER}"
    )
    return f"{run_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, avoiding recomputation.

    This truncates the lineage and gives downstream steps column pruning and size statistics for join planning.
    The table is deleted on application exit, or earlier by :func:`drop_materialized` or :func:`temporary_tables`.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "table")
    rows.write.parquet(path)
    _cleanup_paths.get([]).append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_folder(df.sparkSession, path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote within this context.

    Results may depend on those tables, so write or collect them before the context exits.
    """
    written_paths: list[str] = []
    token = _cleanup_paths.set(written_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in written_paths:
            _delete_folder(spark, path)
