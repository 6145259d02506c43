"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stayrank.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For tables made up mostly of numeric ID strings, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"

_active_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="stayrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing scope ends, or otherwise on application exit."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.release()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage. Unlike a checkpoint, the table is columnar and has accurate size statistics, so
    downstream steps benefit from column pruning and Spark broadcasts it only if it is actually small.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, "step")
    path = f"{folder.path}/rows"
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Call only when they will not be read again."""
    for df in dfs:
        _table_folders.pop(df).release()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then delete the previous iteration's scratch table."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder
