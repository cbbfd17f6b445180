"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there protects it from executor loss, truncates its lineage and gives the
optimizer accurate size statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from reelhouse.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders created inside the current thread's innermost `temporary_scratch` block.
_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")
_spill_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="reelhouse-", ignore_cleanup_errors=True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return _get_local_temp_folder().name
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    folder = f"{_get_shared_folder(spark)}/reelhouse-{app_id}/{prefix}-{uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch folders on exit, without affecting those of other threads.

    Results are read lazily from those folders, so write or collect them inside the block.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_scratch_folder(spark, folder)


def spill(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _spill_paths[materialized_df] = folder
    return materialized_df


def spill_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `spill` and also return table-level aggregates keyed by name."""
    materialized_df = spill(rows)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).first())
    )


def delete_spilled_tables(*dfs: DataFrame) -> None:
    """Delete tables returned by `spill`, ignoring others. Call only once nothing reads them."""
    for df in dfs:
        if folder := _spill_paths.pop(df, None):
            _delete_scratch_folder(df.sparkSession, folder)
