"""Table store backed by a Parquet folder, used for exports and snapshots.

A table is a plain `<table>.parquet` file or directory, or `<table>.versions` if created by a refresh.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.schema import (
    CHANGE_FEED_SCHEMA,
    ORDER_UPLOADS_SCHEMA,
    SYNC_RUNS_SCHEMA,
    TABLES,
)
from reelhouse.sources.base import IncompleteTableError, conform_to_schema
from reelhouse.storage import files
from reelhouse.storage.scratch import spill, temporary_scratch
from reelhouse.storage.tables import VersionedDataset, overwrite_table

SCHEMAS = {
    **{name: spec.snapshot_schema for name, spec in TABLES.items()},
    "change_feed": CHANGE_FEED_SCHEMA,
    "order_uploads": ORDER_UPLOADS_SCHEMA,
    "sync_runs": SYNC_RUNS_SCHEMA,
}


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of Parquet tables. Index by name for ingested tables; `read` unvalidated ones."""

    spark: SparkSession
    path: str
    plain: bool = False
    """Also write new tables as `<table>.parquet`, for readers that do not support versioning."""

    def __getitem__(self, table: str) -> DataFrame:
        path = self.table_path(table)
        # Even an empty table has a data file. Spark would read a folder without one as empty.
        if files.is_folder_without_data(self.spark, path):
            raise IncompleteTableError(
                f"{path} is being replaced, or its last refresh failed"
            )
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the given order."""
        return [self[name] for name in names]

    def snapshots(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        """Return snapshots keyed by table name, defaulting to all nine source tables."""
        return {name: self[name] for name in names}

    def table_path(self, table: str) -> str:
        """Return the path to the table's current data."""
        dataset = self._versions(table)
        latest_version = dataset.latest()
        return (
            self._plain_path(table)
            if latest_version < 0
            else dataset.folder(latest_version)
        )

    def location(self, table: str) -> str:
        return files.qualify_path(self.spark, self._plain_path(table))

    def read(self, table: str, schema: StructType) -> DataFrame:
        # Passing the schema to the reader would silently fill a missing column with nulls.
        return conform_to_schema(
            self.spark.read.parquet(self.table_path(table)), table, schema
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, preserving the existing data if `df` cannot be fully materialized.

        A versioned table is swapped atomically, so in-flight reads can finish. An unversioned table
        is unreadable while the staged data is copied into place.
        """
        dataset = self._versions(table)
        path = self._plain_path(table)
        if dataset.latest() < 0 and (self.plain or files.exists(self.spark, path)):
            with temporary_scratch(self.spark):
                overwrite_table(spill(df), path)
        else:
            with dataset.next_version() as folder:
                df.write.mode("overwrite").parquet(folder)

    def _plain_path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _versions(self, table: str) -> VersionedDataset:
        return VersionedDataset(self.spark, f"{self.path}/{table}.versions")
