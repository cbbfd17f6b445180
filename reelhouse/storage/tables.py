"""Parquet tables with atomic writes.

Plain Parquet has no transactions. Each write therefore goes to a directory that no reader is using
and is committed by creating an empty marker file in it. Directories are reused in rotation to bound
storage, so an in-progress read survives the next write, but not the one after it. A table supports
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.operators.frames import create_literal_df, build_pushdown_filter
from reelhouse.operators.joins import lookup_join
from reelhouse.session import run_concurrently
from reelhouse.storage import files

_VERSION_MARKER_PREFIX = "_version-"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables under `folder` concurrently and read them back."""
    return run_concurrently(
        spark, lambda name: overwrite_table(tables[name], f"{folder}/{name}"), tables
    )


def write_once(df: DataFrame, path: str) -> None:
    """Write a Parquet table unless it is already complete. A partial write is overwritten."""
    spark = df.sparkSession
    marker = f"{path}/_complete"
    if not files.exists(spark, marker):
        df.write.mode("overwrite").parquet(path)
        files.touch(spark, marker)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories into a single DataFrame."""
    if not folders:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def _get_latest_version(spark: SparkSession, path: str) -> int:
    markers = files.glob_names(spark, path, f"slot-*/{_VERSION_MARKER_PREFIX}*")
    return max(
        (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers), default=-1
    )


@dataclass(frozen=True)
class VersionedDataset:
    """A dataset whose versions (0, 1, 2, ...) alternate between two directories."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return _get_latest_version(self.spark, self.path)

    def current_folder(self) -> str:
        version = self.latest()
        if version < 0:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.folder(version)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the next version's directory, and commit it only if the block succeeds."""
        version = self.latest() + 1
        yield self.folder(version)
        files.touch(
            self.spark, f"{self.folder(version)}/{_VERSION_MARKER_PREFIX}{version}"
        )


class AtomicTable:
    """A table that is overwritten atomically. The new data may be derived from the current data."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._versions = VersionedDataset(spark, path)

    def exists(self) -> bool:
        return self._versions.latest() >= 0

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._versions.current_folder()
        )

    def replace(self, df: DataFrame) -> None:
        with self._versions.next_version() as folder:
            df.select(self._schema.names).write.mode("overwrite").parquet(folder)


class IncrementalTable:
    """A merge-on-read table that a stream updates exactly once per micro-batch.

    Each batch writes only its own rows. Reads combine them with earlier batches through `merge`,
    which might keep the latest record per key or sum totals, and must return the same result
    regardless of how its input was split.

    Compaction is tiered: `fold_every` batches are compacted into one segment, and as many of those
    into a segment of the next tier. A read therefore opens few segments, and a row is rewritten
    only once each time the batch count grows by a factor of `fold_every`. Segments are sorted by
    the first column, so key lookups can skip unrelated Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 16,
    ):
        if fold_every < 2:
            raise ValueError("a fold takes at least two parts")
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._fold_every = fold_every

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit one batch of pre-merged rows. Replaying the last batch is idempotent."""
        last_batch_id = _get_latest_version(self._spark, self._path)
        df = df.select(self._schema.names)
        sort_key = self._schema.names[0]
        if batch_id == last_batch_id:
            # Stateful operators upstream commit only when their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self._path} is at batch {last_batch_id} and cannot take batch {batch_id}; "
                "the stream's checkpoint does not belong to this table"
            )
        *retained_folders, output_folder = self._folders(batch_id)
        if folders_to_compact := self._folders(last_batch_id)[len(retained_folders) :]:
            df = self._merge(
                self._scan(folders_to_compact).unionByName(df)
            ).repartitionByRange(sort_key)
        df.sortWithinPartitions(sort_key).write.mode("overwrite").parquet(output_folder)
        files.touch(self._spark, f"{output_folder}/{_VERSION_MARKER_PREFIX}{batch_id}")

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `as_of`, which defaults to the latest.

        `only` restricts the result to the keys it contains. Its first column must be an integer.
        """
        version = (
            _get_latest_version(self._spark, self._path) if as_of is None else as_of
        )
        unmerged_df = self.unmerged(version, only)
        merged_df = (
            self._merge(unmerged_df) if len(self._folders(version)) > 1 else unmerged_df
        )
        return merged_df.select(self._schema.names)

    def unmerged(self, as_of: int, only: DataFrame | None = None) -> DataFrame:
        """Read the stored rows without merging them. The result may include superseded rows."""
        segments_df = self._scan(self._folders(as_of))
        if only is None or as_of < 0:
            return segments_df
        pruned_df = segments_df.where(build_pushdown_filter(only, only.columns[0]))
        return lookup_join(pruned_df, only.distinct(), only.columns, "left_semi")

    def _folders(self, version: int) -> list[str]:
        """Return the segment directories covering batches 0 to `version`, oldest first."""
        folders, count, tier = [], version + 1, 0
        while count:
            segment_ids = range(count - count % self._fold_every, count)
            folders[:0] = (
                f"{self._path}/slot-{tier}-{n % (2 * self._fold_every)}"
                for n in segment_ids
            )
            count, tier = count // self._fold_every, tier + 1
        return folders

    def _scan(self, folders: list[str]) -> DataFrame:
        return read_folders(self._spark, folders, self._schema)
