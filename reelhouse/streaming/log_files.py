"""Storage layout of the typed change logs.

    seeds/<table>                                   the initial snapshot that bootstrapped a log
    batches/<position>/slot-<n>/table_name=<table>  one micro-batch, committed by a marker file
    merged/run-<n>/<table>                          the closed days written by one compaction run
    merges                                          the compaction manifest

A compaction commits when its manifest is written. It modifies no files that the streams write, so
they can keep running. Streams reuse the directories of compacted batches, which bounds the number
of small files.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from reelhouse.schema import DATE, INT, extend_schema
from reelhouse.storage import files
from reelhouse.storage.tables import VersionedDataset

_BATCH_MARKER_PREFIX = "_batch-"


def extract_date() -> Column:
    return col("extracted_at").cast(DATE)


class Batch(NamedTuple):
    position: str
    slot: str
    number: int


@dataclass(frozen=True)
class CompactionManifest:
    """Compaction state. Days are ISO dates, and batch IDs are keyed by stream position."""

    closed_before: str = date.min.isoformat()
    last_batch: dict[str, int] = field(default_factory=dict)
    """Rows from closed days have been compacted up to and including this batch."""
    first_needed: dict[str, int] = field(default_factory=dict)
    """Earlier batches are fully compacted."""
    first_kept: dict[str, int] = field(default_factory=dict)
    """Earlier batches were fully compacted before this run, so they have no active readers."""
    days: dict[str, dict[str, tuple[int, int]]] = field(default_factory=dict)
    """The compaction run and row count for each table and day."""
    superseded: dict[str, list[str]] = field(default_factory=dict)
    """Per table, each '<run> <day>' that a later run rewrote to include late-arriving rows."""


class LogFiles:
    """The log files at `path`. File listings are cached on first access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._merges = VersionedDataset(spark, f"{path}/merges")
        self.next_run = self._merges.latest() + 1
        self.record = CompactionManifest()
        if self.next_run:
            manifest_json = files.read_text(
                spark, f"{self._merges.folder(self.next_run - 1)}/record.json"
            )
            self.record = CompactionManifest(**json.loads(manifest_json))

    @cached_property
    def batches(self) -> list[Batch]:
        markers = files.glob_paths(
            self._spark, f"{self._path}/batches", f"*/*/{_BATCH_MARKER_PREFIX}*"
        )
        return [
            Batch(*path_parts, int(marker.removeprefix(_BATCH_MARKER_PREFIX)))
            for *path_parts, marker in markers
        ]

    def write_batch(self, df: DataFrame, position: str, batch_id: int) -> None:
        """Commit the rows of all tables in one write. Replaying the last batch is a no-op."""
        stream_batches = [batch for batch in self.batches if batch.position == position]
        last_compacted_id = self.record.last_batch.get(position, -1)
        last_batch_id = max(
            [last_compacted_id, *(batch.number for batch in stream_batches)]
        )
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self._path} is at batch {last_batch_id} of {position}, not before {batch_id}"
            )
        retained_slots = {
            batch.slot
            for batch in stream_batches
            if batch.number >= self.record.first_kept.get(position, 0)
        }
        slot = next(
            slot
            for slot in map("slot-{}".format, count())
            if slot not in retained_slots
        )
        folder = f"{self._path}/batches/{position}/{slot}"
        output_df = df.withColumns(
            {"_position": lit(position), "_batch": lit(batch_id).cast("long")}
        )
        output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(folder, partitionBy="table_name")
        files.touch(self._spark, f"{folder}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def write_record(self, manifest: CompactionManifest) -> None:
        with self._merges.next_version() as folder:
            files.write_text(
                self._spark, f"{folder}/record.json", json.dumps(asdict(manifest))
            )

    def seed_folder(self, table: str) -> str:
        return f"{self._path}/seeds/{table}"

    def run_folder(self, run_id: int, table: str) -> str:
        return f"{self._path}/merged/run-{run_id}/{table}"

    def seeded(self, table: str, schema: StructType) -> list[DataFrame]:
        return self._scans(
            [self.seed_folder(table)] if table in self._seeds else [], schema
        )

    def unmerged(self, table: str, schema: StructType | None = None) -> list[DataFrame]:
        """Return scans of the batch rows that have not been compacted yet."""
        uncompacted, partially_compacted = [], []
        for position, slot, batch_id in self.batches:
            path_parts = (position, slot, f"table_name={table}")
            if (
                path_parts in self._batch_tables
                and batch_id >= self.record.first_needed.get(position, 0)
            ):
                folders = (
                    uncompacted
                    if batch_id > self.record.last_batch.get(position, -1)
                    else partially_compacted
                )
                folders.append("/".join((self._path, "batches", *path_parts)))
        is_open_day = extract_date() >= lit(self.record.closed_before).cast(DATE)
        open_day_scans = [
            df.where(is_open_day) for df in self._scans(partially_compacted, schema)
        ]
        return self._scans(uncompacted, schema) + open_day_scans

    def merged(
        self,
        table: str,
        schema: StructType | None = None,
        only: Collection[str] | None = None,
    ) -> list[DataFrame]:
        """Return scans of the compacted days, optionally restricted to those in `only`."""
        compacted_days = self.record.days.get(table, {})
        run_ids = {
            run_id
            for day, (run_id, _) in compacted_days.items()
            if only is None or day in only
        }
        day = extract_date().cast("string")
        predicate = ~concat_ws(" ", "_run", day).isin(
            self.record.superseded.get(table, [])
        )
        if only is not None:
            predicate &= day.isin(list(only))
        folders = [self.run_folder(run_id, table) for run_id in sorted(run_ids)]
        scans = self._scans(
            folders, None if schema is None else extend_schema(schema, _run=INT)
        )
        return [df.where(predicate) for df in scans]

    @cached_property
    def _seeds(self) -> set[str]:
        markers = files.glob_paths(self._spark, f"{self._path}/seeds", "*/_complete")
        return {table for table, _ in markers}

    @cached_property
    def _batch_tables(self) -> set[tuple[str, ...]]:
        partition_paths = files.glob_paths(
            self._spark, f"{self._path}/batches", "*/*/table_name=*"
        )
        return set(map(tuple, partition_paths))

    def _scans(self, folders: list[str], schema: StructType | None) -> list[DataFrame]:
        """Return at most one scan, with a `_file` column. Merge file schemas if none is given."""
        if not folders:
            return []
        reader = self._spark.read
        reader = (
            reader.option("mergeSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        return [
            reader.parquet(*folders).withColumn("_file", col("_metadata.file_path"))
        ]
