"""Append-only, typed change data capture (CDC) logs, one per source table."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from reelhouse.functions.text import row_key
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.operators.frames import (
    create_literal_df,
    explode_rows,
    union_with_label,
    union_all,
)
from reelhouse.schema import (
    BIGINT,
    TABLES,
    TEXT,
    TIMESTAMP,
    TableSpec,
    extend_schema,
    struct_of,
)
from reelhouse.sources.feed import decode_tables, filter_by_tables, with_payload_map
from reelhouse.storage import files
from reelhouse.storage.tables import AtomicTable, write_once
from reelhouse.streaming.added_columns import (
    ADDED_COLUMN_TYPE,
    AddedColumnRegistry,
    to_column_name,
)
from reelhouse.streaming.job import DEFAULT_TRIGGER_INTERVAL, start_stream
from reelhouse.streaming.log_files import LogFiles

# The `op` value of rows loaded from the initial snapshot.
READ_OP = "read"

# Delivery metadata columns that follow the source columns in every log.
_DELIVERY_COLUMNS = {
    "row_key": TEXT,
    "op": TEXT,
    "lsn": BIGINT,
    "changed_at": TIMESTAMP,
    "extracted_at": TIMESTAMP,
    "readable": BooleanType(),
}
_DELIVERY_SCHEMA = struct_of(**_DELIVERY_COLUMNS)

_log = logging.getLogger(__name__)


class StreamMismatchError(ValueError):
    """Raised when a log is owned by a different stream, or by one whose checkpoint was lost."""


def decode_changes_by_table(
    feed_df: DataFrame, specs: Iterable[TableSpec], keep: Iterable[str] = ()
) -> DataFrame:
    """Decode several tables into one DataFrame. Columns outside a row's own table are null."""
    specs = list(specs)

    def nullify_for_other_tables(column: str) -> Column:
        tables = [spec.name for spec in specs if column in spec.columns]
        return when(col("table_name").isin(tables), col(column)).alias(column)

    columns = map(
        nullify_for_other_tables,
        dict.fromkeys(column for spec in specs for column in spec.columns),
    )
    return decode_tables(feed_df, specs).select(
        "table_name", *columns, *_DELIVERY_COLUMNS, *keep
    )


class LogProgress(NamedTuple):
    """Rows appended to a table's log by one run, with the resulting row count and last LSN."""

    table_name: str
    appended_rows: int
    log_rows: int
    last_lsn: int | None


class ChangeLog:
    """One typed, append-only log per table, with a row for every delivery.

    Each micro-batch is committed atomically across all tables, so an interruption neither loses
    nor duplicates rows. A log can be reopened with additional columns, and `follow_columns` adds
    one automatically for every new field. Added columns are null in older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Iterable[TableSpec] = TABLES.values(),
        follow_columns: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._tables = {spec.name: spec for spec in tables}
        self._follow_columns = follow_columns
        self._added = AddedColumnRegistry(spark, f"{path}/columns")

    def exists(self) -> bool:
        """Return whether a log has been seeded or a stream has been started at this path."""
        return bool(
            files.glob_names(self._spark, self._path, "{positions,owners,starts}")
        )

    def seed(self, table: str, snapshot_df: DataFrame, feed_df: DataFrame) -> None:
        """Bootstrap the log from a full snapshot, for a table that predates its change feed.

        The last change committed before the snapshot completed is recorded as the start position,
        and `follow` appends only later changes. Subsequent calls are no-ops.
        """
        start_position = self._start_position(table)
        log_files = self._files()
        if start_position.exists():
            return
        if log_files.unmerged(table, _DELIVERY_SCHEMA) or log_files.merged(
            table, _DELIVERY_SCHEMA
        ):
            raise ValueError(
                f"the log of {table} already holds changes and cannot be seeded"
            )
        metadata_columns = {
            "row_key": row_key(self._tables[table].key),
            "op": lit(READ_OP),
            "lsn": lit(None).cast(BIGINT),
            "changed_at": col("extracted_at"),
            "readable": lit(True),
        }
        write_once(
            snapshot_df.withColumns(metadata_columns), log_files.seed_folder(table)
        )
        # After an interrupted run, the stored snapshot can be older than `snapshot_df`.
        snapshot_time = self.read(table).agg(F.max("extracted_at")).scalar()
        pre_snapshot_df = filter_by_tables(feed_df, table).where(
            col("changed_at") <= snapshot_time
        )
        start_position.replace(pre_snapshot_df.agg(F.max("lsn").alias("lsn")))

    def follow(
        self,
        feed_df: DataFrame,
        every: str | None = DEFAULT_TRIGGER_INTERVAL,
        position: str = "feed",
    ) -> StreamingQuery:
        """Stream changes into the logs, resuming from the checkpoint named by `position`.

        A table's log is owned by the first stream that writes to it. Other streams are rejected, as
        is the owner if its checkpoint is lost, because it could not tell what is already logged.
        """
        self._require_ownership(position)
        changes_df = filter_by_tables(feed_df, *self._tables)
        for table in self._tables:
            start_position = self._start_position(table)
            if (
                start_position.exists()
                and (lsn := start_position.read().first().lsn) is not None
            ):
                changes_df = changes_df.where(
                    (col("table_name") != table) | (col("lsn") > lsn)
                )
        writer = changes_df.writeStream.foreachBatch(partial(self._append, position))
        return start_stream(
            self._spark, writer, f"{self._path}/positions/{position}", every
        )

    def catch_up(self, feed_df: DataFrame) -> list[LogProgress]:
        """Append all available changes, stop, and return each log's progress."""
        initial_sizes = self._sizes()
        self.follow(feed_df, every=None).awaitTermination()
        return [
            LogProgress(table, row_count - initial_sizes[table][0], row_count, last_lsn)
            for table, (row_count, last_lsn) in self._sizes().items()
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table's log: source columns, then delivery metadata, then any added columns.

        An added column uses its source field name if that is an unused, lowercase identifier.
        """
        declared_schema = extend_schema(
            self._tables[table].source_schema, **_DELIVERY_COLUMNS
        )
        added_columns = {
            to_column_name(field): field for field in self._added.fields(table)
        }
        renames = {
            column: field
            for column, field in added_columns.items()
            if re.fullmatch("[a-z][a-z0-9_]*", field)
            and field not in (*declared_schema.names, *added_columns)
        }
        schema = extend_schema(
            declared_schema, **dict.fromkeys(added_columns, ADDED_COLUMN_TYPE)
        )
        return (
            self._rows(self._files(), table, schema)
            .drop("_file")
            .withColumnsRenamed(renames)
        )

    def deliveries(self) -> DataFrame:
        """Return `table_name`, the delivery metadata and `file` for the rows of all logs."""
        log_files = self._files()
        metadata_dfs = {
            table: self._rows(log_files, table, _DELIVERY_SCHEMA)
            for table in self._tables
        }
        return union_with_label(metadata_dfs, "table_name").withColumnRenamed(
            "_file", "file"
        )

    def added_values(self) -> DataFrame:
        """Unpivot each delivery's non-null added columns into `field`, `kind` and `value`."""
        log_files = self._files()

        def unpivot_added_columns(table: str) -> DataFrame:
            columns = {
                to_column_name(field): field for field in self._added.fields(table)
            }
            schema = extend_schema(
                _DELIVERY_SCHEMA, **dict.fromkeys(columns, ADDED_COLUMN_TYPE)
            )
            entries = [
                {"field": lit(field), "cell": col(name)}
                for name, field in columns.items()
            ]
            null_entry = {"field": lit(""), "cell": lit(None).cast(ADDED_COLUMN_TYPE)}
            exploded_df = self._rows(log_files, table, schema).select(
                "*", explode_rows(entries or [null_entry])
            )
            return exploded_df.dropna(subset="cell").select(
                *_DELIVERY_COLUMNS, "field", "cell.*"
            )

        return union_with_label(
            {table: unpivot_added_columns(table) for table in self._tables},
            "table_name",
        )

    def delivered_counts(
        self, cutoffs: Mapping[str, datetime | None]
    ) -> dict[str, int]:
        """Count each log's rows as of its cutoff, without rescanning earlier compacted days."""
        log_files = self._files()
        compacted_counts = {}
        scans = []
        for table, cutoff in cutoffs.items():
            cutoff_day = (cutoff.date() if cutoff else date.max).isoformat()
            compacted_days = log_files.record.days.get(table, {})
            compacted_counts[table] = sum(
                count for day, (_, count) in compacted_days.items() if day < cutoff_day
            )
            remaining_df = self._rows(
                log_files, table, _DELIVERY_SCHEMA, merged_days=[cutoff_day]
            )
            delivered_df = remaining_df.where(
                col("extracted_at") <= timestamp_ntz_literal(cutoff or datetime.max)
            )
            scans.append(delivered_df.select(lit(table).alias("table_name")))
        scanned_counts = dict(union_all(scans).groupBy("table_name").count().collect())
        return {
            table: count + scanned_counts.get(table, 0)
            for table, count in compacted_counts.items()
        }

    def _append(self, position: str, batch_df: DataFrame, batch_id: int) -> None:
        stream_identity = self._require_ownership(position)
        files.touch(self._spark, "/".join((self._path, "owners", *stream_identity)))
        added_columns = {}
        if self._follow_columns:
            batch_df = with_payload_map(batch_df)
            added_columns = self._added.take_up(batch_df, self._tables)
        decoded_df = decode_changes_by_table(
            batch_df.withColumns(added_columns),
            self._tables.values(),
            keep=added_columns,
        )
        self._files().write_batch(decoded_df, position, batch_id)
        _log.info("logged batch %d of %s", batch_id, position)

    def _require_ownership(self, position: str) -> list[str]:
        """Validate log ownership and return this stream's position, tables and checkpoint ID."""
        metadata_path = f"{self._path}/positions/{position}/metadata"
        has_checkpoint = files.exists(self._spark, metadata_path)
        query_id = (
            json.loads(files.read_text(self._spark, metadata_path))["id"]
            if has_checkpoint
            else "new"
        )
        stream_identity = [position, "+".join(sorted(self._tables)), query_id]
        for owner in files.glob_paths(self._spark, f"{self._path}/owners", "*/*/*"):
            owner_position, tables, _ = owner
            if owner != stream_identity and (
                owner_position == position or self._tables.keys() & tables.split("+")
            ):
                raise StreamMismatchError(
                    f"the logs of {tables} at {self._path} can only be continued together, "
                    f"from the checkpoint of position {owner_position} that has fed them so far"
                )
        return stream_identity

    def _files(self) -> LogFiles:
        return LogFiles(self._spark, self._path)

    def _rows(
        self,
        log_files: LogFiles,
        table: str,
        schema: StructType,
        merged_days: list[str] | None = None,
    ) -> DataFrame:
        scans = [
            *log_files.seeded(table, schema),
            *log_files.unmerged(table, schema),
            *log_files.merged(table, schema, merged_days),
        ]
        output_schema = extend_schema(schema, _file=TEXT)
        scans = scans or [create_literal_df(self._spark, [], output_schema)]
        return union_all(df.select(output_schema.names) for df in scans)

    def _sizes(self) -> dict[str, tuple[int, int | None]]:
        """Return the row count and maximum `lsn` of each table's log."""
        sizes = dict.fromkeys(self._tables, (0, None))
        if self.exists():
            stats_df = (
                self.deliveries().groupBy("table_name").agg(F.count("*"), F.max("lsn"))
            )
            sizes.update(
                {
                    table: (row_count, lsn)
                    for table, row_count, lsn in stats_df.collect()
                }
            )
        return sizes

    def _start_position(self, table: str) -> AtomicTable:
        return AtomicTable(
            self._spark, f"{self._path}/starts/{table}", struct_of(lsn=BIGINT)
        )
