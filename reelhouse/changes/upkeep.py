"""Table maintenance jobs driven by the change log: snapshot merges and log compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from reelhouse.changes import replay
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.operators.dedupe import deduplicate_snapshot, last_per_key
from reelhouse.operators.frames import cached, create_literal_df, build_pushdown_filter
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import (
    BIGINT,
    CHANGE_FEED_SCHEMA,
    TABLES,
    TEXT,
    TIMESTAMP,
    TableSpec,
    extend_schema,
    struct_of,
)
from reelhouse.session import parallelism
from reelhouse.sources.feed import DELETE, filter_by_tables
from reelhouse.storage.tables import AtomicTable

_POSITION_SCHEMA = struct_of(
    copied_at=TIMESTAMP, merged_until=TIMESTAMP, deliveries=BIGINT
)


def merge_changes(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the latest change for each key, unless the target row has a higher `lsn`.

    Deletes are stored as tombstones. A full outer join would always shuffle the whole table. A left
    join plus an anti join shuffles only its keys, provided Spark considers the changes small enough
    to broadcast.
    """
    join_key = list(spec.key)
    row = struct(*spec.columns, "op", "lsn")
    latest_changes = replay.get_latest_changes(changes, spec).select(
        *join_key, row.alias("new")
    )
    should_update = col("new.lsn") >= coalesce("lsn", "new.lsn")
    origin = col("origin")
    existing_rows = target.join(latest_changes, join_key, "left").select(
        when(should_update, col("new")).otherwise(row).alias("row"),
        when(should_update & (origin == "snapshot"), "updated")
        .otherwise(origin)
        .alias("origin"),
    )
    new_rows = latest_changes.join(target, join_key, "left_anti").select(
        "new", lit("inserted")
    )
    return existing_rows.union(new_rows).select("row.*", "origin")


class MergedSnapshot:
    """A stored snapshot that is updated incrementally from the log instead of fully reloaded."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        state_schema = extend_schema(
            spec.source_schema, op=TEXT, lsn=BIGINT, origin=TEXT
        )
        self._rows = AtomicTable(spark, f"{path}/rows", state_schema)
        self.unreadable = AtomicTable(spark, f"{path}/unreadable", CHANGE_FEED_SCHEMA)
        self._position = AtomicTable(spark, f"{path}/position", _POSITION_SCHEMA)

    def read(self) -> DataFrame:
        """Return non-deleted rows, each with an `origin` of 'snapshot', 'updated' or 'inserted'."""
        return self._rows.read().where(~col("op").eqNullSafe(DELETE)).drop("op", "lsn")

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from a deduplicated snapshot and checkpoint its extraction time.

        The checkpoint uses the start of the extraction, because a row read early may have changed
        before it finished. This is a no-op if the table is already initialized.
        """
        if self._position.exists():
            return
        initial_metadata = {
            "op": lit(None).cast(TEXT),
            "lsn": lit(None).cast(BIGINT),
            "origin": lit("snapshot"),
        }
        self._rows.replace(
            deduplicate_snapshot(snapshot, self._spec).withColumns(initial_metadata)
        )
        self.unreadable.replace(create_literal_df(self._spark, [], CHANGE_FEED_SCHEMA))
        self._record(snapshot.agg(F.min("extracted_at")).first()[0], None, 0)

    def merge(self, feed: DataFrame) -> int:
        """Apply changes delivered since the last merge and return the number of rows decoded.

        Invalid changes are quarantined. The checkpoint stores a high-water mark (the latest merged
        delivery time) and the delivery count up to it. A count mismatch reveals a backdated
        delivery, in which case all changes since the snapshot are reprocessed.
        """
        snapshot_time, high_water_mark, merged_count = self._position.read().first()
        table_feed = filter_by_tables(feed, self._spec.name)
        after_snapshot = _is_after("changed_at", snapshot_time)
        is_new = _is_after("extracted_at", high_water_mark)
        candidates = table_feed.where(after_snapshot)
        stats = candidates.agg(F.max("extracted_at"), count("*"), count_if(is_new))
        max_extracted_at, total_count, new_count = stats.first()
        if total_count - new_count != merged_count:
            is_new = lit(True)
        elif not new_count:
            return 0
        # Deduplication keeps the earliest delivery of an LSN, so decode earlier deliveries too.
        lsns = candidates.where(is_new).select("lsn").distinct()
        batch = lookup_join(
            table_feed.where(build_pushdown_filter(lsns, "lsn")),
            lsns,
            "lsn",
            "left_semi",
        )
        # These rows are concentrated in the last few files. Repartition to avoid skewed decoding.
        repartitioned = batch.repartition(parallelism(self._spark))
        with cached(replay.decode_changes(repartitioned, self._spec)) as decoded:
            quarantined = self.unreadable.read().union(
                replay.get_invalid_changes(decoded, self._spec)
            )
            self.unreadable.replace(quarantined.distinct())
            changes = replay.get_valid_changes(decoded, self._spec).where(
                after_snapshot
            )
            self._rows.replace(merge_changes(self._rows.read(), changes, self._spec))
            self._record(snapshot_time, max_extracted_at, total_count)
            return decoded.count()

    def _record(self, *position) -> None:
        self._position.replace(
            create_literal_df(self._spark, [position], _POSITION_SCHEMA)
        )


def _is_after(time: str, cutoff: datetime | None) -> Column:
    return lit(True) if cutoff is None else col(time) > timestamp_ntz_literal(cutoff)


def compact_changes(log: DataFrame, horizon: datetime) -> DataFrame:
    """Drop heartbeats and redeliveries, and compact changes before `horizon` to the latest per row.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore the row.
    """
    changes = replay.deduplicate_changes(filter_by_tables(log, *TABLES))
    is_recent = col("changed_at") >= timestamp_ntz_literal(horizon)
    compacted = last_per_key(changes.where(~is_recent), replay.ROW_KEY_COLUMNS, "lsn")
    return compacted.unionByName(changes.where(is_recent))


def compact_log(log: DataFrame, horizon: datetime, target: str) -> DataFrame:
    """Write and return the compacted log. Existing data at `target` stays readable until commit."""
    table = AtomicTable(log.sparkSession, target, CHANGE_FEED_SCHEMA)
    table.replace(compact_changes(log, horizon))
    return table.read()
