"""Table replicas and aggregates maintained incrementally from CDC inserts, updates and deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelhouse.changes import replay
from reelhouse.functions.amounts import to_money, zero_if_null
from reelhouse.functions.times import month_start
from reelhouse.operators.dedupe import last_per_key
from reelhouse.operators.frames import cached
from reelhouse.schema import (
    BIGINT,
    CHANGE_FEED_SCHEMA,
    PAID,
    TEXT,
    TICKET_ORDERS,
    TIMESTAMP,
    TableSpec,
    extend_schema,
    struct_of,
)
from reelhouse.sources.feed import DELETE, is_delete, filter_by_tables
from reelhouse.storage.scratch import spill, temporary_scratch
from reelhouse.storage.tables import IncrementalTable, read_or_empty, write_once
from reelhouse.streaming.job import StreamJob, make_sum_merge


class _LatestChangeStore:
    """Store the latest change for each key of a table, regardless of how changes were batched.

    For each `lsn`, the earliest extracted delivery is kept, even if it arrives after a later one
    with a different key. Deletes are kept as tombstones so that a late update cannot restore a row.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._key = list(spec.key)
        change_schema = struct_of(lsn=BIGINT, extracted_at=TIMESTAMP, op=TEXT)
        change_schema = StructType([*change_schema, *spec.source_schema])
        deduplicate_by_lsn = partial(replay.deciding_changes, key=["lsn"])
        self._changes = IncrementalTable(
            spark, f"{path}/changes", change_schema, deduplicate_by_lsn
        )
        state_schema = extend_schema(
            spec.source_schema, op=TEXT, lsn=BIGINT, extracted_at=TIMESTAMP
        )
        keep_latest = partial(last_per_key, key=spec.key, order="batch")
        self._rows = IncrementalTable(
            spark,
            f"{path}/rows",
            extend_schema(state_schema, batch=BIGINT),
            keep_latest,
        )

    def read(self) -> DataFrame:
        return self._rows.read()

    def apply(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a batch with one change per `lsn` and return the affected rows before and after."""
        with cached(changes.drop("changed_at")) as incoming_df:
            accepted_df = spill(self._news(incoming_df, batch_id))
        new_changes = accepted_df.drop("taken_from")
        self._changes.add(new_changes, batch_id)

        invalidated_keys = accepted_df.dropna(subset="taken_from").select(
            "taken_from.*"
        )
        affected_keys = new_changes.select(self._key).union(invalidated_keys)
        before_df = self._rows.read(batch_id - 1, only=affected_keys).drop("batch")
        base_df = before_df
        if not invalidated_keys.isEmpty():
            valid_df = before_df.join(invalidated_keys, self._key, "left_anti")
            base_df = valid_df.unionByName(self._histories(invalidated_keys, batch_id))
        after_df = spill(
            replay.deciding_changes(base_df.unionByName(new_changes), self._key)
        )
        self._rows.add(
            after_df.withColumn("batch", lit(batch_id).cast(BIGINT)), batch_id
        )
        return before_df, after_df

    def _news(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return changes with an unseen `lsn` or an earlier `extracted_at` than the stored one.

        If a change reassigns an `lsn` to a different key, `taken_from` holds the previous key.
        """
        key = struct(*self._key)
        existing_df = self._changes.read(batch_id - 1, only=incoming_df.select("lsn"))
        existing_df = existing_df.select("lsn", "extracted_at", key).toDF(
            "lsn", "known_at", "known_key"
        )
        previous_key = when(col("known_key") != key, col("known_key"))
        return (
            incoming_df.join(existing_df, "lsn", "left")
            .where(isnull("known_at") | (col("extracted_at") < col("known_at")))
            .select(*incoming_df.columns, previous_key.alias("taken_from"))
        )

    def _histories(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return each key's remaining changes, plus a fallback tombstone in case it has none."""
        lsn_df = spill(self._changes.unmerged(batch_id, only=keys).select("lsn"))
        remaining_df = self._changes.read(batch_id, only=lsn_df).join(
            keys, self._key, "left_semi"
        )
        return remaining_df.unionByName(
            keys.withColumn("op", lit(DELETE)), allowMissingColumns=True
        )


class Replica(StreamJob):
    """A replica of one source table that lags by minutes, versus up to an hour for the snapshot."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path)
        self._spec = spec
        self._rows = _LatestChangeStore(spark, path, spec)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return filter_by_tables(feed, self._spec.name).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the upserts and deletes in one batch of feed rows. This is idempotent."""
        with cached(replay.decode_changes(batch_df, self._spec)) as decoded_df:
            invalid_df = replay.get_invalid_changes(decoded_df, self._spec)
            if invalid_df.count():
                write_once(invalid_df, f"{self._path}/unreadable/batch={batch_id}")
            with temporary_scratch(self._spark):
                self._rows.apply(
                    replay.get_valid_changes(decoded_df, self._spec), batch_id
                )

    def read(self) -> DataFrame:
        return self._rows.read().where(~is_delete()).select(*self._spec.columns, "lsn")

    def unreadable(self) -> DataFrame:
        """Return the quarantined feed rows that could not be applied, with their raw payload."""
        return read_or_empty(
            self._spark, f"{self._path}/unreadable", CHANGE_FEED_SCHEMA
        )


class LiveMonthlyRevenue(StreamJob):
    """Maintain totals of paid orders, revenue and tickets per order month.

    The job stores each order's latest state. A batch retracts the old contribution of the affected
    orders and adds their new one, so earlier input is never reprocessed.
    """

    _ORDERS = TICKET_ORDERS.only(
        "number_of_tickets", "total_price", "order_time", "payment_status"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._by_month = make_sum_merge(["revenue_month"])
        self._orders = _LatestChangeStore(spark, f"{path}/orders", self._ORDERS)
        self._totals = IncrementalTable(
            spark,
            f"{path}/totals",
            "revenue_month timestamp_ntz, paid_orders bigint, total_revenue decimal(18,2), "
            "total_tickets_sold bigint",
            self._by_month,
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return filter_by_tables(feed, TICKET_ORDERS.name).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the monthly totals from one batch of feed rows. This is idempotent."""
        with temporary_scratch(self._spark):
            before_df, after_df = self._orders.apply(
                replay.get_table_changes(batch_df, self._ORDERS), batch_id
            )
            deltas_df = self._contributions(before_df, -1).unionByName(
                self._contributions(after_df, 1)
            )
            self._totals.add(self._by_month(deltas_df), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().where(col("paid_orders") > 0)

    @staticmethod
    def _contributions(orders: DataFrame, sign: int) -> DataFrame:
        paid_orders = orders.where(~is_delete() & (col("payment_status") == PAID))
        return paid_orders.groupBy(
            month_start(col("order_time")).alias("revenue_month")
        ).agg(
            (sign * count("*")).alias("paid_orders"),
            to_money(sign * zero_if_null(F.sum("total_price"))).alias("total_revenue"),
            (sign * zero_if_null(F.sum("number_of_tickets"))).alias(
                "total_tickets_sold"
            ),
        )
