"""Detect orders that miss their payment deadline so that their seats can be released."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelhouse.functions.times import interval, tumbling_window_start
from reelhouse.operators.dedupe import first_per_key
from reelhouse.schema import CANCELLED, PAID, PENDING, TICKET_ORDERS
from reelhouse.sources.feed import (
    decode_payload,
    is_delete,
    is_insert,
    filter_by_tables,
)
from reelhouse.storage.tables import IncrementalTable
from reelhouse.streaming.job import StreamJob

PAYMENT_DEADLINE = "30 minutes"


def _payment_deadline() -> Column:
    return col("opened_at") + interval(PAYMENT_DEADLINE)


class UnpaidOrders(StreamJob):
    """Track orders that were not settled (paid, cancelled or deleted) within 30 minutes of opening.

    A late row can change an order's `opened_at`, so settlement times must be kept in state. Event
    time is bucketed into tumbling windows (slots) of length `PAYMENT_DEADLINE`, so the interval from
    opening to deadline spans two adjacent slots. Each order is therefore checked against the last
    settlement in its own slot and the first in the next. This is a streaming aggregation with
    fixed-size state per order and slot, and each batch updates only the keys it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._slots = IncrementalTable(
            spark,
            f"{path}/slots",
            "row_key string, slot timestamp_ntz, opened_at timestamp_ntz, "
            "next_settled timestamp_ntz, last_settled timestamp_ntz, last_seen timestamp_ntz",
            self._per_slot,
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        status = col("payment_status")
        event_time = col("changed_at")
        slot = col("slot")
        is_settlement = is_delete() | status.isin(PAID, CANCELLED)
        is_lookback = col("slots_back") == 1
        slot_offsets = when(is_settlement, lit([0, 1])).otherwise(lit([0]))
        changes = filter_by_tables(feed, TICKET_ORDERS.name)
        events = (
            decode_payload(changes, TICKET_ORDERS.pick("payment_status"))
            .withColumn("slot", tumbling_window_start("changed_at", PAYMENT_DEADLINE))
            .withColumn("slots_back", explode(slot_offsets))
            .select(
                "row_key",
                (slot - col("slots_back") * interval(PAYMENT_DEADLINE)).alias("slot"),
                when(is_insert() & (status == PENDING), event_time).alias("opened_at"),
                when(is_lookback, event_time).alias("next_settled"),
                when(is_settlement & ~is_lookback, event_time).alias("last_settled"),
                event_time.alias("last_seen"),
            )
        )
        return (
            self._per_slot(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._slots.add)
        )

    def read(self) -> DataFrame:
        """Return unsettled orders whose deadline is before the latest event time of any order."""
        slots_df = self._slots.read()
        max_event_time = slots_df.agg(F.max("last_seen")).scalar()
        is_settled_in_slot = col("last_settled") >= col("opened_at")
        is_settled = is_settled_in_slot | (col("next_settled") <= _payment_deadline())
        opened_df = first_per_key(
            slots_df.dropna(subset="opened_at"), ["row_key"], "opened_at"
        )
        overdue_df = opened_df.where(
            ~is_settled.eqNullSafe(True) & (_payment_deadline() < max_event_time)
        )
        return overdue_df.select(
            "row_key", "opened_at", _payment_deadline().alias("deadline")
        )

    @staticmethod
    def _per_slot(events: DataFrame) -> DataFrame:
        return events.groupBy("row_key", "slot").agg(
            *(F.min(name).alias(name) for name in ("opened_at", "next_settled")),
            *(F.max(name).alias(name) for name in ("last_settled", "last_seen")),
        )
