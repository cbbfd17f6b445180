"""Tests for typed change logs: checkpoint validation, file compaction and schema evolution."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from reelhouse.plans.change_sync import summarize_days
from reelhouse.schema import CUSTOMERS, TICKET_ORDERS
from reelhouse.streaming.change_log import ChangeLog, StreamMismatchError
from reelhouse.streaming.log_files import LogFiles
from reelhouse.streaming.log_merging import compact_closed_days
from tests.support import (
    at,
    make_change,
    get_executed_plan,
    collect_sorted_rows,
    list_parquet_files,
)

MINUTES_PER_DAY = 24 * 60


def make_order_change(lsn: int, day: int = 0, **fields) -> dict:
    """Build a `ticket_orders` insert event dated `day` days after 9 March."""
    return make_change(
        "ticket_orders", lsn, "insert", day * MINUTES_PER_DAY, order_id=lsn, **fields
    )


def logged(log: ChangeLog) -> list[int]:
    return sorted(row.lsn for row in log.deliveries().collect())


def count_log_files(log: ChangeLog) -> int:
    return len(log.deliveries().inputFiles())


def test_rejects_mismatched_or_missing_checkpoint(spark, inbox, home):
    log = ChangeLog(spark, home, [TICKET_ORDERS, CUSTOMERS])
    feed = inbox.deliver([make_order_change(1)])
    log.follow(feed, None, position="ticket_db").awaitTermination()
    with pytest.raises(StreamMismatchError, match="ticket_db"):
        log.catch_up(feed)
    with pytest.raises(StreamMismatchError):
        ChangeLog(spark, home, [CUSTOMERS]).follow(feed, None, position="ticket_db")
    Path(home, "positions/ticket_db/metadata").unlink()
    with pytest.raises(StreamMismatchError):
        log.follow(feed, None, position="ticket_db")
    assert logged(log) == [1]


def test_compacts_files_by_day_without_losing_rows(spark, inbox, home, monkeypatch):
    log = ChangeLog(spark, home, [TICKET_ORDERS])

    def sync(*batches: list[dict]) -> None:
        log.follow(inbox.deliver(*batches), None).awaitTermination()

    sync([make_order_change(1)], [make_order_change(2)])
    sync([make_order_change(3), make_order_change(4, day=1)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LogFiles, "write_record", lambda *_: 1 / 0)
        compact_closed_days(spark, home, date(2025, 3, 10))
    assert (logged(log), count_log_files(log)) == ([1, 2, 3, 4], 3)

    compact_closed_days(spark, home, date(2025, 3, 10))
    assert (logged(log), count_log_files(log)) == ([1, 2, 3, 4], 2)
    compacted_files = list_parquet_files(home)
    compact_closed_days(spark, home, date(2025, 3, 10))
    assert list_parquet_files(home) == compacted_files

    sync([make_order_change(5)])
    compact_closed_days(spark, home, date(2025, 3, 11))
    assert logged(log) == [1, 2, 3, 4, 5]
    assert log.deliveries().select("file").distinct().count() == 1

    sync([make_order_change(6, day=2)], [make_order_change(7, day=2)])
    assert logged(log) == [1, 2, 3, 4, 5, 6, 7]
    assert len(list(Path(home).glob("batches/feed/*"))) == 4
    expected_counts = {
        at(): 0,
        at(1): 4,
        at(MINUTES_PER_DAY + 1): 5,
        at(2 * MINUTES_PER_DAY): 5,
        None: 7,
    }
    for cutoff, row_count in expected_counts.items():
        assert log.delivered_counts({"ticket_orders": cutoff}) == {
            "ticket_orders": row_count
        }


def test_compaction_splits_large_day_into_multiple_files(spark, inbox, home):
    log = ChangeLog(spark, home, [TICKET_ORDERS])
    log.catch_up(
        inbox.deliver(
            [make_order_change(lsn, day=lsn // 100 + lsn // 101) for lsn in range(102)]
        )
    )
    compact_closed_days(spark, home, date(2026, 1, 1), rows_per_file=40)
    assert (logged(log), count_log_files(log)) == (list(range(102)), 4)


def test_compaction_plan_has_no_sort(spark, inbox, home, monkeypatch):
    log = ChangeLog(spark, home, [TICKET_ORDERS])
    original_write = DataFrameWriter.parquet
    plans = []
    log.follow(
        inbox.deliver(
            [make_order_change(1, day=1), make_order_change(2), make_order_change(2)]
        ),
        None,
    ).awaitTermination()

    def record_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    compact_closed_days(spark, home, date(2026, 1, 1))
    assert (logged(log), count_log_files(log)) == ([1, 2, 2], 1)
    assert len(plans) == 1
    assert "Sort" not in plans[0]


def test_daily_summary_excludes_file_path_from_lsn_aggregation(spark, inbox, home):
    log = ChangeLog(spark, home, [TICKET_ORDERS])
    undated_change = {**make_order_change(4), "extracted_at": None}
    feed = inbox.deliver(
        [make_order_change(1), make_order_change(2), undated_change],
        [make_order_change(2), make_order_change(3, day=1)],
    )
    log.follow(feed, None).awaitTermination()
    summary_df = summarize_days(log, date(2025, 3, 10))
    assert collect_sorted_rows(summary_df) == [
        ("ticket_orders", date(2025, 3, 9), True, 3, 2, 2, 2),
        ("ticket_orders", date(2025, 3, 10), False, 1, 1, 3, 1),
        ("ticket_orders", None, None, 1, 1, 4, 1),
    ]
    plan_lines = get_executed_plan(summary_df).splitlines()
    lsn_aggregates = [
        line for line in plan_lines if "Aggregate" in line and "lsn#" in line
    ]
    assert lsn_aggregates and not any("file#" in line for line in lsn_aggregates)


def test_schema_evolution_persists_across_restarts_and_compaction(spark, inbox, home):
    def open_log() -> ChangeLog:
        return ChangeLog(spark, home, [TICKET_ORDERS, CUSTOMERS], follow_columns=True)

    open_log().catch_up(
        inbox.deliver([make_order_change(1), make_order_change(2, channel="web")])
    )
    initial_files = list_parquet_files(home)
    edge_case_payload = '{"order_id":3,"channel":1,"channel":"7","Channel":[0.10000000000000000001, "n"],'
    edge_case_payload += '"lsn":true,"a.`b":1e400,"c":null}'
    open_log().catch_up(
        inbox.deliver([{**make_order_change(3), "payload": edge_case_payload}])
    )
    assert initial_files < list_parquet_files(home)

    compact_closed_days(spark, home, date(2026, 1, 1))
    channels_df = (
        open_log().read("ticket_orders").select("lsn", "order_id", "channel.value")
    )
    assert collect_sorted_rows(channels_df) == [
        (1, 1, None),
        (2, 2, "web"),
        (3, 3, "7"),
    ]
    assert "channel" not in open_log().read("customers").columns
    assert collect_sorted_rows(
        open_log().added_values().where("lsn = 3").select("field", "kind", "value")
    ) == [
        ("Channel", "array", '[0.10000000000000000001,"n"]'),
        ("a.`b", "number", "1e400"),
        ("channel", "string", "7"),
        ("lsn", "boolean", "true"),
    ]
