"""Stream results do not depend on batching, arrival order, restarts or repeated batches."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest

from reelhouse.schema import CUSTOMERS, SHOWTIMES, TEXT, TICKET_ORDERS, Field
from reelhouse.sources.folder import ParquetFolder
from reelhouse.streaming import (
    bookings,
    expected,
    monitors,
    payments,
    redeliveries,
    replicas,
)
from reelhouse.streaming.change_log import ChangeLog
from tests.support import (
    Inbox,
    assert_matches_sql,
    at,
    make_change,
    read_table,
    collect_sorted_rows,
    list_parquet_files,
)


def delete_last_commit(home: str) -> None:
    """Leave a stream as if it had stopped after writing a batch but before recording that."""
    (commits,) = Path(home).rglob("commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def run_with_batch_replay(run: Callable, inbox: Inbox, home: str, folder: str) -> None:
    """Deliver a shuffled feed in three batches and two runs, with the second batch run twice."""
    rows = read_table(folder, "change_feed")
    Random(9).shuffle(rows)
    run(inbox.deliver(rows[0::3], rows[1::3]))
    delete_last_commit(home)
    run(inbox.deliver(rows[2::3]))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(job, sql, id=job.__name__)
        for job, sql in {
            redeliveries.ExactlyOnceLog: expected.STREAM_DEDUP_CHANGES_SQL,
            replicas.Replica: expected.STREAM_UPSERT_CUSTOMERS_SQL,
            replicas.LiveMonthlyRevenue: expected.STREAM_MONTHLY_REVENUE_SQL,
            monitors.ChangeVolume: expected.STREAM_CHANGE_VOLUME_SQL,
            monitors.ArrivalChecks: expected.STREAM_DQ_MONITOR_SQL,
            bookings.CinemaBookings: expected.STREAM_CINEMA_BOOKINGS_SQL,
            bookings.BookingSessions: expected.STREAM_BOOKING_SESSIONS_SQL,
            payments.UnpaidOrders: expected.STREAM_UNPAID_ORDERS_SQL,
            bookings.EarlyBookings: expected.STREAM_EARLY_BOOKINGS_SQL,
        }.items()
    ],
)
def test_job_is_exact_despite_mishaps(spark, awkward, inbox, home, job, sql):
    settings = {
        replicas.Replica: [CUSTOMERS],
        bookings.CinemaBookings: [ParquetFolder(spark, awkward)],
    }

    def reopen():
        return job(spark, home, *settings.get(job, []))

    run_with_batch_replay(lambda feed: reopen().catch_up(feed), inbox, home, awkward)
    assert_matches_sql(reopen().read(), awkward, sql)


def test_log_is_exact_despite_mishaps(spark, awkward, inbox, home):
    log = ChangeLog(spark, home, [TICKET_ORDERS, CUSTOMERS])
    run_with_batch_replay(
        lambda feed: log.follow(feed, None).awaitTermination(), inbox, home, awkward
    )
    orders = log.read("ticket_orders").drop("row_key", "readable")
    assert_matches_sql(orders, awkward, expected.CDC_APPEND_ORDERS_SQL)


def test_a_wider_schema_continues_the_log_without_touching_it(spark, inbox, home):
    widened = TICKET_ORDERS.with_field(Field("sales_channel", TEXT))
    written = set()
    for lsn, spec in enumerate([TICKET_ORDERS, widened]):
        order = make_change(
            "ticket_orders", lsn, "insert", order_id=lsn, sales_channel="web"
        )
        log = ChangeLog(spark, home, [spec])
        log.follow(inbox.deliver([order]), None).awaitTermination()
        assert written < list_parquet_files(home)
        written = list_parquet_files(home)
    channels = log.read("ticket_orders").select("lsn", "sales_channel")
    assert collect_sorted_rows(channels) == [(0, None), (1, "web")]


def test_a_restarted_bootstrap_keeps_its_copy_and_its_position(
    spark, awkward, tiny, inbox, home
):
    log = ChangeLog(spark, home, [SHOWTIMES])
    feed = read_table(tiny, "change_feed")
    for folder, arrivals in ((tiny, feed[::2]), (awkward, feed[1::2])):
        tables = ParquetFolder(spark, folder)
        log.seed("showtimes", tables["showtimes"], tables["change_feed"])
        log.follow(inbox.deliver(arrivals), None).awaitTermination()
    logged = log.read("showtimes").drop("row_key", "changed_at", "readable")
    assert_matches_sql(logged, tiny, expected.BOOTSTRAP_LOG_SQL)


def make_order_change(
    lsn: int, op: str, minute: float, order_id: int = 1, **row
) -> dict:
    return make_change("ticket_orders", lsn, op, minute, order_id=order_id, **row)


def test_a_late_update_revives_no_customer_and_damage_is_set_aside(spark, inbox, home):
    replica = replicas.Replica(spark, home, CUSTOMERS)
    # The cut-off payload is made up for the test.
    damaged = {
        **make_change("customers", 4, "insert", customer_id=1),
        "payload": '{"customer_id":1',
    }
    deleted = make_change("customers", 3, "delete", customer_id=1)
    replica.catch_up(inbox.deliver([deleted, damaged]))
    late = make_change("customers", 2, "update", customer_id=1)
    assert collect_sorted_rows(replica.catch_up(inbox.deliver([late]))) == []
    assert [row.asDict() for row in replica.unreadable().collect()] == [damaged]


@pytest.mark.parametrize("batches", [["abc"], ["ab", "c"], ["c", "ab"]])
def test_a_position_that_names_two_orders_counts_as_first_extracted(
    spark, inbox, home, batches
):
    paid = {"payment_status": "PAID", "order_time": at()}
    deliveries = {
        "a": make_order_change(4, "insert", 0, order_id=1, total_price=1, **paid),
        "b": make_order_change(5, "update", 9, order_id=1, total_price=10, **paid),
        "c": make_order_change(5, "insert", 8, order_id=2, total_price=100, **paid),
    }
    feed = inbox.deliver(*([deliveries[name] for name in batch] for batch in batches))
    totals = replicas.LiveMonthlyRevenue(spark, home).catch_up(feed)
    assert collect_sorted_rows(totals.select("paid_orders", "total_revenue")) == [
        (2, 101)
    ]


def test_revenue_leaves_a_month_with_its_order(spark, inbox, home):
    job = replicas.LiveMonthlyRevenue(spark, home)
    paid = {"payment_status": "PAID", "total_price": 9.99}
    steps = [
        (make_order_change(1, "insert", 0, order_time=at(), **paid), [3]),
        (make_order_change(3, "update", 1, order_time=at(60 * 24 * 31), **paid), [4]),
        (make_order_change(2, "delete", 2), [4]),
        (make_order_change(4, "update", 3, payment_status="CANCELLED"), []),
    ]
    for arrival, months in steps:
        totals = job.catch_up(inbox.deliver([arrival])).collect()
        assert [total.revenue_month.month for total in totals] == months


def test_a_late_booking_joins_two_sessions(spark, inbox, home):
    job = bookings.BookingSessions(spark, home)
    first, bridge, last = (
        make_order_change(minute, "insert", minute, customer_id=7, number_of_tickets=2)
        for minute in (0, 30, 60)
    )
    assert job.catch_up(inbox.deliver([first, last])).count() == 2
    assert collect_sorted_rows(job.catch_up(inbox.deliver([bridge, first]))) == [
        (7, at(), at(60), 3, 6)
    ]


def test_an_order_is_overdue_until_its_payment_turns_up(spark, inbox, home):
    job = payments.UnpaidOrders(spark, home)
    steps = [
        (
            [
                make_order_change(1, "insert", 5, payment_status="PENDING"),
                make_order_change(2, "delete", 35, order_id=2),
            ],
            [],
        ),
        (
            [make_order_change(4, "update", 36, payment_status="PAID")],
            [("1", at(5), at(35))],
        ),
        ([make_order_change(3, "update", 35, payment_status="PAID")], []),
        (
            [make_order_change(0, "insert", 4, payment_status="PENDING")],
            [("1", at(4), at(34))],
        ),
    ]
    for arrivals, overdue in steps:
        assert collect_sorted_rows(job.catch_up(inbox.deliver(arrivals))) == overdue


def test_an_order_waits_for_its_listing_and_pairs_with_it_once(spark, inbox, home):
    job = bookings.EarlyBookings(spark, home)
    listing = make_change("showtimes", 1, "insert", showtime_id=9, film_id=3)
    in_time, too_late = (
        make_order_change(minute, "insert", minute, order_id=minute, showtime_id=9)
        for minute in (1440, 1441)
    )
    assert job.catch_up(inbox.deliver([in_time, too_late])).isEmpty()
    for arrivals in ([listing], [listing, in_time]):
        pairs = job.catch_up(inbox.deliver(arrivals))
        assert collect_sorted_rows(pairs) == [(1440, 9, 3, None, at(), at(1440))]


def test_a_backdated_file_is_not_passed_over(spark, inbox, home, tmp_path):
    log = ChangeLog(spark, home, [TICKET_ORDERS])
    log.follow(
        inbox.deliver([make_order_change(2, "delete", 1)]), None
    ).awaitTermination()
    feed = inbox.deliver([make_order_change(1, "insert", 0)])
    os.utime(tmp_path / "inbox/2.parquet", (1e9, 1e9))
    log.follow(feed, None).awaitTermination()
    assert collect_sorted_rows(log.read("ticket_orders").select("lsn")) == [(1,), (2,)]


def test_copies_are_thinned_out_before_they_reach_the_state_store(spark, inbox, home):
    job = redeliveries.ExactlyOnceLog(spark, home)
    query = job.start(
        inbox.deliver([make_order_change(1, "insert", 0)] * 30_000), every=None
    )
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
    assert job.read().count() == 1


def test_a_running_job_picks_up_new_files_and_leaves_the_session_as_it_was(
    spark, inbox, home
):
    before = spark.conf.getAll
    job = monitors.ChangeVolume(spark, home)
    query = job.start(
        inbox.deliver([make_order_change(1, "insert", 0)]), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver([make_order_change(2, "delete", 59)])
        query.processAllAvailable()
        state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [
        ("ticket_db", "ticket_orders", at(), 2, 1, 0, 1, 0, 2)
    ]
    assert any("rocksdb" in name for name in state_metrics)
    assert spark.conf.getAll == before
