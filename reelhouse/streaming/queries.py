"""Queries that run each streaming job once over the full change feed in a folder.

Results match those of a continuously running job, regardless of how the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schema import CUSTOMERS, SHOWTIMES, TICKET_ORDERS
from reelhouse.sources.feed import stream_feed
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path
from reelhouse.streaming import bookings, monitors, payments, redeliveries, replicas
from reelhouse.streaming.change_log import ChangeLog
from reelhouse.streaming.job import StreamJob


def _read_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_feed(spark, ParquetFolder(spark, folder).table_path("change_feed"))


def _run_once(
    spark: SparkSession, folder: str, job: type[StreamJob], *arguments
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream"), *arguments).catch_up(
        _read_change_feed(spark, folder)
    )


def cdc_append_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append every order change to a typed log, and return the log.

    The log has one row per delivery, including duplicates. A delete has only its key, and a
    malformed payload leaves all order columns null.
    """
    log = ChangeLog(spark, new_scratch_path(spark, "log"), [TICKET_ORDERS])
    log.follow(_read_change_feed(spark, folder), every=None).awaitTermination()
    return log.read(TICKET_ORDERS.name).drop("row_key", "readable")


def bootstrap_log(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the showtimes log with the snapshot, append the later changes, and return the log.

    Snapshot rows have the op 'read' and no `lsn`.
    """
    tables = ParquetFolder(spark, folder)
    log = ChangeLog(spark, new_scratch_path(spark, "log"), [SHOWTIMES])
    log.seed(SHOWTIMES.name, tables["showtimes"], tables["change_feed"])
    log.follow(_read_change_feed(spark, folder), every=None).awaitTermination()
    return log.read(SHOWTIMES.name).drop("row_key", "changed_at", "readable")


def stream_dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated log that contains each change exactly once.

    Rows that differ only in `extracted_at` are duplicates, however far apart they arrive.
    """
    return _run_once(spark, folder, redeliveries.ExactlyOnceLog)


def stream_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply upserts and deletes to a replica of the customers table, and return the replica.

    The change with the highest `lsn` is kept per key, so a late change neither overwrites a newer
    one nor restores a deleted customer.
    """
    return _run_once(spark, folder, replicas.Replica, CUSTOMERS)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, adjusted for cancellations, updates and deletes.

    Only the latest version of each order counts. Months with no remaining paid orders are omitted.
    """
    return _run_once(spark, folder, replicas.LiveMonthlyRevenue)


def stream_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly change volume per table.

    Every feed row counts in the hour of its commit, including heartbeats and duplicates.
    `late_rows` counts rows that took more than ten minutes to arrive.
    """
    return _run_once(spark, folder, monitors.ChangeVolume)


def stream_dq_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of incoming changes that violate null and domain rules.

    This gives early warning of failures in the hourly quality gate. Malformed payloads are counted
    separately.
    """
    return _run_once(spark, folder, monitors.ArrivalChecks)


def stream_cinema_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings per cinema over a one-day sliding window.

    A booking is a new order of any status, and falls into four windows. `cinema_id` is null for
    bookings of unknown showtimes.
    """
    return _run_once(
        spark, folder, bookings.CinemaBookings, ParquetFolder(spark, folder)
    )


def stream_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's new orders, allowing gaps of up to 30 minutes."""
    return _run_once(spark, folder, bookings.BookingSessions)


def stream_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that were still pending 30 minutes after they were placed.

    Their seats can be released. Orders paid after the deadline are still included.
    """
    return _run_once(spark, folder, payments.UnpaidOrders)


def stream_early_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders placed within a day of their showtime being listed.

    Screenings that sell quickly are candidates for a larger hall or a second showing.
    """
    return _run_once(spark, folder, bookings.EarlyBookings)
