"""Reports on the change feed and the run history in a folder.

Reports that replay a table skip payloads without a decodable key and deduplicate by `lsn`, keeping
the earliest delivery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.changes import history, links, monitoring, replay, runs, upkeep
from reelhouse.schema import CUSTOMERS, TICKET_ORDERS
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path

COMPACTION_HORIZON = datetime(2025, 12, 1)


def current_orders_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the current orders table from the change feed alone.

    Each order takes the payload with its highest `lsn`, and is omitted if that change is a delete.
    """
    changes = replay.get_table_changes(
        ParquetFolder(spark, folder)["change_feed"], TICKET_ORDERS
    )
    return replay.replay(changes, TICKET_ORDERS)


def snapshot_log_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that differ between the snapshot and the replayed log.

    `kind` identifies orders found on only one side, or is 'different' with the mismatched columns
    listed. The log is replayed only up to the snapshot's extraction time.
    """
    tables = ParquetFolder(spark, folder)
    return replay.diff_against_log(
        tables["ticket_orders"], tables["change_feed"], TICKET_ORDERS
    )


def merge_changes_into_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the orders snapshot, merge subsequent changes into it and return the table.

    This avoids another full extract from the source. `origin` indicates whether a row is
    unchanged, updated or inserted.
    """
    tables = ParquetFolder(spark, folder)
    merged = upkeep.MergedSnapshot(
        spark, new_scratch_path(spark, "merged-orders"), TICKET_ORDERS
    )
    merged.start_from(tables["ticket_orders"])
    merged.merge(tables["change_feed"])
    return merged.read()


def compact_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the feed to one change per row before December 2025, then store and return it.

    Heartbeats and redeliveries are also dropped. Replaying the result produces the same tables as
    replaying the full feed.
    """
    feed = ParquetFolder(spark, folder)["change_feed"]
    compacted = upkeep.compact_log(
        feed, COMPACTION_HORIZON, new_scratch_path(spark, "compacted-log")
    )
    return compacted.select(
        "table_name", "lsn", "row_key", "op", "changed_at", "extracted_at", "payload"
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name, email and phone.

    Versions are numbered from 1 and apply from `valid_from` until `valid_to`, which is null for the
    current version. Updates that change none of the tracked columns do not create a version.
    """
    feed = ParquetFolder(spark, folder)["change_feed"]
    return history.version_history(
        feed, CUSTOMERS, ["full_name", "email", "phone_number"]
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payment status transitions and their mean duration.

    An order starts as '(new)'. A null status is reported as '(none)', and a delete as '(deleted)'.
    """
    return history.status_transitions(ParquetFolder(spark, folder)["change_feed"])


def price_audit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each paid order with the film price in effect when it was placed.

    `verdict` classifies the amount charged as 'match', 'over' or 'under', or as 'unknown' if there
    is no price for that time.
    """
    tables = ParquetFolder(spark, folder)
    return history.price_audit(
        tables["ticket_orders"], tables["showtimes"], tables["change_feed"]
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue as of each month-end close.

    Returns one row per close (`as_of`) and order month. Comparing a month across closes shows
    how late orders and refunds restated it.
    """
    return history.revenue_restatements(ParquetFolder(spark, folder)["change_feed"])


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily replication lag, redeliveries and out-of-order changes per table.

    A change is late if its lag exceeds ten minutes. It counts towards `overtaken_changes` if a
    later change to its table arrived first.
    """
    return monitoring.replication_lag(ParquetFolder(spark, folder)["change_feed"])


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery lag per table.

    The quantiles are in seconds, with a rank error of at most 0.02%.
    """
    return monitoring.lag_quantiles(ParquetFolder(spark, folder)["change_feed"])


def log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that indicate a missing insert or delete.

    These are updates and deletes of nonexistent rows, and inserts of rows that already exist.
    """
    return monitoring.log_gaps(ParquetFolder(spark, folder)["change_feed"])


def late_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Count references delivered before their parent row, per foreign key.

    `waited` counts those whose parent arrived later, and `unresolved` those whose parent is still
    missing. The wait times show how long a streaming join must tolerate orphan rows.
    """
    return links.late_parents(ParquetFolder(spark, folder)["change_feed"])


def update_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns are changed by each table's updates.

    Returns one row per table and set of changed columns. The set is null for no-op updates, which
    only add load to the feed.
    """
    return monitoring.update_churn(ParquetFolder(spark, folder)["change_feed"])


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields in source payloads with the declared schemas.

    Returns one row per table and top-level field in its inserts and updates, with first and last
    seen times. An undeclared field is a column missing from the typed logs.
    """
    return monitoring.schema_drift(ParquetFolder(spark, folder)["change_feed"])


def next_run_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Match each hourly refresh to the next minutely sync and flag whether it succeeded.

    The quality gate needs an up-to-date log. Only the next sync in the same deployment counts, so
    if it fails the refresh is not `ready`, even if a later sync succeeds.
    """
    return runs.match_next_sync(ParquetFolder(spark, folder)["sync_runs"])


def sync_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the outages of each scheduled job.

    Returns one row per sequence of consecutive unsuccessful runs that includes a failure.
    `recovered_at` is null for an ongoing outage.
    """
    return runs.find_outages(ParquetFolder(spark, folder)["sync_runs"])


def sync_job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily outcomes, durations, overruns and missed intervals for each scheduled job."""
    return runs.job_health(ParquetFolder(spark, folder)["sync_runs"])
