"""Run the scheduled jobs against a folder of exported tables, writing to scratch space.

Each function is a dry run that leaves the warehouse untouched and reports what the job wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.marts.build import INPUT_TABLES, MartStore, summarize_marts
from reelhouse.plans import change_sync, refresh, restore
from reelhouse.plans.erasure import CustomerDataStores
from reelhouse.plans.warehouse import Warehouse
from reelhouse.schema import DATABASES, FILM_TABLES, TICKET_ORDERS
from reelhouse.sources.feed import filter_by_tables
from reelhouse.sources.folder import ParquetFolder
from reelhouse.sources.locations import open_store
from reelhouse.storage.scratch import new_scratch_path
from reelhouse.streaming.change_log import ChangeLog
from reelhouse.streaming.job import finish

# Two consecutive hourly runs.
RUN_TIMES = (datetime(2026, 1, 1, 0), datetime(2026, 1, 1, 1))
RESTORE_POINT = datetime(2025, 12, 1)


def read_source(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read all orders from an export folder, or from a JDBC URL with connection `options`.

    Rows are returned unchanged with the declared schema, regardless of source type or read
    parallelism (`numPartitions`). A missing column raises an error that names it.
    """
    store = open_store(spark, source, options)
    return store.read(TICKET_ORDERS.name, TICKET_ORDERS.snapshot_schema)


def full_refresh_film_db(spark: SparkSession, folder: str) -> DataFrame:
    """Run two consecutive full refreshes of the film tables and summarize the snapshots.

    Returns one row of control totals per table. The `extracted_at` range shows that the second run
    fully overwrote the first.
    """
    target = ParquetFolder(spark, new_scratch_path(spark, "snapshots"))
    for run_time in RUN_TIMES:
        refresh.full_refresh(
            ParquetFolder(spark, folder), target, FILM_TABLES, run_time
        )
    return refresh.summarize_snapshots(target, FILM_TABLES)


def rebuild_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write all marts without a quality gate, and report their control totals.

    Returns one row per mart with its row count, plus revenue and ticket totals where applicable.
    """
    marts = MartStore(spark, new_scratch_path(spark, "marts"))
    marts.rebuild(ParquetFolder(spark, folder).snapshots(INPUT_TABLES))
    return summarize_marts(marts.read_all())


def hourly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job once: land all tables, validate them, and publish the marts if they pass.

    Returns one row per stage and table with the count of landed rows or failed checks, plus a final
    row counting the published marts. A failed quality gate is reported as 'blocked', not raised.
    """
    export = ParquetFolder(spark, folder)
    gate_result = refresh.hourly_refresh(
        sources=dict.fromkeys(DATABASES, export),
        log=export.table_path("change_feed"),
        target=Warehouse(spark, new_scratch_path(spark, "warehouse")),
    )
    return refresh.build_run_report(spark, gate_result)


def minutely_change_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the minutely job over all pending changes and summarize the change logs.

    Returns one row per table and operation. `log_rows` includes redeliveries; `changes` does not.
    """
    feed_path = ParquetFolder(spark, folder).table_path("change_feed")
    target_path = new_scratch_path(spark, "logs")
    finish(change_sync.start_change_sync(spark, feed_path, target_path, every=None))
    return change_sync.summarize_logs(ChangeLog(spark, target_path))


def follow_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Run the minutely job with schema evolution and list the values of the added columns.

    Returns one row per delivery and added column. Strings and booleans appear in `text_value`;
    numbers, arrays and objects appear in `json_value`.
    """
    feed_path = ParquetFolder(spark, folder).table_path("change_feed")
    target_path = new_scratch_path(spark, "logs")
    finish(
        change_sync.start_change_sync(
            spark, feed_path, target_path, every=None, follow_columns=True
        )
    )
    return change_sync.summarize_added_columns(ChangeLog(spark, target_path))


def restore_warehouse(
    spark: SparkSession, folder: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore all tables and marts to a point in time, and report their control totals.

    `set_aside` counts the invalid changes that were quarantined instead of applied.
    """
    target = Warehouse(spark, new_scratch_path(spark, "restored"))
    restore.restore_warehouse(
        ParquetFolder(spark, folder)["change_feed"], target, as_of
    )
    return restore.summarize_restore(target)


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted customers' contact details from stored copies, and list the remaining data.

    Returns one row per customer snapshot row, customer change event and uploaded order line.
    """
    tables = ParquetFolder(spark, folder)
    root = new_scratch_path(spark, "layers")
    stores = CustomerDataStores(
        spark, f"{root}/snapshots", f"{root}/log", f"{root}/uploads"
    )
    stores.snapshots.overwrite("customers", tables["customers"])
    stores.log.replace(filter_by_tables(tables["change_feed"], "customers"))
    stores.uploads.replace(tables["order_uploads"])
    stores.erase_deleted()
    return stores.contact_details()
