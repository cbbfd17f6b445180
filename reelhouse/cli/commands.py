"""CLI command handlers. Each maps its options to a library call and reports the result."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse.changes import upkeep
from reelhouse.cli import options as opt
from reelhouse.loading.uploads import OrderStore, land_upload_files
from reelhouse.marts.build import INPUT_TABLES, MartStore
from reelhouse.plans import refresh
from reelhouse.plans.change_sync import start_change_sync
from reelhouse.plans.erasure import CustomerDataStores
from reelhouse.plans.restore import restore_warehouse, summarize_restore
from reelhouse.plans.warehouse import Warehouse
from reelhouse.quality import column_tests, quarantine
from reelhouse.quality import scorecard as scorecards
from reelhouse.quality.gate import GateResult
from reelhouse.quality.reconcile import table_counts
from reelhouse.reports import REPORTS
from reelhouse.schema import DATABASES, TABLES
from reelhouse.sources.base import TableStore
from reelhouse.sources.feed import read_feed, stream_feed
from reelhouse.sources.folder import ParquetFolder
from reelhouse.sources.locations import open_store
from reelhouse.streaming import bookings, monitors, payments, redeliveries, replicas
from reelhouse.streaming.change_log import ChangeLog
from reelhouse.streaming.job import StreamJob, finish
from reelhouse.streaming.log_merging import compact_closed_days

EXIT_GATE_FAILED = 3

Command = Callable[[SparkSession, Namespace], int | None]
COMMANDS: dict[Command, tuple[opt.Option, ...]] = {}

_MAX_DISPLAY_ROWS = 50
_STREAM_JOBS = {
    "exactly-once-log": redeliveries.ExactlyOnceLog,
    "replica": replicas.Replica,
    "monthly-revenue": replicas.LiveMonthlyRevenue,
    "change-volume": monitors.ChangeVolume,
    "arrival-checks": monitors.ArrivalChecks,
    "cinema-bookings": bookings.CinemaBookings,
    "booking-sessions": bookings.BookingSessions,
    "early-bookings": bookings.EarlyBookings,
    "unpaid-orders": payments.UnpaidOrders,
}
_STREAM_JOB_OPTIONS = (
    opt.option("job", "the live table", choices=_STREAM_JOBS),
    opt.TARGET,
    opt.option(
        "--table", "for replica: its source table", choices=TABLES, default="customers"
    ),
    opt.option("--snapshots", "for cinema-bookings: folder of the snapshots"),
)


def _register_command(*options: opt.Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


def _open_store(spark: SparkSession, args: Namespace, location: str) -> TableStore:
    """Open the table store at `location`.

    Credentials are read from a file to keep them out of process lists and shell history.
    """
    connections = json.loads(args.connections.read_text()) if args.connections else {}
    return open_store(spark, location, connections.get(location))


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = _STREAM_JOBS[args.job]
    if job_class is replicas.Replica:
        return job_class(spark, args.target, TABLES[args.table])
    if job_class is bookings.CinemaBookings:
        if args.snapshots is None:
            raise SystemExit(f"{args.job} needs --snapshots")
        return job_class(spark, args.target, ParquetFolder(spark, args.snapshots))
    return job_class(spark, args.target)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_gate_result(
    warehouse: Warehouse, gate_result: GateResult, log_path: str
) -> int:
    """Record and display a quality gate result, and return the corresponding exit status."""
    warehouse.record(gate_result, checked_at=opt.timestamp("now"))
    _write_or_show(refresh.build_run_report(warehouse.spark, gate_result))
    for table, check, violations in gate_result.failures:
        print(f"{table} failed {check}: {violations} violations", file=sys.stderr)
    if any(failure.check == "row_count" for failure in gate_result.failures):
        _write_or_show(refresh.landed_freshness(warehouse, log_path))
    return 0 if gate_result.passed else EXIT_GATE_FAILED


@_register_command(
    opt.store_option("--film-db"),
    opt.store_option("--ticket-db"),
    opt.TARGET,
    *opt.GATE_OPTIONS,
    opt.RUN_TIME,
    opt.CONNECTIONS,
    opt.TITLE,
)
def hourly_refresh(spark: SparkSession, args: Namespace) -> int:
    """Ingest both databases, run the quality gate, and publish the marts if it passes."""
    sources = {
        database: _open_store(spark, args, getattr(args, database))
        for database in DATABASES
    }
    warehouse = Warehouse(spark, args.target, args.title)
    gate_result = refresh.hourly_refresh(
        sources, args.log, warehouse, args.run_time, args.gate
    )
    return _report_gate_result(warehouse, gate_result, args.log)


@_register_command(opt.WAREHOUSE, *opt.GATE_OPTIONS, opt.TITLE)
def publish(spark: SparkSession, args: Namespace) -> int:
    """Run the quality gate on previously ingested snapshots, and publish the marts if it passes."""
    warehouse = Warehouse(spark, args.warehouse, args.title)
    return _report_gate_result(
        warehouse, refresh.publish_landed(warehouse, args.log, args.gate), args.log
    )


@_register_command(
    opt.FEED,
    opt.TARGET,
    opt.option(
        "--databases", "default: both", nargs="+", choices=DATABASES, default=DATABASES
    ),
    opt.option(
        "--follow-columns", "log undeclared fields as new columns", action="store_true"
    ),
    *opt.TRIGGER_OPTIONS,
)
def change_sync(spark: SparkSession, args: Namespace) -> None:
    """Append the change feed to one typed log per table."""
    streams = start_change_sync(
        spark, args.feed, args.target, args.every, args.databases, args.follow_columns
    )
    finish(streams, fail_fast=args.every is not None)


@_register_command(
    opt.required("--log", "the target of change-sync"),
    opt.option(
        "--run-date", "earlier days are closed", type=opt.timestamp, default="now"
    ),
)
def merge_log_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the typed logs for days before the run date."""
    compact_closed_days(spark, args.log, args.run_date.date())


@_register_command(opt.WAREHOUSE, opt.LOG, opt.OUTPUT)
def log_freshness(spark: SparkSession, args: Namespace) -> None:
    """Show whether the log has caught up with each snapshot, so the quality gate can run."""
    _write_or_show(
        refresh.landed_freshness(Warehouse(spark, args.warehouse), args.log),
        args.output,
    )


@_register_command(opt.required("--marts", "folder of the published marts"), opt.OUTPUT)
def audit_marts(spark: SparkSession, args: Namespace) -> None:
    """Run the column tests on the published marts and report the failing rows."""
    _write_or_show(
        column_tests.audit_marts(spark, MartStore(spark, args.marts)), args.output
    )


@_register_command(
    opt.FEED,
    opt.TARGET,
    opt.required("--as-of", "the moment to go back to", type=opt.timestamp),
    opt.TITLE,
)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Run a point-in-time restore of all tables and marts into a separate warehouse."""
    target = Warehouse(spark, args.target, args.title)
    restore_warehouse(read_feed(spark, args.feed), target, args.as_of)
    _write_or_show(summarize_restore(target))


@_register_command(
    opt.SNAPSHOTS,
    opt.required("--log", "the target of compact-log"),
    opt.required("--uploads", "the landed lines: <target of load-uploads>/landed"),
)
def erase_customers(spark: SparkSession, args: Namespace) -> None:
    """Erase the contact details of the customers who were deleted at the source."""
    CustomerDataStores(spark, args.snapshots, args.log, args.uploads).erase_deleted()


@_register_command(opt.SNAPSHOTS, opt.FEED, opt.TARGET, opt.TABLE_LIST)
def seed_log(spark: SparkSession, args: Namespace) -> None:
    """Seed the logs from snapshots. Run this before the first change-sync to the same target."""
    log = ChangeLog(spark, args.target)
    snapshots = ParquetFolder(spark, args.snapshots)
    for table in args.tables:
        log.seed(table, snapshots[table], read_feed(spark, args.feed))


@_register_command(
    opt.store_option("--source"),
    opt.store_option("--target"),
    opt.TABLE_LIST,
    opt.RUN_TIME,
    opt.CONNECTIONS,
)
def full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the selected target tables with a full load from the source."""
    source = _open_store(spark, args, args.source)
    target = _open_store(spark, args, args.target)
    refresh.full_refresh(
        source, target, [TABLES[name] for name in args.tables], args.run_time
    )


@_register_command(opt.SNAPSHOTS, opt.TARGET, opt.TITLE)
def rebuild_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all marts from the snapshots, skipping the quality gate."""
    snapshots = ParquetFolder(spark, args.snapshots).snapshots(INPUT_TABLES)
    MartStore(spark, args.target, args.title).rebuild(snapshots)


@_register_command(opt.WAREHOUSE, opt.store_option("--target"), opt.CONNECTIONS)
def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Export the published marts to a database or folder for dashboards."""
    target = _open_store(spark, args, args.target)
    if isinstance(target, ParquetFolder):
        target = replace(target, plain=True)
    Warehouse(spark, args.warehouse).marts.export(target)


@_register_command(opt.store_option("--source"), opt.SNAPSHOTS, opt.CONNECTIONS)
def scorecard(spark: SparkSession, args: Namespace) -> None:
    """Score the data quality of the film snapshots against their live source."""
    source = _open_store(spark, args, args.source)
    snapshots = ParquetFolder(spark, args.snapshots)

    def read_source(table: str) -> DataFrame:
        return source.read(table, TABLES[table].source_schema)

    scores = scorecards.scorecard(
        snapshots, lambda tables: table_counts(spark, read_source, tables)
    )
    _write_or_show(scores)
    _write_or_show(scorecards.summarize_scorecard(scores))


@_register_command(opt.SNAPSHOTS, opt.TARGET)
def quarantine_orders(spark: SparkSession, args: Namespace) -> None:
    """Split the orders snapshot into a clean table and a quarantine table."""
    tables = ParquetFolder(spark, args.snapshots).tables(
        "ticket_orders", "customers", "showtimes"
    )
    output_tables = quarantine.quarantine_orders(*tables, args.target)
    _write_or_show(output_tables[quarantine.QUARANTINE].groupBy("outcome").count())


@_register_command(
    opt.required("--files", "folder of CSV files"), opt.SNAPSHOTS, opt.TARGET
)
def load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of CSV order files and load their lines as orders."""
    snapshots = ParquetFolder(spark, args.snapshots)
    lines = land_upload_files(spark, args.files, f"{args.target}/landed")
    order_store = OrderStore(spark, args.target)
    order_store.start_from(snapshots["ticket_orders"])
    order_store.load(lines, *snapshots.tables("customers", "showtimes", "films"))
    _write_or_show(order_store.outcomes().groupBy("outcome").count())


@_register_command(opt.SNAPSHOTS, opt.FEED, opt.TARGET, opt.TABLE_LIST)
def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into copies of the snapshots, without reloading the source."""
    snapshots = ParquetFolder(spark, args.snapshots)
    for table in args.tables:
        merged = upkeep.MergedSnapshot(spark, f"{args.target}/{table}", TABLES[table])
        merged.start_from(snapshots[table])
        print(f"{table}: {merged.merge(read_feed(spark, args.feed))} deliveries read")


@_register_command(
    opt.FEED,
    opt.TARGET,
    opt.required(
        "--horizon", "changes from this time on are all kept", type=opt.timestamp
    ),
)
def compact_log(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted change feed with one change per row before the horizon."""
    upkeep.compact_log(read_feed(spark, args.feed), args.horizon, args.target)


@_register_command(*_STREAM_JOB_OPTIONS, opt.FEED, *opt.TRIGGER_OPTIONS)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output table from the change feed."""
    finish(
        [
            _create_stream_job(spark, args).start(
                stream_feed(spark, args.feed), args.every
            )
        ]
    )


@_register_command(*_STREAM_JOB_OPTIONS, opt.OUTPUT)
def read_stream(spark: SparkSession, args: Namespace) -> None:
    """Show or write a streaming job's output table as of its last completed batch."""
    _write_or_show(_create_stream_job(spark, args).read(), args.output)


@_register_command(
    opt.option("name", "see `reelhouse list`", choices=REPORTS, metavar="name"),
    opt.required("--tables", "folder with one <table>.parquet per table"),
    opt.option(
        "--as-of",
        "for models and restores: the moment to work from",
        type=opt.timestamp,
    ),
    opt.OUTPUT,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on a folder of tables."""
    report_fn = REPORTS[args.name]
    if args.as_of:
        if "as_of" not in inspect.signature(report_fn).parameters:
            raise SystemExit(f"{args.name} takes no --as-of")
        report_fn = partial(report_fn, as_of=args.as_of)
    _write_or_show(report_fn(spark, args.tables), args.output)


@_register_command(opt.option("query", "Spark SQL"), opt.WAREHOUSE, opt.OUTPUT)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Query the marts by name, the snapshots as snapshot_<table>, and gate_history."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.query), args.output)
