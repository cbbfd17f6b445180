"""The hourly job: snapshot both databases, run quality checks, and publish the marts on success."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnull

from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.text import row_key
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.marts.build import MARTS, MartStore
from reelhouse.operators.frames import aggregate_each, create_literal_df
from reelhouse.plans.warehouse import Warehouse
from reelhouse.quality.freshness import database_of_table, log_freshness
from reelhouse.quality.gate import INSERT_ONLY_GATE, QualityGate, GateResult
from reelhouse.quality.reconcile import delivered_counts
from reelhouse.quality.rules import FAIL, PASS
from reelhouse.schema import DATABASES, TABLES_BY_DATABASE, TableSpec
from reelhouse.session import run_concurrently
from reelhouse.sources.base import TableStore
from reelhouse.sources.feed import read_feed
from reelhouse.sources.folder import ParquetFolder
from reelhouse.streaming.change_log import ChangeLog

_log = logging.getLogger(__name__)


def add_extracted_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add an `extracted_at` column recording when the rows were read from the source."""
    return df.withColumn("extracted_at", timestamp_ntz_literal(run_time))


def full_refresh(
    source: TableStore,
    target: TableStore,
    tables: Iterable[TableSpec],
    run_time: datetime | None,
) -> None:
    """Overwrite each target table, so that rows deleted at the source are removed.

    `extracted_at` is set to `run_time` on every row. Pass None for an export that already has this
    column. Nothing is overwritten until every source table's schema has been validated.
    """

    def extract_table(spec: TableSpec) -> DataFrame:
        if source.location(spec.name) == target.location(spec.name):
            raise ValueError(f"{spec.name} cannot be refreshed from itself")
        if run_time is None:
            return source.read(spec.name, spec.snapshot_schema)
        return add_extracted_at(source.read(spec.name, spec.source_schema), run_time)

    def write_table(spec: TableSpec) -> None:
        target.overwrite(spec.name, extracts[spec])
        _log.info("replaced the copy of %s", spec.name)

    extracts = run_concurrently(source.spark, extract_table, tables)
    run_concurrently(source.spark, write_table, extracts)


def summarize_snapshots(
    snapshots: ParquetFolder, tables: Iterable[TableSpec]
) -> DataFrame:
    """Return control totals per table: row, key and null counts, and the `extracted_at` range."""

    def select_metric_inputs(spec: TableSpec) -> DataFrame:
        df = snapshots[spec.name]
        null_count = sum(isnull(name).cast("int") for name in df.columns)
        return df.select(
            row_key(spec.key).alias("row_key"),
            null_count.alias("nulls"),
            "extracted_at",
        )

    return aggregate_each(
        {spec.name: select_metric_inputs(spec) for spec in tables},
        "table_name",
        count_distinct("row_key").alias("key_count"),
        zero_if_null(F.sum("nulls")).alias("null_cells"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def gated_publish(
    snapshots: Mapping[str, DataFrame],
    log: DataFrame,
    marts: MartStore,
    gate: QualityGate = INSERT_ONLY_GATE,
) -> GateResult:
    """Rebuild the marts only if every quality check passes. The result lists any failed checks."""
    gate_result = gate.check(snapshots, log)
    _log.info(
        "%d of %d checks failed", len(gate_result.failures), len(gate_result.results)
    )
    if gate_result.passed:
        marts.rebuild(snapshots)
    return gate_result


def publish_landed(
    warehouse: Warehouse, log: str, gate: QualityGate = INSERT_ONLY_GATE
) -> GateResult:
    """Publish marts from a warehouse's landed snapshots if they pass the quality gate.

    `log` is the path to either the output of the minutely sync or a raw change feed.
    """
    typed_log = ChangeLog(warehouse.spark, log)
    if typed_log.exists() and gate.expected_rows is delivered_counts:
        gate = replace(
            gate, expected_rows=lambda _, cutoffs: typed_log.delivered_counts(cutoffs)
        )
    deliveries_df = _read_deliveries(warehouse.spark, log)
    return gated_publish(
        warehouse.landing.snapshots(), deliveries_df, warehouse.marts, gate
    )


def landed_freshness(warehouse: Warehouse, log: str) -> DataFrame:
    """Report whether `log` has caught up with each snapshot.

    A row count mismatch is inconclusive while the log is lagging. Typed logs contain no heartbeats,
    so they report a database as lagging until its next change.
    """
    return log_freshness(
        warehouse.landing.snapshots(), _read_deliveries(warehouse.spark, log)
    )


def _read_deliveries(spark: SparkSession, log: str) -> DataFrame:
    typed_log = ChangeLog(spark, log)
    if not typed_log.exists():
        return read_feed(spark, log)
    return typed_log.deliveries().select("*", database_of_table())


def hourly_refresh(
    sources: Mapping[str, TableStore],
    log: str,
    target: Warehouse,
    run_time: datetime | None = None,
    gate: QualityGate = INSERT_ONLY_GATE,
) -> GateResult:
    """Land both databases from `sources`, then publish the marts if the quality gate passes.

    Every stage fully overwrites its output, so an interrupted run is safe to retry.
    """

    def land_database(database: str) -> None:
        full_refresh(
            sources[database], target.landing, TABLES_BY_DATABASE[database], run_time
        )

    run_concurrently(target.spark, land_database, DATABASES)
    return publish_landed(target, log, gate)


def build_run_report(spark: SparkSession, gate_result: GateResult) -> DataFrame:
    """Summarize an hourly run: rows landed and checks failed per table, and marts published."""
    rows = [
        ("land", table, count, "done")
        for table, count in gate_result.rows_checked.items()
    ]
    for table in gate_result.rows_checked:
        failure_count = sum(failure.table == table for failure in gate_result.failures)
        rows.append(("gate", table, failure_count, FAIL if failure_count else PASS))
    publish_result = (len(MARTS), "done") if gate_result.passed else (0, "blocked")
    rows.append(("publish", "marts", *publish_result))
    return create_literal_df(
        spark, rows, "stage string, name string, amount bigint, status string"
    )
