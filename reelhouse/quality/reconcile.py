"""Reconcile snapshot row counts with their change logs and sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull

from reelhouse.changes.replay import get_active_rows
from reelhouse.functions.amounts import zero_if_null
from reelhouse.operators.frames import aggregate_each, create_literal_df
from reelhouse.quality.rules import status
from reelhouse.session import run_concurrently
from reelhouse.sources.base import IncompleteTableError

# Cutoff timestamp per table; None means unbounded.
Cutoffs = Mapping[str, datetime | None]

# Row count per table; None if the table could not be read.
Counts = Mapping[str, int | None]

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


def measure_or_none(input_name: str, measure: Callable[[], Result]) -> Result | None:
    """Return `measure()`, or None if its input is missing or corrupt, so other checks still run."""
    try:
        return measure()
    except (PySparkException, Py4JJavaError, IncompleteTableError) as error:
        _log.warning("cannot read %s: %s", input_name, error)
        return None


def extract_cutoffs(
    spark: SparkSession, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per table with its `cutoff` (latest extraction time) and `snapshot_rows`."""
    timestamps = {table: df.select("extracted_at") for table, df in snapshots.items()}
    table_stats = aggregate_each(
        timestamps, "table_name", F.max("extracted_at").alias("cutoff")
    )
    cutoffs = table_stats.select(
        "table_name", "cutoff", col("row_count").alias("snapshot_rows")
    )
    # Materialize this small result as literals so that reusing it does not rescan the snapshots.
    return create_literal_df(spark, cutoffs.collect(), cutoffs.schema)


def _with_cutoff(log: DataFrame, cutoffs: DataFrame | Cutoffs) -> DataFrame:
    if not isinstance(cutoffs, DataFrame):
        schema = "table_name string, cutoff timestamp_ntz"
        cutoffs = create_literal_df(log.sparkSession, cutoffs.items(), schema)
    # Safe to broadcast: one row per declared table, regardless of data volume.
    return log.join(broadcast(cutoffs.select("table_name", "cutoff")), "table_name")


def _is_within_cutoff(timestamp_column: str) -> Column:
    """Match rows up to the cutoff. An empty snapshot has no cutoff, so its whole log matches."""
    return isnull("cutoff") | (col(timestamp_column) <= col("cutoff"))


def as_of_cutoff(
    log: DataFrame, cutoffs: DataFrame | Cutoffs, timestamp_column: str = "extracted_at"
) -> DataFrame:
    """Return the log rows whose `timestamp_column` is at or before their table's cutoff."""
    return (
        _with_cutoff(log, cutoffs)
        .where(_is_within_cutoff(timestamp_column))
        .select(log.columns)
    )


def _rows_per_table(df: DataFrame, tables: Iterable[str]) -> dict[str, int]:
    counts = dict(df.groupBy("table_name").count().collect())
    return {table: counts.get(table, 0) for table in tables}


def delivered_counts(log: DataFrame, cutoffs: Cutoffs) -> dict[str, int]:
    """Count the log rows delivered by each table's cutoff.

    This equals the table's row count only for insert-only tables with exactly-once delivery.
    """
    return _rows_per_table(as_of_cutoff(log, cutoffs), cutoffs)


def replayed_counts(log: DataFrame, cutoffs: Cutoffs) -> dict[str, int]:
    """Count each source table's rows at its cutoff, accounting for updates and redeliveries."""
    return _rows_per_table(
        get_active_rows(as_of_cutoff(log, cutoffs, "changed_at")), cutoffs
    )


def table_counts(
    spark: SparkSession, read_table: Callable[[str], DataFrame], tables: Iterable[str]
) -> Counts:
    """Count each table in a separate job, so that a read failure does not affect the others."""

    def count_rows(table: str) -> int | None:
        return measure_or_none(table, lambda: read_table(table).count())

    return run_concurrently(spark, count_rows, tables)


def reconcile_at_cutoff(cutoffs: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the output of `extract_cutoffs` with log row counts up to and after each cutoff."""
    within_cutoff = _is_within_cutoff("extracted_at")
    log_counts = (
        _with_cutoff(log, cutoffs)
        .groupBy("table_name")
        .agg(
            count_if(within_cutoff).alias("log_rows"),
            count_if(~within_cutoff).alias("later_rows"),
        )
    )
    return (
        cutoffs.join(log_counts, "table_name", "left")
        .withColumns({name: zero_if_null(name) for name in ("log_rows", "later_rows")})
        .withColumn("status", status(col("snapshot_rows") - col("log_rows")))
    )


def reconcile_counts(
    spark: SparkSession, source_counts: Counts, warehouse_counts: Counts
) -> DataFrame:
    """Compare each warehouse table's row count with its source. A missing count fails the table."""
    report = create_literal_df(
        spark,
        (
            (table, source_counts.get(table), count)
            for table, count in warehouse_counts.items()
        ),
        "table_name string, source_rows bigint, warehouse_rows bigint",
    )
    difference = col("warehouse_rows") - col("source_rows")
    return report.withColumns({"difference": difference, "status": status(difference)})
