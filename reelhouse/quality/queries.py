"""Data quality reports over a folder containing the snapshots and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from reelhouse.marts.build import INPUT_TABLES, STAGING_MODELS, MartStore
from reelhouse.marts.catalogue import film_ratings
from reelhouse.operators.frames import union_with_label
from reelhouse.quality import (
    checks,
    contents,
    drift,
    freshness,
    profile,
    quarantine,
    reconcile,
    rules,
)
from reelhouse.quality.column_tests import audit_marts, run_column_tests
from reelhouse.quality.gate import INSERT_ONLY_GATE, REPLAYING_GATE
from reelhouse.quality.scorecard import scorecard, summarize_scorecard
from reelhouse.schema import FOREIGN_KEYS, TABLES, TICKET_ORDERS
from reelhouse.sources.feed import decode_payload, filter_by_tables
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path

# Join and grouping keys to monitor for skew.
WATCHED_KEYS = (
    ("ticket_orders", "customer_id"),
    ("ticket_orders", "showtime_id"),
    ("showtimes", "film_id"),
    ("showtimes", "cinema_id"),
    ("film_actors", "actor_id"),
)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the blocking gate and return one row per check, each with the overall result.

    Each table must have unique keys and the same row count as its log at snapshot time. Users
    require names and an email, and films require a title and a rating from 1 to 5.
    """
    tables = ParquetFolder(spark, folder)
    return INSERT_ONLY_GATE.check(tables.snapshots(), tables["change_feed"]).report(
        spark
    )


def dq_gate_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gate with row counts from the replayed log, accounting for updates and deletes.

    The expected row count is the number of active keys in the source at snapshot time.
    """
    tables = ParquetFolder(spark, folder)
    return REPLAYING_GATE.check(tables.snapshots(), tables["change_feed"]).report(spark)


def dq_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the scorecard for the film tables, using the change feed as a proxy for the source.

    Returns one row per table with 'pass', 'fail' or 'N/A' for the row count, null, domain and
    duplicate checks. An unreadable table fails only its own checks.
    """
    tables = ParquetFolder(spark, folder)
    return scorecard(
        tables,
        lambda cutoffs: reconcile.replayed_counts(tables["change_feed"], cutoffs),
    )


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the film tables that pass and fail each scorecard check."""
    return summarize_scorecard(dq_scorecard(spark, folder))


def column_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared unique and not-null tests on the catalogue models.

    Returns one row per test. A test on a missing column fails with a null count.
    """
    staged = ParquetFolder(spark, folder).snapshots(STAGING_MODELS)
    return run_column_tests(spark, {**staged, "film_ratings": film_ratings(**staged)})


def audit_published_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts without a gate, then run the column tests on the published data.

    Returns one row per test and failing film or actor. A test that passes or cannot run has one row.
    """
    marts = MartStore(spark, new_scratch_path(spark, "marts"))
    marts.rebuild(ParquetFolder(spark, folder).snapshots(INPUT_TABLES))
    return audit_marts(spark, marts)


def log_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare snapshot cutoffs with log delivery times to distinguish CDC lag from a bad load.

    `pending_changes` counts changes committed by the cutoff but delivered after it. `complete_at`
    is when the last of them was delivered.
    """
    tables = ParquetFolder(spark, folder)
    return freshness.log_freshness(tables.snapshots(), tables["change_feed"])


def as_of_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log as of each table's snapshot time."""
    tables = ParquetFolder(spark, folder)
    cutoffs = reconcile.extract_cutoffs(spark, tables.snapshots())
    return reconcile.as_of_cutoff(tables["change_feed"], cutoffs)


def reconcile_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare snapshot and log row counts as of each snapshot's extraction time.

    The gate's row count check uses these two counts. Every update, delete or redelivery adds a
    log row, so a table that has any is expected to fail.
    """
    tables = ParquetFolder(spark, folder)
    cutoffs = reconcile.extract_cutoffs(spark, tables.snapshots())
    return reconcile.reconcile_at_cutoff(cutoffs, tables["change_feed"])


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare warehouse row counts with current source counts derived from the change feed.

    Returns one row per table. An unreadable side has a null count and fails only that table.
    """
    tables = ParquetFolder(spark, folder)
    unbounded_cutoffs = dict.fromkeys(TABLES)
    source_counts = reconcile.measure_or_none(
        "the change feed",
        lambda: reconcile.replayed_counts(tables["change_feed"], unbounded_cutoffs),
    )
    warehouse_counts = reconcile.table_counts(
        spark, lambda table: tables[table], TABLES
    )
    return reconcile.reconcile_counts(spark, source_counts or {}, warehouse_counts)


def reconcile_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Count matching and mismatched records per table between the snapshot and the replayed feed.

    Unlike row counts, this detects stale values and missing rows that are offset by duplicates.
    """
    tables = ParquetFolder(spark, folder)
    return contents.reconcile_contents(tables.snapshots(), tables["change_feed"])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate simple or composite keys in each snapshot.

    `versions` above 1 means the duplicates conflict, so dropping one arbitrarily would lose data.
    """
    tables = ParquetFolder(spark, folder)
    duplicates = {
        name: checks.find_duplicate_keys(tables[name], spec)
        for name, spec in TABLES.items()
    }
    return union_with_label(duplicates, "table_name")


def _rule_reports(
    tables: ParquetFolder, rules_by_table: rules.RulesByTable
) -> DataFrame:
    reports = {
        name: checks.rule_report(tables[name], ruleset)
        for name, ruleset in rules_by_table.items()
        if ruleset
    }
    return union_with_label(reports, "table_name")


def _scorecard_rules(kind: str) -> rules.RulesByTable:
    return {
        name: [rule for rule in ruleset if rule.kind == kind]
        for name, ruleset in rules.SCORECARD_RULES.items()
    }


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with a null in a required column for each monitored table."""
    return _rule_reports(ParquetFolder(spark, folder), _scorecard_rules(rules.NOT_NULL))


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-range rows for each range rule."""
    return _rule_reports(ParquetFolder(spark, folder), _scorecard_rules(rules.RANGE))


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the snapshots against their sources' not-null and length constraints."""
    rules_by_table = {name: rules.declared_rules(spec) for name, spec in TABLES.items()}
    return _rule_reports(ParquetFolder(spark, folder), rules_by_table)


def dq_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the rows that fail null, range and accepted-values checks.

    Returns one row per snapshot row and failed check, with the table, id and failing columns
    needed to fix it at the source.
    """
    snapshots = ParquetFolder(spark, folder).snapshots(rules.REPAIR_RULES)
    return checks.failed_rows(snapshots, rules.REPAIR_RULES)


def accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count each payment status in the snapshot and the log, and flag whether it is accepted.

    Statuses must match exactly, so 'paid' and 'PAID ' are reported as invalid. Nulls are
    allowed.
    """
    tables = ParquetFolder(spark, folder)
    changes = filter_by_tables(tables["change_feed"], TICKET_ORDERS.name)
    decoded_changes = decode_payload(changes, TICKET_ORDERS.pick("payment_status"))
    layers = {"snapshot": tables["ticket_orders"], "log": decoded_changes}
    return checks.value_counts(layers, rules.VALID_STATUS)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity for every foreign key, including the cross-database one.

    Returns one row per foreign key with counts of orphan rows and distinct orphan keys. Null
    references are not checked.
    """
    related_tables = {table for fk in FOREIGN_KEYS for table in (fk.child, fk.parent)}
    return checks.foreign_key_report(
        ParquetFolder(spark, folder).snapshots(related_tables), FOREIGN_KEYS
    )


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split the orders into clean and quarantine tables, and return the rows of both.

    `outcome` is 'clean', 'duplicate' for all but the latest row of an order, or else its first
    violation: 'bad_status', 'unknown_customer' or 'unknown_showtime'.
    """
    tables = ParquetFolder(spark, folder).tables(
        "ticket_orders", "customers", "showtimes"
    )
    outputs = quarantine.quarantine_orders(
        *tables, new_scratch_path(spark, "checked-orders")
    )
    clean_orders = outputs[quarantine.CLEAN].withColumn(
        "outcome", lit(quarantine.CLEAN)
    )
    return clean_orders.unionByName(outputs[quarantine.QUARANTINE])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string length for every snapshot column.

    All counts are exact. `top_count` is the row count of the most frequent value.
    """
    return profile.column_profile(spark, ParquetFolder(spark, folder).snapshots())


def order_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month distribution drift in order status, size, price and hour.

    A spike suggests an upstream change that still passes row-level validation, such as a new
    status or prices in a different unit.
    """
    return drift.order_drift(ParquetFolder(spark, folder)["ticket_orders"])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that account for about 1% or more of the rows in a table or the change feed.

    Hot keys skew joins and windows. Every key reaching 1% is returned, and none below 0.5%.
    """
    tables = ParquetFolder(spark, folder)
    sources = {
        f"{table}.{column}": tables[table].select(column)
        for table, column in WATCHED_KEYS
    }
    changed_keys = tables["change_feed"].select(
        concat_ws("/", "table_name", "row_key").alias("row")
    )
    return profile.find_frequent_values(
        {**sources, "change_feed.row_key": changed_keys}
    )
