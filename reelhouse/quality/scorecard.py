"""Data quality scorecard. Unlike the quality gate, it never blocks and tolerates read errors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from reelhouse.operators.frames import create_literal_df, explode_rows
from reelhouse.quality.checks import DUPLICATE_KEY, TableHealth, table_health
from reelhouse.quality.reconcile import Counts, Cutoffs, measure_or_none
from reelhouse.quality.rules import (
    ACCEPTED_VALUES,
    FAIL,
    NOT_NULL,
    PASS,
    RANGE,
    SCORECARD_RULES,
    RulesByTable,
)
from reelhouse.schema import FILM_TABLES, TableSpec
from reelhouse.session import run_concurrently
from reelhouse.sources.folder import ParquetFolder

NOT_APPLICABLE = "N/A"

# The rule kinds whose violations determine each scorecard column.
_RULE_KINDS_BY_CHECK = {
    "null": {NOT_NULL},
    "domain": {RANGE, ACCEPTED_VALUES},
    "duplicate": {DUPLICATE_KEY},
}
_CHECKS = ("row_count", *_RULE_KINDS_BY_CHECK)


def _check_status(health: TableHealth | None, rule_kinds: set[str]) -> str:
    if not rule_kinds:
        return NOT_APPLICABLE
    return (
        FAIL
        if health is None or any(health.violations[kind] for kind in rule_kinds)
        else PASS
    )


def scorecard(
    snapshots: ParquetFolder,
    get_source_counts: Callable[[Cutoffs], Counts],
    tables: Sequence[TableSpec] = FILM_TABLES,
    rules: RulesByTable = SCORECARD_RULES,
) -> DataFrame:
    """Return one row per table with its row count, null, domain and duplicate check statuses.

    Each status is 'pass', 'fail' or 'N/A'. A check fails if its input cannot be read.
    `get_source_counts` returns the source row counts as of each snapshot's cutoff.
    """

    def measure_health(spec: TableSpec) -> TableHealth | None:
        table_rules = rules.get(spec.name, ())
        return measure_or_none(
            spec.name, lambda: table_health(snapshots[spec.name], spec.key, table_rules)
        )

    health_by_table = run_concurrently(snapshots.spark, measure_health, tables)
    cutoffs = {
        spec.name: health.cutoff for spec, health in health_by_table.items() if health
    }
    source_counts = (
        measure_or_none("the source", lambda: get_source_counts(cutoffs)) or {}
    )
    rows = []
    for spec, health in health_by_table.items():
        counts_match = health is not None and health.rows == source_counts.get(
            spec.name
        )
        checked_kinds = {
            DUPLICATE_KEY,
            *(rule.kind for rule in rules.get(spec.name, ())),
        }
        statuses = (
            _check_status(health, kinds & checked_kinds)
            for kinds in _RULE_KINDS_BY_CHECK.values()
        )
        rows.append([spec.name, PASS if counts_match else FAIL, *statuses])
    schema = "table_name string, " + ", ".join(
        f"{check}_check string" for check in _CHECKS
    )
    return create_literal_df(snapshots.spark, rows, schema)


def summarize_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Count the tables that pass and fail each check, excluding 'N/A'."""
    statuses = (
        {"check_name": lit(check), "mark": col(f"{check}_check")} for check in _CHECKS
    )
    return (
        scorecard_df.select(explode_rows(statuses))
        .groupBy("check_name")
        .agg(
            count_if(col("mark") == PASS).alias("passed"),
            count_if(col("mark") == FAIL).alias("failed"),
        )
    )
