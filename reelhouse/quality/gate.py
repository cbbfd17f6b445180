"""Blocking data quality gate that validates snapshots before the marts are published."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelhouse.operators.frames import create_literal_df
from reelhouse.quality.checks import TableHealth, table_health
from reelhouse.quality.reconcile import Cutoffs, delivered_counts, replayed_counts
from reelhouse.quality.rules import GATE_RULES, RulesByTable, status
from reelhouse.schema import TABLES
from reelhouse.session import run_concurrently


class CheckResult(NamedTuple):
    table: str
    check: str
    violations: int


@dataclass(frozen=True)
class GateResult:
    """Results of all gate checks. Any violation blocks publishing."""

    results: tuple[CheckResult, ...]
    rows_checked: Mapping[str, int]

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.results if result.violations]

    @property
    def passed(self) -> bool:
        return not self.failures

    def report(self, spark: SparkSession) -> DataFrame:
        schema = "table_name string, check_name string, violations bigint"
        return create_literal_df(spark, self.results, schema).withColumns(
            {"status": status(col("violations")), "gate_passed": lit(self.passed)}
        )


@dataclass(frozen=True)
class QualityGate:
    """Blocking row-level rules and a function that computes each snapshot's expected row count."""

    rules: RulesByTable
    expected_rows: Callable[[DataFrame, Cutoffs], Mapping[str, int]]

    def check(self, snapshots: Mapping[str, DataFrame], log: DataFrame) -> GateResult:
        """Validate each snapshot's keys and rules, and reconcile its row count with the log.

        Each snapshot and the log are scanned once, and log payloads are not read. All checks run
        even if one fails.
        """

        def compute_health(table: str) -> TableHealth:
            return table_health(
                snapshots[table], TABLES[table].key, self.rules.get(table, ())
            )

        health_by_table = run_concurrently(log.sparkSession, compute_health, snapshots)
        expected_counts = self.expected_rows(
            log, {name: health.cutoff for name, health in health_by_table.items()}
        )
        results = []
        for table, health in health_by_table.items():
            violations = {
                "row_count": abs(health.rows - expected_counts[table]),
                **health.violations,
            }
            results += [
                CheckResult(table, check, count) for check, count in violations.items()
            ]
        return GateResult(
            tuple(results),
            {table: health.rows for table, health in health_by_table.items()},
        )


# Expects one log row per snapshot row, so it fails permanently after any update or redelivery.
INSERT_ONLY_GATE = QualityGate(GATE_RULES, delivered_counts)

# Takes expected counts from the replayed log, so it supports sources with updates and deletes.
REPLAYING_GATE = QualityGate(GATE_RULES, replayed_counts)
