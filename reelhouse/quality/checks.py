"""Count and list the rows and keys that violate data quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.text import concat_flag_names, row_key
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.frames import (
    create_literal_df,
    explode_rows,
    union_with_label,
    union_all,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.quality.rules import Rule, RulesByTable, violates_any_rule, status
from reelhouse.schema import TABLES, ForeignKey, TableSpec

DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class TableHealth:
    """Quality metrics for one snapshot, used by the quality gate and the scorecard."""

    rows: int
    cutoff: datetime | None
    """The latest extraction time; None for an empty table."""
    violations: Mapping[str, int]
    """The number of duplicate keys, and the number of violating rows for each rule kind."""


def table_health(
    df: DataFrame, key: Sequence[str], rules: Sequence[Rule]
) -> TableHealth:
    """Run all checks on a snapshot with a single scan and one shuffle by key."""
    rule_kinds = list(dict.fromkeys(rule.kind for rule in rules))
    per_key_df = df.groupBy(*key).agg(
        count("*").alias("copies"),
        F.max("extracted_at").alias("cutoff"),
        *(count_if(violates_any_rule(rules, kind)).alias(kind) for kind in rule_kinds),
    )
    row_count, cutoff, *violations = per_key_df.agg(
        zero_if_null(F.sum("copies")),
        F.max("cutoff"),
        count_if(col("copies") > 1),
        *(zero_if_null(F.sum(kind)) for kind in rule_kinds),
    ).first()
    return TableHealth(
        row_count, cutoff, dict(zip([DUPLICATE_KEY, *rule_kinds], violations))
    )


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single scan."""
    counts = [
        count_if(rule.broken()).alias(f"rule_{index}")
        for index, rule in enumerate(rules)
    ]
    report_rows = (
        {
            "check_name": lit(rule.kind),
            "column_names": lit(",".join(rule.columns)),
            "violations": col(f"rule_{index}"),
        }
        for index, rule in enumerate(rules)
    )
    report_df = df.agg(*counts).select(explode_rows(report_rows))
    return report_df.withColumn("status", status(col("violations")))


def failed_rows(snapshots: Mapping[str, DataFrame], rules: RulesByTable) -> DataFrame:
    """Return one row per snapshot row and violated rule, listing the failing columns."""

    def find_violations(table: str) -> DataFrame:
        rule_results = (
            {
                "check_name": lit(rule.kind),
                "failed_columns": concat_flag_names(rule.faults()),
            }
            for rule in rules[table]
        )
        row_id = col(TABLES[table].key[0]).alias("row_id")
        return (
            snapshots[table]
            .where(
                violates_any_rule(rules[table], *(rule.kind for rule in rules[table]))
            )
            .select(row_id, "extracted_at", explode_rows(rule_results))
            .dropna(subset="failed_columns")
        )

    return union_with_label(
        {table: find_violations(table) for table in rules}, "table_name"
    )


def find_duplicate_keys(snapshot_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each duplicate key with its row count (`copies`) and distinct row count (`versions`).

    Duplicates are detected from the key columns first, so only their rows are compared in full.
    """
    duplicate_keys_df = count_occurrences(snapshot_df, *spec.key).where(
        col("copies") > 1
    )
    return (
        lookup_join(snapshot_df, duplicate_keys_df, spec.key, "left_semi")
        .groupBy(row_key(spec.key).alias("row_key"))
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*spec.columns)).alias("versions"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )


def value_counts(layers: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """Count each value of a rule's columns per layer, and flag whether the rule accepts it."""
    values_df = union_with_label(
        {name: df.select(*rule.columns) for name, df in layers.items()}, "layer"
    )
    counts_df = count_occurrences(values_df, "layer", *rule.columns, name="row_count")
    return counts_df.withColumn("accepted", ~rule.broken())


def foreign_key_report(
    snapshots: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count orphaned child rows and key values per foreign key. Null references are ignored.

    Child and parent tables are not joined. Each table is scanned once, and the values of all
    foreign keys are counted in one shuffle. Partial aggregation shuffles a hot key once per task.
    """

    def extract_key_values(table: str) -> DataFrame:
        key_rows = (
            {"link": lit(index), "value": col(fk.column), "is_parent": lit(is_parent)}
            for index, fk in enumerate(foreign_keys)
            for is_parent, fk_table in ((False, fk.child), (True, fk.parent))
            if fk_table == table
        )
        return snapshots[table].select(explode_rows(key_rows)).dropna(subset="value")

    related_tables = sorted(
        {table for fk in foreign_keys for table in (fk.child, fk.parent)}
    )
    values_df = (
        union_all(map(extract_key_values, related_tables))
        .groupBy("link", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            bool_or("is_parent").alias("known"),
        )
    )
    is_orphan = ~col("known")
    counts_df = values_df.groupBy("link").agg(
        F.sum("rows").alias("checked_rows"),
        F.sum(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    foreign_keys_df = create_literal_df(
        counts_df.sparkSession,
        ((index, *astuple(fk)) for index, fk in enumerate(foreign_keys)),
        "link int, child_table string, child_column string, parent_table string, declared boolean",
    )
    report_df = foreign_keys_df.join(counts_df, "link", "left").drop("link").fillna(0)
    return report_df.withColumn("status", status(col("orphan_rows")))
