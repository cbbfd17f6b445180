"""Change log freshness relative to each snapshot, to distinguish CDC lag from a bad load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit

from reelhouse.changes.replay import CHANGE_KEY_COLUMNS, deduplicate_changes
from reelhouse.functions.amounts import zero_if_null
from reelhouse.operators.joins import lookup_join
from reelhouse.quality.reconcile import extract_cutoffs
from reelhouse.schema import TABLES
from reelhouse.sources.feed import case_by_table


def database_of_table() -> Column:
    return case_by_table(list(TABLES.values()), lambda spec: lit(spec.database)).alias(
        "source_db"
    )


def log_freshness(snapshots: Mapping[str, DataFrame], feed: DataFrame) -> DataFrame:
    """Report each table's `cutoff`, `last_delivery` and changes still in flight at the cutoff.

    A table is `caught_up` once any event from its database, including a heartbeat, is delivered
    after the cutoff. This prevents an idle table from being reported as lagging.
    """
    # Safe to broadcast: one row per declared table, regardless of data volume.
    cutoffs = extract_cutoffs(feed.sparkSession, snapshots).select(
        "table_name", "cutoff"
    )
    delivered_at = col("extracted_at")
    cutoff = col("cutoff")
    last_deliveries = feed.groupBy("table_name").agg(
        F.max(delivered_at).alias("last_delivery")
    )
    next_syncs = (
        feed.select("source_db", delivered_at)
        .join(broadcast(cutoffs.select("*", database_of_table())), "source_db")
        .where(delivered_at > cutoff)
        .groupBy("table_name")
        .agg(F.min(delivered_at).alias("next_sync_at"))
    )
    deliveries = feed.join(broadcast(cutoffs), "table_name")
    is_in_flight = (col("changed_at") <= cutoff) & (delivered_at > cutoff)
    candidate_keys = (
        deliveries.where(is_in_flight).select(*CHANGE_KEY_COLUMNS).distinct()
    )
    pending_counts = (
        deduplicate_changes(
            lookup_join(deliveries, candidate_keys, CHANGE_KEY_COLUMNS, "left_semi")
        )
        .where(is_in_flight)
        .groupBy("table_name")
        .agg(
            count("*").alias("pending_changes"),
            F.max(delivered_at).alias("complete_at"),
        )
    )
    report = cutoffs
    for metrics in (last_deliveries, next_syncs, pending_counts):
        report = report.join(metrics, "table_name", "left")
    return report.select(
        *cutoffs.columns,
        "last_delivery",
        "next_sync_at",
        isnotnull("next_sync_at").alias("caught_up"),
        zero_if_null("pending_changes").alias("pending_changes"),
        "complete_at",
    )
