"""Reconcile snapshots with the change feed by content, since row counts can match by chance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from reelhouse.changes.replay import ROW_KEY_COLUMNS, get_active_rows
from reelhouse.functions.text import checksum, row_key
from reelhouse.operators.dedupe import last_per_key
from reelhouse.operators.frames import union_with_label
from reelhouse.quality.reconcile import as_of_cutoff, extract_cutoffs
from reelhouse.quality.rules import status
from reelhouse.schema import TABLES, TableSpec
from reelhouse.sources.feed import case_by_table, decode_tables


def reconcile_contents(
    snapshots: Mapping[str, DataFrame], feed: DataFrame
) -> DataFrame:
    """Count matching and mismatched keys between each snapshot and the feed replayed to its cutoff.

    A key is `unverified` if it exists on both sides but its latest change cannot be parsed.
    Checksums are shuffled instead of full rows, and all tables share one scan of the feed.
    """
    specs = [TABLES[name] for name in snapshots]

    def compute_checksums(spec: TableSpec) -> DataFrame:
        key = row_key(spec.key).alias("row_key")
        row_hash = checksum(spec.columns).alias("copied")
        return snapshots[spec.name].select(key, "extracted_at", row_hash)

    checksums_df = union_with_label(
        {spec.name: compute_checksums(spec) for spec in specs}, "table_name"
    )
    snapshot_df = last_per_key(checksums_df, ROW_KEY_COLUMNS, "extracted_at")

    cutoffs_df = extract_cutoffs(feed.sparkSession, snapshots)
    change_checksum = case_by_table(specs, lambda spec: checksum(spec.columns))
    changes_df = decode_tables(feed, specs).withColumn("replayed", change_checksum)
    replayed_df = get_active_rows(as_of_cutoff(changes_df, cutoffs_df, "changed_at"))

    is_readable = col("readable")
    checksums_match = col("copied") == col("replayed")
    conditions = {
        "matching": is_readable & checksums_match,
        "different": is_readable & ~checksums_match,
        "unverified": ~is_readable & isnotnull("copied"),
        "only_in_snapshot": isnull("replayed"),
        "only_in_log": isnull("copied"),
    }
    counts_df = (
        snapshot_df.join(replayed_df, list(ROW_KEY_COLUMNS), "full")
        .groupBy("table_name")
        .agg(
            *(
                count_if(condition).alias(label)
                for label, condition in conditions.items()
            )
        )
    )
    mismatch_count = col("different") + col("only_in_snapshot") + col("only_in_log")
    report_df = (
        cutoffs_df.select("table_name").join(counts_df, "table_name", "left").fillna(0)
    )
    return report_df.withColumn("status", status(mismatch_count))
