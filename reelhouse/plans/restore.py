"""Point-in-time recovery of the nine tables and the marts, using only the change feed."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from reelhouse.changes.replay import deciding_changes
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.marts.build import summarize_marts
from reelhouse.operators.frames import aggregate_each, cached
from reelhouse.plans.warehouse import Warehouse
from reelhouse.schema import CHANGE_FEED_SCHEMA, TABLES, TEXT, TableSpec
from reelhouse.session import run_concurrently
from reelhouse.sources.feed import (
    decode_payload,
    is_delete,
    filter_by_tables,
    read_feed,
)
from reelhouse.storage import files
from reelhouse.storage.tables import overwrite_table


def read_quarantined_rows(target: Warehouse, table: str) -> DataFrame:
    """Read the feed rows quarantined during a restore, including their raw payloads."""
    return read_feed(target.spark, f"{target.root}/set_aside/{table}")


def restore_warehouse(feed: DataFrame, target: Warehouse, as_of: datetime) -> None:
    """Rebuild a warehouse from the changes committed up to `as_of`, including late arrivals.

    An insert or update missing its key or a required non-text field is quarantined, and the row
    keeps its previous state. To avoid overwriting a live warehouse by mistake, `target` must be
    new or the target of an earlier restore, which is then replaced.
    """
    spark = target.spark
    marker_path = f"{target.root}/_restored"
    if files.glob_names(spark, target.root, "*") and not files.exists(
        spark, marker_path
    ):
        raise FileExistsError(
            f"{target.root} is in use; restore into a folder of its own"
        )
    files.touch(spark, marker_path)
    history_df = feed.where(col("changed_at") <= timestamp_ntz_literal(as_of))

    def restore_table(spec: TableSpec) -> None:
        required_columns = (
            field.name for field in spec.fields if field.required and field.type != TEXT
        )
        is_invalid = ~is_delete() & reduce(or_, map(isnull, required_columns))
        decoded_df = decode_payload(
            filter_by_tables(history_df, spec.name), spec.fields
        )
        with cached(
            decoded_df.withColumn("payload", when(is_invalid, col("payload")))
        ) as changes_df:
            quarantined_df = changes_df.where(is_invalid).select(
                CHANGE_FEED_SCHEMA.names
            )
            overwrite_table(quarantined_df, f"{target.root}/set_aside/{spec.name}")
            active_df = deciding_changes(
                changes_df.where(~is_invalid), ["row_key"]
            ).where(~is_delete())
            target.landing.overwrite(
                spec.name, active_df.select(spec.snapshot_schema.names)
            )

    run_concurrently(spark, restore_table, TABLES.values())
    target.marts.rebuild(target.landing.snapshots())


def summarize_restore(target: Warehouse) -> DataFrame:
    """Return restored and quarantined row counts per table, and row counts and sales per mart."""

    def get_quarantine_flags(table: str) -> DataFrame:
        restored_df = target.landing[table].select(lit(False).alias("refused"))
        return restored_df.union(read_quarantined_rows(target, table).select(lit(True)))

    counts_df = aggregate_each(
        {table: get_quarantine_flags(table) for table in TABLES},
        "name",
        count_if("refused").alias("set_aside"),
    )
    table_totals_df = counts_df.withColumn(
        "row_count", col("row_count") - col("set_aside")
    )
    mart_totals_df = summarize_marts(target.marts.read_all()).withColumnRenamed(
        "mart", "name"
    )
    return table_totals_df.select(lit("table").alias("layer"), "*").unionByName(
        mart_totals_df.withColumn("layer", lit("mart")), allowMissingColumns=True
    )
