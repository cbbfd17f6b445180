"""Rebuild table state by replaying the raw change feed.

Delivery is at-least-once and out of order, so changes are ordered by `lsn` alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, equal_null, isnull, struct, when

from reelhouse.functions.text import concat_flag_names
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.operators.dedupe import deduplicate_snapshot, first_per_key, last_per_key
from reelhouse.schema import CHANGE_FEED_SCHEMA, TableSpec
from reelhouse.sources.feed import decode_payload, is_delete, filter_by_tables

CHANGE_COLUMNS = ("op", "lsn", "changed_at", "extracted_at")

# Feed columns that identify a source row and a change without decoding the payload.
ROW_KEY_COLUMNS = ("row_key", "table_name")
CHANGE_KEY_COLUMNS = ("lsn", "table_name")


def deciding_changes(deliveries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest delivery of the highest `lsn` for each key, including deletes."""
    return first_per_key(deliveries, key, desc("lsn"), "extracted_at")


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate changes by table and `lsn`, keeping the earliest delivery."""
    return first_per_key(feed, CHANGE_KEY_COLUMNS, "extracted_at")


def decode_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode one table's feed rows into columns. Pass a narrower `spec` to decode fewer columns.

    The raw payload is kept only for rows with a missing key, so the result is cheap to cache.
    """
    decoded = decode_payload(filter_by_tables(feed, spec.name), spec.fields).drop(
        "readable"
    )
    return decoded.withColumn("payload", when(~_has_key(spec), col("payload")))


def _has_key(spec: TableSpec) -> Column:
    return reduce(and_, (col(key_col).isNotNull() for key_col in spec.key))


def get_valid_changes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Return changes with a non-null key, keeping the earliest valid delivery of each `lsn`."""
    raw_cols = [name for name in CHANGE_FEED_SCHEMA.names if name not in CHANGE_COLUMNS]
    return first_per_key(
        decoded.where(_has_key(spec)).drop(*raw_cols), ["lsn"], "extracted_at"
    )


def get_invalid_changes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Return feed rows whose key could not be decoded, with their raw payload."""
    return decoded.where(~_has_key(spec)).select(CHANGE_FEED_SCHEMA.names)


def get_table_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's valid, deduplicated changes from the raw feed."""
    return get_valid_changes(decode_changes(feed, spec), spec)


def get_latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key, including deletes. Assumes each `lsn` is unique."""
    return last_per_key(changes, spec.key, "lsn")


def replay(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebuild a table from its changes, with the `lsn` of each row's latest change."""
    return (
        get_latest_changes(changes, spec)
        .where(~is_delete())
        .select(*spec.columns, "lsn")
    )


def get_active_rows(log: DataFrame) -> DataFrame:
    """Return the latest change for each non-deleted row, across all tables in the log."""
    return deciding_changes(log, ROW_KEY_COLUMNS).where(~is_delete())


def diff_against_log(
    snapshot: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return keys whose rows differ between a snapshot and the log replayed to its cutoff.

    Unlike a row count comparison, this remains meaningful for tables that receive updates.
    """
    cutoff = snapshot.agg(F.max("extracted_at")).first()[0]
    changes = get_table_changes(feed, spec)
    if cutoff is not None:
        changes = changes.where(col("changed_at") <= timestamp_ntz_literal(cutoff))
    value_cols = sorted(set(spec.columns) - set(spec.key))

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*spec.key, struct(*value_cols).alias(alias))

    snapshot_rows = pack_values(deduplicate_snapshot(snapshot, spec), "copied")
    replayed_rows = pack_values(replay(changes, spec), "replayed")
    diff_flags = {
        name: ~equal_null(f"copied.{name}", f"replayed.{name}") for name in value_cols
    }
    diff_type = (
        when(isnull("replayed"), "only_in_snapshot")
        .when(isnull("copied"), "only_in_log")
        .otherwise("different")
    )
    return (
        snapshot_rows.join(replayed_rows, list(spec.key), "full")
        .where(~col("copied").eqNullSafe(col("replayed")))
        .select(
            *spec.key,
            diff_type.alias("kind"),
            when(diff_type == "different", concat_flag_names(diff_flags)).alias(
                "differing_columns"
            ),
        )
    )
