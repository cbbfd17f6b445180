"""Referential integrity metrics for the change feed, which delivers each table independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from reelhouse.functions.amounts import exact_mean
from reelhouse.functions.times import seconds_between
from reelhouse.operators.frames import explode_rows
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import BIGINT, FOREIGN_KEYS, TEXT, Field, ForeignKey
from reelhouse.sources.feed import decode_payload, is_delete, filter_by_tables

_FOREIGN_KEY_COLUMNS = ("child_table", "child_column", "parent_table")


def _extract_references(
    changes: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return every `parent_key` each child row has referenced, with its first extraction time."""
    child_changes = filter_by_tables(
        changes, *sorted({fk.child for fk in foreign_keys})
    )
    fields = [
        Field(column, BIGINT) for column in sorted({fk.column for fk in foreign_keys})
    ]
    candidates = (
        {
            "child_table": lit(fk.child),
            "child_column": lit(fk.column),
            "parent_table": lit(fk.parent),
            "parent_key": when(
                col("table_name") == fk.child, col(fk.column).cast(TEXT)
            ),
        }
        for fk in foreign_keys
    )
    return (
        decode_payload(child_changes, fields)
        .select("row_key", "extracted_at", explode_rows(candidates))
        .dropna(subset="parent_key")
        .groupBy(*_FOREIGN_KEY_COLUMNS, "row_key", "parent_key")
        .agg(F.min("extracted_at").alias("named_at"))
    )


def late_parents(
    feed: DataFrame, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key in use, count all references and those with a late or missing parent.

    The wait times show how long a join on the live change logs must tolerate orphan rows.
    """
    changes = feed.where(~is_delete())
    parents = (
        filter_by_tables(changes, *sorted({fk.parent for fk in foreign_keys}))
        .groupBy(
            col("table_name").alias("parent_table"), col("row_key").alias("parent_key")
        )
        .agg(F.min("extracted_at").alias("known_at"))
    )
    referenced_at = col("named_at")
    parent_seen_at = col("known_at")
    wait_seconds = when(
        parent_seen_at > referenced_at, seconds_between(referenced_at, parent_seen_at)
    )
    return (
        lookup_join(
            _extract_references(changes, foreign_keys),
            parents,
            ["parent_table", "parent_key"],
            "left",
        )
        .groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(
            count("*").alias("reference_count"),
            count(wait_seconds).alias("waited"),
            count_if(parent_seen_at.isNull()).alias("unresolved"),
            exact_mean(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).cast("double").alias("max_wait_seconds"),
        )
    )
