"""Deduplication by key.

Each task reduces its input to one row per key before the shuffle, so heavily duplicated keys do
not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelhouse.schema import TableSpec


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key when sorted by `order`.

    List the highest-cardinality key column first: sorting is much faster when the first column
    resolves most comparisons.
    """
    # Spark plans this filter as a partial window group limit before the shuffle. With string
    # columns it is faster than `min_by`, which also has to sort.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the maximum value in the `order` column for each key."""
    return first_per_key(rows, key, desc(order))


def deduplicate_snapshot(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate a snapshot, keeping the most recently extracted row for each key."""
    return last_per_key(snapshot, spec.key, "extracted_at")


def count_occurrences(
    rows: DataFrame, *columns: str, name: str = "copies"
) -> DataFrame:
    """Count the rows for each distinct combination of `columns`.

    Multiplying by this count gives the totals of a many-to-many join without materialising it.
    """
    return rows.groupBy(*columns).agg(count("*").alias(name))
