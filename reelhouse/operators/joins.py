"""Skew-safe many-to-one joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in a no-op expression to hide the partitioning of `df` from the planner."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has few rows per join key.

    No broadcast is forced: adaptive query execution (AQE) broadcasts `lookup_df` if it is small,
    and otherwise splits skewed partitions of `df`. AQE only splits a join that reads directly from
    two shuffles and whose output partitioning is not required downstream. Neither holds for a
    plain join next to an aggregation on the same key, so the partitioning of both `lookup_df` and
    the result is hidden from the planner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup_df, keys), keys, how), keys
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Hot keys are still split.

    Every job that uses a broadcast collects and sends it again, so in a loop even a small table
    costs many times its size.
    """
    return df.hint("merge")


def flag_orphans(
    df: DataFrame, parent_df: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col`, true where `column` is non-null and has no match in `parent_df`."""
    parent_keys = parent_df.select(column).distinct().withColumn(flag_col, lit(False))
    joined = lookup_join(df, parent_keys, column, "left")
    return joined.select(
        *df.columns, coalesce(flag_col, col(column).isNotNull()).alias(flag_col)
    )
