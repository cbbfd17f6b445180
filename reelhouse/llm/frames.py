"""DataFrame helpers shared by several operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.words import NON_SPACE
from reelhouse.storage.scratch import spill

# Broadcast threshold for DataFrames with narrow, fixed-width rows.
MAX_BROADCAST_ROWS = 1_000_000


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{NON_SPACE}+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64("text").alias("text_hash")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it fits `MAX_BROADCAST_ROWS`."""
    materialized = spill(keys)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against `exclusions` on `doc_id` (null-safe) and `text_hash`."""
    keys = broadcast_if_small(exclusions.select("doc_id", "text_hash").distinct())
    join_condition = docs["doc_id"].eqNullSafe(keys.doc_id) & (
        xxhash64(docs["text"]) == keys.text_hash
    )
    return docs.join(keys, join_condition, "left_anti")


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **weights: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each weight, computed per `group_cols` group.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions, so even a very large group is spread across tasks. Null keys form their
    own group. Ties in `order` are broken arbitrarily.
    """
    partition_col, key_col, offset_col = (
        unique_column_name(df, name) for name in ("_range", "_key", "_base")
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partition ids.
    partitioned = spill(
        df.repartitionByRange(*group_cols, *order).withColumn(
            partition_col, spark_partition_id()
        )
    )

    def preceding_rows(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    offset_window = preceding_rows(
        Window.partitionBy(*group_cols).orderBy(partition_col)
    )
    offset_exprs = (
        zero_if_null(F.sum(name).over(offset_window)).alias(name) for name in weights
    )
    partition_offsets = (
        partitioned.groupBy(partition_col, *group_cols)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            struct(partition_col, *group_cols).alias(key_col),
            struct(*offset_exprs).alias(offset_col),
        )
    )
    local_window = preceding_rows(Window.partitionBy(key_col).orderBy(*order))
    prefix_sums = {
        name: col(offset_col)[name] + zero_if_null(F.sum(weight).over(local_window))
        for name, weight in weights.items()
    }
    with_offsets = partitioned.withColumn(
        key_col, struct(partition_col, *group_cols)
    ).join(partition_offsets, key_col)
    return with_offsets.withColumns(prefix_sums).drop(
        partition_col, key_col, offset_col
    )
