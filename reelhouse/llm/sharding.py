"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is bucketed by its exact quantiles to form a grid. Rows are sorted by the Hilbert
index of their grid cell and split into contiguous ranges. Consecutive cells on the curve are
adjacent, so each range covers a small bounding box of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from reelhouse.llm.frames import (
    broadcast_if_small,
    with_prefix_sums,
    unique_column_name,
)
from reelhouse.session import run_concurrently
from reelhouse.storage.scratch import delete_spilled_tables, spill


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one coordinate array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_grid(df: DataFrame, dimension: str, bits: int, n_rows: int) -> pa.Table:
    """Return the minimum value (`edge`) of each non-empty `cell`, in at most 2 ** bits rows.

    A value's cell is the fraction of rows with a smaller value, scaled to `bits` bits.
    """
    counts = df.groupBy(col(dimension).alias("value")).count()
    ranked_df = with_prefix_sums(counts, ["value"], lesser=col("count"))
    cell = expr(f"shiftleft(lesser, {bits}) DIV {max(n_rows, 1)}").alias("cell")
    edges = (
        ranked_df.where(col("value").isNotNull())
        .groupBy(cell)
        .agg(F.min("value").alias("edge"))
    )
    return edges.toArrow().sort_by("cell")


def _assign_cells(values: pa.Array, grid: pa.Table) -> np.ndarray:
    """Map each value to its grid cell. Nulls sort first and map to cell 0."""
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    edge_indexes = np.searchsorted(grid["edge"].to_numpy(), non_null, "right") - 1
    cells = np.zeros(len(values), np.int64)
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = grid["cell"].to_numpy()[
        edge_indexes
    ]
    return cells


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` (0-based) and `slot` (0-based row number within the shard).

    Without `weight`, shard row counts differ by at most one. With it, each shard's total weight is
    within one row's weight of the mean; weights that are null or below 1 count as 1. A cell can be
    split across shards, so even a hot value shared by a third of the rows causes no skew.

    Dimensions may be numeric, string or temporal, and may be null. Rows within a cell are ordered
    by `doc_id`, and duplicate rows each get their own slot. Existing columns with the three output
    names are overwritten. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 12:
        raise ValueError(
            "need a shard, and 1 to 12 bits per dimension that add up to at most 63"
        )
    weight_col, row_id_col, rank_col, offset_col, min_rank_col = (
        unique_column_name(df, name)
        for name in ("_share", "_copy", "_rank", "_ahead", "_first")
    )
    helper_cols = {
        weight_col: lit(1) if weight is None else greatest(weight.cast("long"), lit(1)),
        row_id_col: monotonically_increasing_id(),
    }
    spilled_df = spill(df.withColumns(helper_cols))
    n_rows, total_weight = spilled_df.agg(count("*"), F.sum(weight_col)).first()
    grids = run_concurrently(
        df.sparkSession,
        lambda name: _quantile_grid(spilled_df, name, bits, n_rows),
        dimensions,
    )

    @arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(list(map(_assign_cells, columns, grids.values())), bits)
        )

    ranked_df = with_prefix_sums(
        spilled_df.withColumn("curve_index", curve_index(*grids)),
        ["curve_index", "doc_id", row_id_col],
        **{rank_col: lit(1), offset_col: col(weight_col)},
    )
    # Assign each row to the shard containing the midpoint of its cumulative weight interval.
    midpoint_sql = f"CAST(2 * {offset_col} + {weight_col} AS DECIMAL(20, 0))"
    shard = expr(f"{midpoint_sql} * {n_shards} DIV {2 * (total_weight or 1)}").cast(
        "int"
    )
    sharded_df = spill(
        ranked_df.withColumn("shard", shard).drop(weight_col, row_id_col, offset_col)
    )
    delete_spilled_tables(spilled_df)
    min_ranks = broadcast_if_small(
        sharded_df.groupBy("shard").agg(F.min(rank_col).alias(min_rank_col))
    )
    result_df = sharded_df.join(min_ranks, "shard").withColumn(
        "slot", col(rank_col) - col(min_rank_col)
    )
    return result_df.drop(rank_col, min_rank_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `hilbert_shards` as a new Parquet table partitioned by shard.

    Each file holds a contiguous range of the curve, so readers can skip files using the min/max
    statistics in their footers.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard `n_rows` and each dimension's min (`least`), max (`greatest`) and `nulls`."""
    bounds = (
        struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            count_if(isnull(name)).alias("nulls"),
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)
