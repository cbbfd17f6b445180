"""Skew-safe window functions for groups that are too large for one task.

A standard window sorts each group in a single task, and one account can hold a third of a table.
This module range-partitions the largest groups into slices by sort key. The window runs within
each slice, and one summary row per slice propagates state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.times import epoch_seconds
from reelhouse.schema import TIMESTAMP
from reelhouse.session import parallelism

HOT_GROUP_SETTING = "spark.reelhouse.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

_SLICE = "_slice"
_SAMPLE_PER_SLICE = 32
_UNSLICED = -1


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's local value within its slice."""
    summarize: Callable[[Column], Column]
    """Aggregate a slice into one summary value, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into a slice from its group's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merge a row's local value with the carried value."""
    finish: Callable[[Column], Column] = lambda value: value


def _frame_to_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_to_previous_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_function(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from an adjacent row in another slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summarize=lambda order: boundary_agg(wrapped, order),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
        finish=lambda struct: struct["value"],
    )


def _running_aggregate(
    value: Column, total: Callable[..., Column], combine: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: total(value).over(_frame_to_current_row(window)),
        summarize=lambda order: total(value),
        across=lambda summary, window: total(summary).over(
            _frame_to_previous_row(window)
        ),
        combine=combine,
    )


def previous(value: Column) -> SlicedWindowFunction:
    """Return `value` from the previous row (lag), or null for a group's first row."""
    return _offset_function(value, lag, max_by)


def following(value: Column) -> SlicedWindowFunction:
    """Return `value` from the next row (lead), or null for a group's last row."""
    return _offset_function(value, lead, min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of `value` up to and including the current row, treating null as zero."""
    return _running_aggregate(
        zero_if_null(value), F.sum, lambda local, carry: local + zero_if_null(carry)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum non-null `value` up to and including the current row."""
    return _running_aggregate(value, F.max, greatest)


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null `value` up to and including the current row."""
    return _running_aggregate(value, F.min, least)


def as_number(df: DataFrame, column: str) -> Column:
    """Return a numeric or timestamp column as a number, preserving sort order."""
    is_timestamp = df.schema[column].dataType == TIMESTAMP
    return epoch_seconds(col(column)) if is_timestamp else col(column)


def _largest_groups(df: DataFrame, group_key: Column, threshold: int) -> dict[int, int]:
    """Return the sizes of the largest groups above `threshold` rows, at most one group per task.

    Any remaining group is either small or no larger than the average number of rows per task.
    """
    sizes = df.groupBy(group_key.alias("group")).count().where(col("count") > threshold)
    return dict(sizes.orderBy(desc("count")).take(parallelism(df.sparkSession)))


def _range_slice_id(df: DataFrame, order: Sequence[str], row_count: int) -> Column:
    """Return a slice id that evenly range-partitions the `row_count` rows of `df` by `order`.

    Boundaries come from a fixed-size sample. They affect only load balance, never correctness.
    """
    num_slices = 2 * parallelism(df.sparkSession)
    sort_key = F.struct(*(as_number(df, name).alias(name) for name in order))
    sample_interval = max(row_count // (_SAMPLE_PER_SLICE * num_slices), 1)
    sample = df.where(xxhash64(sort_key) % sample_interval == 0).select(
        sort_key.alias("position")
    )
    points = col("points")
    quantiles = F.filter(points, lambda _, i: i % ceil(size(points) / num_slices) == 0)
    bounds_df = sample.agg(sort_array(collect_set("position")).alias("points")).select(
        quantiles
    )
    bounds_json, num_bounds = (
        bounds_df.toDF("cuts").select(to_json("cuts"), size("cuts")).first()
    )
    bounds = from_json(lit(bounds_json), bounds_df.schema[0].dataType)

    def advance_binary_search(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(num_bounds.bit_length() or 1))]
    return aggregate(lit(steps), lit(0), advance_binary_search)


@dataclass(frozen=True)
class SkewSafeWindow:
    """A skew-safe window over rows partitioned by `keys` and sorted ascending by `order`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewSafeWindow:
        """Create a window over `df`, detecting hot groups and splitting them into slices.

        Key and order columns must be non-null. Only rows that tie on all order columns are
        guaranteed to share a slice. `df` is read several times, so spill it first if it is
        expensive to compute.
        """
        threshold = int(
            df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
        )
        group_key = xxhash64(*keys)
        if hot_groups := _largest_groups(df, group_key, threshold):
            is_hot = group_key.isin(*hot_groups)
            slice_id = _range_slice_id(
                df.where(is_hot), order, sum(hot_groups.values())
            )
            df = df.withColumn(_SLICE, when(is_hot, slice_id).otherwise(_UNSLICED))
        return cls(df, tuple(keys), tuple(order))

    def where(self, condition: Column) -> SkewSafeWindow:
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **window_fns: SlicedWindowFunction) -> SkewSafeWindow:
        """Add one column per window function, named after its keyword argument."""
        is_sliced = _SLICE in self._rows.columns
        partition_cols = [*self._keys, _SLICE] if is_sliced else list(self._keys)
        window = Window.partitionBy(partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: fn.within(window) for name, fn in window_fns.items()}
        )
        values = {name: col(name) for name in window_fns}
        if is_sliced:
            df = df.join(self._inheritance(window_fns), partition_cols, "left")
            for name, fn in window_fns.items():
                values[name] = fn.combine(col(name), col("_inherited")[name])
        result_cols = (
            window_fns[name].finish(value).alias(name) for name, value in values.items()
        )
        return replace(self, _rows=df.select(*self._rows.columns, *result_cols))

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def _inheritance(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Return one row per hot-group slice with the values carried in from other slices."""
        sort_key = F.struct(*self._order)
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = (
            fn.across(col(name), slice_window).alias(name)
            for name, fn in window_fns.items()
        )
        return (
            self._rows.where(col(_SLICE) != _UNSLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(fn.summarize(sort_key).alias(name) for name, fn in window_fns.items())
            )
            .select(*self._keys, _SLICE, F.struct(*carry_cols).alias("_inherited"))
        )


def number_rows(
    df: DataFrame, order_by: str | Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively by unique, non-null columns, without a single-partition sort."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    sliced = df.withColumn(_SLICE, _range_slice_id(df, order, df.count()))
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    preceding_sizes = (
        slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=start - 1))).cast(
        "array<bigint>"
    )
    local_row_number = row_number().over(Window.partitionBy(_SLICE).orderBy(order))
    return sliced.withColumn(name, offsets[col(_SLICE)] + local_row_number).drop(_SLICE)
