"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VALUE_BLOCKS = 4096
_MAX_RANGES = 32
_SKETCH_GROUPS = 1024


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, using Arrow to keep Python workers out of the plan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def explode_rows(projections: Iterable[Mapping[str, Column]]) -> Column:
    """Build a `select` expression that expands each input row into one row per projection."""
    structs = (
        struct(*(value.alias(name) for name, value in columns.items()))
        for columns in projections
    )
    return inline(array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_each(
    dfs: Mapping[str, DataFrame], label_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per DataFrame with its name, `row_count` and `aggregates`, in one shuffle.

    The DataFrames must share a schema, and `aggregates` must ignore nulls: each input is padded
    with an all-null row so that empty DataFrames still appear in the result.
    """
    combined = union_with_label(dfs, label_col).withColumn("_counted", lit(True))
    labels = create_literal_df(combined.sparkSession, zip(dfs), f"{label_col} string")
    padded = combined.unionByName(labels, allowMissingColumns=True)
    return padded.groupBy(label_col).agg(
        count("_counted").alias("row_count"), *aggregates
    )


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate covering every value of an integer `column` in `rows`, and few others.

    Unlike a join, a literal predicate is pushed down to the Parquet scan and enables data skipping.
    The values are split at their widest gaps into a bounded number of ranges, so an outlying old
    key gets its own range instead of widening the one that covers recent keys.
    """
    value = col(column)
    min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return lit(False)
    block = shiftright(
        value, ((max_value - min_value) // _VALUE_BLOCKS).bit_length()
    ).alias("block")
    block_bounds = (
        rows.dropna(subset=column).groupBy(block).agg(F.min(value), F.max(value))
    )
    _, lows, highs = zip(*sorted(block_bounds.collect()))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    boundaries = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(lows)]
    ranges = (
        f"`{column}` BETWEEN {lows[a]} AND {highs[b - 1]}"
        for a, b in pairwise(boundaries)
    )
    return expr(" OR ".join(ranges))


def sketch_group() -> Column:
    """Return a pre-aggregation key, so no single task merges the sketches of all partitions."""
    return (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
