"""Column profiling and frequent-value detection."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructField

from reelhouse.functions.amounts import zero_if_null
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.frames import (
    create_literal_df,
    explode_rows,
    sketch_group,
    union_with_label,
    union_all,
)
from reelhouse.schema import BIGINT, INT, TEXT, TIMESTAMP

# The most common types keep a native representation; all others are compared as strings.
_VALUE_COLUMN_TYPES = {"whole": BIGINT, "time": TIMESTAMP, "text": TEXT}
_VALUE_COLUMN_BY_TYPE = {BIGINT: "whole", INT: "whole", TIMESTAMP: "time"}


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and top-value counts and max string length per column.

    Each table is scanned once, and the values of all tables are counted in a single shuffle.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    typed_nulls = {
        name: lit(None).cast(data_type)
        for name, data_type in _VALUE_COLUMN_TYPES.items()
    }

    def build_value_row(table: str, field: StructField) -> dict[str, Column]:
        value_column = _VALUE_COLUMN_BY_TYPE.get(field.dataType, "text")
        value = col(field.name).cast(_VALUE_COLUMN_TYPES[value_column])
        return {
            "column_id": lit(columns.index((table, field))),
            **typed_nulls,
            value_column: value,
        }

    def unpivot_table(table: str) -> DataFrame:
        df = tables[table]
        return df.select(
            explode_rows(build_value_row(table, field) for field in df.schema)
        )

    value_counts = count_occurrences(
        union_all(map(unpivot_table, tables)), "column_id", *_VALUE_COLUMN_TYPES
    )
    is_null = isnull("whole") & isnull("time") & isnull("text")
    count_exprs = {
        "row_count": F.sum("copies"),
        "null_count": F.sum(when(is_null, col("copies"))),
        "distinct_count": count_if(~is_null),
        "top_count": F.max(when(~is_null, col("copies"))),
    }
    column_stats = value_counts.groupBy("column_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(length("text")).alias("max_length"),
    )
    column_metadata = create_literal_df(
        spark,
        [
            (column_id, table, field.name, field.dataType == TEXT)
            for column_id, (table, field) in enumerate(columns)
        ],
        "column_id int, table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "column_id", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in count_exprs),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def find_frequent_values(
    sources: Mapping[str, DataFrame], min_support: float = 0.01
) -> DataFrame:
    """Find values that occur in at least a `min_support` fraction of each single-column source.

    A fixed-size frequent-items sketch avoids shuffling every distinct value. Its error is below
    `min_support / 8`, so every value reaching `min_support` is returned and none below half of it.
    """
    max_items_tracked = ceil(32 / min_support)

    def estimate_frequent_values(df: DataFrame) -> DataFrame:
        (column,) = df.columns
        sketch = call_function(
            "approx_top_k_accumulate", col(column), lit(max_items_tracked)
        )
        merged_sketch = call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        )
        top_k = call_function(
            "approx_top_k_estimate", merged_sketch, lit(ceil(2 / min_support))
        )
        return (
            df.groupBy(sketch_group())
            .agg(count("*").alias("rows"), sketch.alias("sketch"))
            .groupBy(lit(True))
            .agg(F.sum("rows").alias("total"), top_k.alias("top"))
            .select("total", inline("top"))
            .where(
                col("item").isNotNull()
                & (col("count") >= 0.75 * min_support * col("total"))
            )
            .select(col("item").cast(TEXT), "count")
            .toDF("key_value", "estimated_rows")
        )

    return union_with_label(
        {name: estimate_frequent_values(df) for name, df in sources.items()}, "source"
    )
