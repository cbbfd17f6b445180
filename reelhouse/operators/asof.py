"""As-of join: match each row with the nearest earlier or later row of another table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from reelhouse.operators.sequences import (
    SkewSafeWindow,
    as_number,
    running_max,
    running_min,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
    prefer: str | None = None,
) -> DataFrame:
    """Join each left row to one right row with the same `by` keys, or to nulls if none matches.

    Candidates are right rows at or before the left row's time, or at or after it with `forward`.
    `strict` excludes equal times. The nearest candidate is selected, with no distance limit. With
    `prefer`, the candidate with the maximum value in that column is selected instead (the minimum
    with `forward`).

    Both sides are processed in one sorted pass, so the cost is that of a sort and no candidate
    pairs are materialised.
    """
    value_cols = [name for name in right.columns if name not in by]
    ranking_cols = list(dict.fromkeys([prefer or right_time, right_time, *value_cols]))
    direction = -1 if forward else 1

    def add_sort_keys(df: DataFrame, time_col: str, sort_last: bool) -> DataFrame:
        sort_keys = {
            "_time": as_number(df, time_col) * direction,
            "_goes_last": lit(sort_last),
        }
        return df.dropna(subset=[*by, time_col]).withColumns(sort_keys)

    probes = add_sort_keys(left, left_time, sort_last=not strict)
    candidates = add_sort_keys(right, right_time, sort_last=strict).select(
        *by, "_time", "_goes_last", struct(*ranking_cols).alias("_offer")
    )
    running_best = running_min if forward else running_max
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    # Break ties with a hash so that many rows with the same timestamp can still be sliced.
    timeline = timeline.withColumn("_tie", xxhash64(*timeline.columns))
    matched = (
        SkewSafeWindow.of(timeline, by, ["_time", "_goes_last", "_tie"])
        .scan(_match=running_best(col("_offer")))
        .where(col("_offer").isNull())
        .rows()
        .select(
            *left.columns, *(col("_match")[name].alias(name) for name in value_cols)
        )
    )
    null_key_rows = left.where(reduce(or_, (isnull(name) for name in [*by, left_time])))
    return matched.unionByName(null_key_rows, allowMissingColumns=True)
