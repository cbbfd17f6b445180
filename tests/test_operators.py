"""Test skew-safe operators against brute-force results and check their execution plans."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from reelhouse.operators import sequences
from reelhouse.operators.asof import asof_join
from reelhouse.operators.dedupe import last_per_key
from reelhouse.operators.frames import create_literal_df
from reelhouse.operators.joins import flag_orphans, lookup_join
from reelhouse.operators.partners import skewed_many_to_many_join
from reelhouse.operators.sequences import HOT_GROUP_SETTING, SkewSafeWindow, number_rows
from tests.support import get_executed_plan, collect_sorted_rows, settings

# Make Spark plan a few thousand rows as it would a terabyte-scale input.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    HOT_GROUP_SETTING: "1000",
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 30_000, 1, 8).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("greatest"))
    with settings(spark, LARGE_SCALE_CONF):
        baseline_df, skew_safe_df = (
            joined_df.groupBy("key").agg(F.sum(col("greatest") - col("id")))
            for joined_df in (
                skewed.join(lookup_df, "key"),
                lookup_join(skewed, lookup_df, "key"),
            )
        )
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_safe_df)
        assert collect_sorted_rows(skew_safe_df) == collect_sorted_rows(baseline_df)


def test_last_per_key_deduplicates_before_shuffle(skewed):
    map_side_plan = get_executed_plan(last_per_key(skewed, ["key"], "id")).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in map_side_plan and "Partial" in map_side_plan


def test_window_scan_distributes_hot_group_across_tasks(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        window = SkewSafeWindow.of(skewed, ["key"], ["id"]).scan(
            place=sequences.running_sum(lit(1))
        )
        assert largest_task_share(window.rows().where("place > 0")) < 0.15
        assert window.rows().where("key = 0").agg(F.max("place")).first()[0] == 10_004


@pytest.mark.parametrize("hot_group_rows", ["1", "50", "1000"])
def test_window_scans_match_sequential_computation(spark, hot_group_rows):
    rng = Random(3)
    positions = rng.sample(range(-200, 200), 300) + [2**62, 2**62 + 1, -(2**63)]
    rows = sorted(
        (rng.choice("aaaabbc"), position, rng.choice([None, None, -4, 1, 9]))
        for position in positions
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group, start=1):
            seen = [value for value in values[: index + 1] if value is not None]
            extremes = max(seen, default=None), min(seen, default=None)
            expected.append(
                (*row, values[index - 1], values[index + 1], sum(seen), *extremes)
            )

    df = create_literal_df(spark, rows, "key string, position bigint, value int")
    scan_names = ("previous", "following", "running_sum", "running_max", "running_min")
    scans = {name: getattr(sequences, name)(col("value")) for name in scan_names}
    with settings(spark, {HOT_GROUP_SETTING: hot_group_rows}):
        assert (
            collect_sorted_rows(
                SkewSafeWindow.of(df, ["key"], ["position"]).scan(**scans).rows()
            )
            == expected
        )


def test_number_rows_is_consecutive_and_balanced_with_outliers(spark):
    ids = [-(2**63), *range(0, 9000, 3), 2**63 - 2, 2**63 - 1]
    df = create_literal_df(spark, zip(reversed(ids)), "id bigint")
    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = number_rows(df, "id", "number", start=2**40)
        assert collect_sorted_rows(numbered_df) == [
            (value, 2**40 + index) for index, value in enumerate(ids)
        ]
        assert largest_task_share(numbered_df.where("number > 0")) < 0.15


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_row(spark, forward, strict):
    rng = Random(4)
    keys = [1, 1, 2, 3, None]
    times = [None, *range(40)]
    left = [(n, rng.choice(keys), rng.choice(times)) for n in range(150)]
    right = [
        (key, time)
        for key in (1, 2, None)
        for time in [None, *rng.sample(range(40), 6)]
    ]

    def find_nearest_time(key, time):
        if key is None or time is None:
            return None
        matches = (
            t
            for k, t in right
            if k == key and t is not None and not (strict and t == time)
        )
        if forward:
            return min((t for t in matches if t >= time), default=None)
        return max((t for t in matches if t <= time), default=None)

    left_df = create_literal_df(spark, left, "n int, key int, time int")
    right_df = create_literal_df(spark, right, "key int, offered int")
    with settings(spark, {HOT_GROUP_SETTING: "40"}):
        joined_df = asof_join(
            left_df,
            right_df,
            ["key"],
            "time",
            "offered",
            forward=forward,
            strict=strict,
        )
        assert collect_sorted_rows(joined_df) == [
            (*row, find_nearest_time(*row[1:])) for row in left
        ]


def test_asof_join_distributes_rows_with_same_key_and_time_across_tasks(spark):
    left_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "1 AS key", "if(id < 28000, 5, id) AS time"
    )
    right_df = create_literal_df(
        spark, [(1, 5), (1, 29_000)], "key int, offered bigint"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = asof_join(left_df, right_df, ["key"], "time", "offered")
        assert largest_task_share(joined_df.where("offered > 0")) < 0.15
        assert collect_sorted_rows(joined_df.groupBy("offered").count()) == [
            (5, 29_000),
            (29_000, 1000),
        ]


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(4000).select(lit(1).alias("key"), col("id").alias("seeker"))
    right_df = spark.range(200).select(
        (col("id") % 2).alias("key"), col("id").alias("partner")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = skewed_many_to_many_join(left_df, right_df, "key")
        assert joined_df.count() == joined_df.distinct().count() == 4000 * 100
        assert largest_task_share(joined_df) < 0.25


def test_flag_orphans_ignores_null_keys_and_duplicate_parents(spark):
    child_df = create_literal_df(spark, [(1,), (2,), (None,)], "id int")
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], "id int")
    flagged_df = flag_orphans(child_df, parent_df, "id", "orphan")
    assert collect_sorted_rows(flagged_df) == [(1, False), (2, True), (None, False)]
