"""Tests for Hilbert curve sharding and the prefix sums that determine shard boundaries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from reelhouse.llm import queries
from reelhouse.llm.frames import with_prefix_sums
from reelhouse.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_sorted_rows, settings


def assert_contiguous_shards(sharded_df) -> list[int]:
    """Assert that slots are contiguous and in curve order, and return the row count per shard."""
    shard, slot, curve_index = np.array(
        collect_sorted_rows(sharded_df.select("shard", "slot", "curve_index"))
    ).T
    counts = np.bincount(shard).tolist()
    assert slot.tolist() == [position for count in counts for position in range(count)]
    assert (np.diff(curve_index) >= 0).all()
    return counts


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "hex(256 + id DIV 64) AS y"
    )
    sharded_df = hilbert_shards(grid_df, ["x", "y"], 16)
    assert assert_contiguous_shards(sharded_df) == [256] * 16
    write_shards(sharded_df, f"{tmp_path}/shards")
    bounds_df = shard_bounds(spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"])
    assert bounds_df.where("exp(20) BETWEEN x.least AND x.greatest").count() == 4
    assert bounds_df.where("'125' BETWEEN y.least AND y.greatest").count() == 4


def test_shard_weights_are_balanced_on_skewed_data(spark):
    skewed_df = spark.range(900).selectExpr(
        "7 AS doc_id", "if(id < 600, 0, id) AS x", "1 + id % 50 AS w"
    )
    sharded_df = hilbert_shards(skewed_df, ["x"], 7, weight=col("w"))
    assert_contiguous_shards(sharded_df)
    weights = np.array(collect_sorted_rows(sharded_df.groupBy("shard").sum("w")))[:, 1]
    assert len(weights) == 7 and np.abs(weights - weights.mean()).max() <= 50


def test_sharding_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark).withColumn(
        "unknown", lit(None).cast("string")
    )
    sharded_df = hilbert_shards(
        docs_df.withColumn("shard", lit("old")), ["source", "unknown"], 5
    )
    assert (
        sorted(assert_contiguous_shards(sharded_df)) == [2, 2, 2, 3, 3]
        and len(make_edge_case_rows()) == 12
    )
    assert collect_sorted_rows(
        sharded_df.drop("shard", "slot", "curve_index")
    ) == collect_sorted_rows(docs_df)
    assert hilbert_shards(documents(spark, []), ["lang"], 8).count() == 0


def test_document_shards_are_evenly_sized(spark, small):
    assert assert_contiguous_shards(queries.document_shards(spark, small)) == [125] * 8


def test_prefix_sums_accumulate_across_partitions_per_group(spark):
    df = spark.range(3000).withColumn("key", when(col("id") % 3 > 0, "hot"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums = collect_sorted_rows(
            with_prefix_sums(df, ["id"], ["key"], earlier=lit(1))
        )
    assert prefix_sums == [
        (n, "hot", n - n // 3 - 1) if n % 3 else (n, None, n // 3) for n in range(3000)
    ]
