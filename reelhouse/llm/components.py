"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a many-to-one join, so no task has to collect a node's adjacency
list. The number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, lit, when

from reelhouse.operators.frames import explode_rows
from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import delete_spilled_tables, spill


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", least("low", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = lookup_join(edges, _min_neighbours(edges), "high")
    return with_min_neighbour.select(
        high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = explode_rows(
        {"node": col(name), "is_leaf": lit(name == "high")} for name in edges.columns
    )
    is_invalid_leaf = bool_or("is_leaf") & (count("*") > 1)
    nodes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_invalid_leaf.alias("is_misplaced"))
    )
    return nodes.where("is_misplaced").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an edge list (`low`, `high`), where `low < high`.

    The materialized result maps each node (`high`) to the minimum node in its component (`low`).
    The minimum node has no row of its own.
    """
    edges = spill(edges.select("high", "low"))
    while not _is_star_forest(edges):
        previous = edges
        edges = spill(_small_star(_large_star(edges)))
        delete_spilled_tables(previous)
    return edges
