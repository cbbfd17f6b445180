"""A salted many-to-many join that distributes its output evenly across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelhouse.operators.joins import lookup_join
from reelhouse.session import parallelism

TILE_ROWS = 256


def skewed_many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key` with salting, for when both sides can have many rows per key.

    Spark detects skew from a join's input, but here it is the output that is large. Each key's
    left rows are therefore salted into buckets of about `TILE_ROWS` rows, its right rows are
    replicated to every bucket, and the buckets are joined independently.
    """
    salt_counts = left.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias("_tiles"))
    salt = pmod(xxhash64(*left.columns), "_tiles")
    all_salts = explode(sequence(lit(0), col("_tiles") - 1))
    salted = (
        lookup_join(left, salt_counts, key).withColumn("_tile", salt).drop("_tiles")
    )
    replicated = (
        lookup_join(right, salt_counts, key)
        .withColumn("_tile", all_salts)
        .drop("_tiles")
    )
    repartitioned = salted.repartition(parallelism(left.sparkSession), key, "_tile")
    return repartitioned.join(replicated, [key, "_tile"]).drop("_tile")
