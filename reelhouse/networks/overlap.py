"""Set similarity joins that find films with overlapping casts or audiences.

Both joins are exact. Prefix filtering prunes most pairs: if two sets must share several members,
candidates only need to be generated from their least frequent members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reelhouse.analytics.sales import current_paid_sales
from reelhouse.networks.costars import credits_with_cast_size
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.partners import skewed_many_to_many_join
from reelhouse.operators.sequences import SkewSafeWindow, running_sum
from reelhouse.storage.scratch import spill


def _ordered_pair_columns() -> list[Column]:
    id_cols = ("film_id", "other")
    return [least(*id_cols).alias("film_a"), greatest(*id_cols).alias("film_b")]


def _join_film_attributes(pairs: DataFrame, films: DataFrame) -> DataFrame:
    """Add the columns of `films` for each film of a pair, with the suffixes `_a` and `_b`."""
    for side in "ab":
        suffixed_cols = (f"{name.removesuffix('_id')}_{side}" for name in films.columns)
        pairs = lookup_join(pairs, films.toDF(*suffixed_cols), f"film_{side}")
    return pairs


def similar_casts(
    film_actors: DataFrame, threshold: Fraction = Fraction(1, 2), min_cast_size: int = 3
) -> DataFrame:
    """Return all film pairs whose casts have a Jaccard similarity of at least `threshold`.

    Each cast is sorted by ascending actor frequency. Two films are compared only if they share an
    actor early enough in both casts to still meet the threshold (Xiao, Wang, Lin and Yu, 2008), so
    an actor who appears in every film generates no candidate pairs.
    """

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    credits = spill(
        credits_with_cast_size(film_actors).where(col("cast_size") >= min_cast_size)
    )
    # Break frequency ties with a fractional hash so that very large casts can be sliced evenly.
    sort_key = col("copies") + pmod(xxhash64("actor_id"), 2**20) / 2**20
    credit_counts = count_occurrences(credits, "actor_id")
    credits_with_rarity = lookup_join(credits, credit_counts, "actor_id").withColumn(
        "rarity", sort_key
    )
    size = col("cast_size")
    remaining = col("left")
    prefixes = spill(
        SkewSafeWindow.of(credits_with_rarity, ["film_id"], ["rarity", "actor_id"])
        .scan(place=running_sum(lit(1)))
        .rows()
        .select("actor_id", "film_id", size, (size - col("place") + 1).alias("left"))
        .where(meets_threshold(remaining, size, remaining))
    )
    smaller_cast_prefixes = prefixes.where(meets_threshold(remaining, size, size))
    larger_cast_prefixes = prefixes.toDF(
        "actor_id", "other", "other_size", "other_left"
    )
    other_size = col("other_size")
    candidates = (
        skewed_many_to_many_join(
            smaller_cast_prefixes, larger_cast_prefixes, "actor_id"
        )
        .where(struct(size, "film_id") < struct(other_size, "other"))
        .where(meets_threshold(least(remaining, "other_left"), size, other_size))
        .select("film_id", "other", size, other_size)
        .distinct()
    )
    members = credits.select("film_id", "actor_id")
    overlap = col("shared_actors")
    return (
        lookup_join(members, candidates, "film_id")
        .join(
            members.withColumnRenamed("film_id", "other"),
            ["other", "actor_id"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared_actors"))
        .where(meets_threshold(overlap, size, other_size))
        .select(
            *_ordered_pair_columns(),
            overlap,
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def _films_with_frequent_viewers(viewings: DataFrame, min_shared: int) -> DataFrame:
    """Return `viewers` and `regulars` for films with at least `min_shared` multi-film viewers.

    `signature` is a 64-bit mask with one hashed bit per regular, used to compare two `regulars`
    lists without fetching them.
    """
    basket_sizes = count_occurrences(viewings, "customer_id", name="basket").where(
        col("basket") > 1
    )
    rank_window = Window.partitionBy("film_id").orderBy(desc("basket"), "customer_id")
    is_regular = col("place") < min_shared
    customer_bit = expr("shiftleft(1L, pmod(hash(customer_id), 64))")
    return (
        lookup_join(viewings, basket_sizes, "customer_id")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= min_shared)
        .groupBy("film_id")
        .agg(
            count("*").alias("ranked"),
            collect_list(when(is_regular, col("customer_id"))).alias("regulars"),
            bit_or(when(is_regular, customer_bit).otherwise(0)).alias("signature"),
        )
        .where(col("ranked") == min_shared)
        .drop("ranked")
        .join(count_occurrences(viewings, "film_id", name="viewers"), "film_id")
    )


def _candidate_pairs(viewings: DataFrame, films: DataFrame) -> DataFrame:
    """Return candidate film pairs. `found` counts shared viewers who are not regulars of both."""
    is_regular = array_contains("regulars", col("customer_id")).alias("regular")
    flagged_viewings = lookup_join(viewings, films, "film_id").select(
        "customer_id", "film_id", "signature", is_regular
    )
    non_regular_viewings = flagged_viewings.where("NOT regular").drop("regular")
    other_viewings = flagged_viewings.withColumnsRenamed(
        {"film_id": "other", "signature": "other_signature"}
    )
    # A bit set in only one signature implies a regular that the two films do not share.
    unshared_bits = bit_count(
        col("signature").bitwiseAND(bitwise_not("other_signature"))
    )
    return (
        skewed_many_to_many_join(non_regular_viewings, other_viewings, "customer_id")
        .where(col("regular") | (col("film_id") < col("other")))
        .groupBy(_ordered_pair_columns())
        .agg(count("*").alias("found"), F.max(unshared_bits).alias("unshared"))
        .where(col("found") > col("unshared"))
    )


def find_co_watched_films(
    orders: DataFrame, showtimes: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Return all film pairs that share at least `min_shared` paying customers, with their lift.

    A film's regulars are its top `min_shared - 1` viewers by basket size (distinct films seen).
    Every qualifying pair shares a viewer who is not a regular of both films, so candidates are
    generated only from those viewers. Shared regulars are added afterwards by intersecting two
    short arrays. An account that saw most of the catalogue is a regular of all its films, so it is
    fully counted without generating candidates.
    """
    sales = current_paid_sales(orders, showtimes)
    viewings = spill(sales.select("customer_id", "film_id").dropna().distinct())
    films = spill(_films_with_frequent_viewers(viewings, min_shared))

    total_customers = viewings.agg(count_distinct("customer_id")).scalar()
    shared_customers = col("shared_customers")
    shared_regulars = F.size(array_intersect("regulars_a", "regulars_b"))
    viewer_pairs = col("viewers_a").cast("double") * col("viewers_b")
    lift = shared_customers.cast("double") * total_customers / viewer_pairs
    return (
        _join_film_attributes(_candidate_pairs(viewings, films), films)
        .withColumn("shared_customers", col("found") + shared_regulars)
        .where(shared_customers >= min_shared)
        .select(
            "film_a",
            "film_b",
            shared_customers,
            "viewers_a",
            "viewers_b",
            lift.alias("lift"),
        )
    )
