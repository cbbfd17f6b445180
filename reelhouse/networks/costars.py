"""Co-star graph metrics: degrees of separation, co-star counts and centrality."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    getbit,
    lit,
    struct,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.frames import create_literal_df, union_all
from reelhouse.operators.joins import lookup_join, force_shuffle_join
from reelhouse.operators.partners import skewed_many_to_many_join
from reelhouse.operators.sequences import number_rows
from reelhouse.storage.scratch import delete_spilled_tables, spill, spill_and_measure

BASE_SCORE = 0.15
DAMPING = 1 - BASE_SCORE

# Maximum cast size for which co-star pairs are enumerated directly. Larger casts use bitmaps.
SMALL_CAST = 64


def distinct_credits(film_actors: DataFrame) -> DataFrame:
    return film_actors.select("film_id", "actor_id").distinct()


def credits_with_cast_size(film_actors: DataFrame) -> DataFrame:
    """Return the distinct credits with each film's `cast_size`."""
    credits = distinct_credits(film_actors)
    return lookup_join(
        credits, count_occurrences(credits, "film_id", name="cast_size"), "film_id"
    )


def compute_degrees_of_separation(film_actors: DataFrame) -> DataFrame:
    """Return each actor's shortest distance to the most-credited actor, or null if unreachable.

    Runs a breadth-first search over the credits. Each iteration keeps only the credits of
    unvisited actors, so long chains do not cause repeated scans of the whole graph.
    """
    credits = distinct_credits(film_actors)
    top_actor = (
        count_occurrences(credits, "actor_id")
        .orderBy(desc("copies"), "actor_id")
        .first()
    )
    if top_actor is None:
        schema = "actor_id bigint, centre_id bigint, distance int"
        return create_literal_df(credits.sparkSession, [], schema)

    pending = credits.withColumn("reached", col("actor_id") == top_actor.actor_id)
    levels = [film_actors.select("actor_id", lit(None).cast("int").alias("distance"))]
    for distance in count():
        frontier = pending.where("reached")
        if frontier.isEmpty():
            break
        levels.append(
            spill(frontier.groupBy("actor_id").agg(lit(distance).alias("distance")))
        )
        unvisited = pending.where("NOT reached").drop("reached")
        frontier_films = frontier.select("film_id").distinct()
        co_star_credits = lookup_join(unvisited, frontier_films, "film_id", "left_semi")
        neighbours = co_star_credits.select(
            "actor_id", lit(True).alias("reached")
        ).distinct()
        prev_pending = pending
        pending = spill(
            lookup_join(unvisited, neighbours, "actor_id", "left").fillna(False)
        )
        delete_spilled_tables(prev_pending)

    centre = lit(top_actor.actor_id).cast("bigint").alias("centre_id")
    return (
        union_all(levels)
        .groupBy("actor_id")
        .agg(centre, F.min("distance").alias("distance"))
    )


def _build_ensembles(large_cast_credits: DataFrame) -> DataFrame:
    """Assign each actor in a large cast an `ensemble`, an `anchor` film and a bitmap position.

    An ensemble groups actors with exactly the same set of large-cast films and is identified by a
    128-bit hash of that set. Its anchor is the film with the largest cast. Actors are numbered
    consecutively in anchor order, so each cast spans few bitmap `block`s.
    """
    hash_parts = (
        bit_xor(xxhash64("film_id", lit(part))).alias(part) for part in ("high", "low")
    )
    largest_cast = F.max(struct("cast_size", "film_id"))
    actors = large_cast_credits.groupBy("actor_id").agg(
        struct(*hash_parts).alias("ensemble"),
        largest_cast["film_id"].alias("anchor"),
        largest_cast["cast_size"].alias("anchor_size"),
    )
    bitmap_cols = {
        "block": bitmap_bucket_number("number"),
        "bit": bitmap_bit_position("number"),
    }
    return number_rows(spill(actors), ["anchor", "actor_id"], "number").withColumns(
        bitmap_cols
    )


def _build_ensemble_bitmaps(
    large_cast_credits: DataFrame, ensembles: DataFrame
) -> DataFrame:
    """Merge the large casts into one `bitmap` per `ensemble` and `block`.

    `beyond` counts the actors outside the anchor's cast. Only blocks used by a non-anchor film are
    returned, so a cast that dominates the table is not processed once per ensemble.
    """
    credits = lookup_join(large_cast_credits, ensembles, "actor_id")
    cast_bitmaps = spill(
        credits.groupBy("film_id", "block").agg(
            bitmap_construct_agg("bit").alias("bitmap")
        )
    )
    non_anchor_films = credits.where(col("film_id") != col("anchor")).select(
        "ensemble", "anchor", "film_id"
    )
    merged_bitmap = bitmap_or_agg("bitmap")
    non_anchor_bitmaps = (
        skewed_many_to_many_join(non_anchor_films.distinct(), cast_bitmaps, "film_id")
        .groupBy("ensemble", "anchor", "block")
        .agg(merged_bitmap.alias("others"))
    )
    anchor_bitmaps = cast_bitmaps.toDF("anchor", "block", "own")
    non_anchor_count = bitmap_count(merged_bitmap) - zero_if_null(
        F.max(bitmap_count("own"))
    )
    return (
        lookup_join(non_anchor_bitmaps, anchor_bitmaps, ["anchor", "block"], "left")
        .withColumn("bitmap", explode(array_compact(array("others", "own"))))
        .groupBy("ensemble", "block")
        .agg(merged_bitmap.alias("bitmap"), non_anchor_count.alias("beyond"))
    )


def _find_small_cast_co_stars(
    small_cast_credits: DataFrame, ensembles: DataFrame
) -> DataFrame:
    """Return small-cast co-star pairs with the actor's ensemble and the `mate`'s bit position."""
    member = struct("actor_id", "ensemble", "anchor", "block", "bit")
    co_star_id = col("two.actor_id").alias("mate")
    return (
        lookup_join(small_cast_credits, ensembles, "actor_id", "left")
        .groupBy("film_id")
        .agg(collect_list(member).alias("cast"))
        .withColumn("one", explode("cast"))
        .withColumn("two", explode("cast"))
        .select(
            "one.actor_id",
            "one.ensemble",
            "one.anchor",
            co_star_id,
            "two.block",
            "two.bit",
        )
        .where(col("actor_id") != col("mate"))
    )


def co_star_counts(credits: DataFrame, small_cast: int = SMALL_CAST) -> DataFrame:
    """Count each actor's distinct co-stars, given the output of `credits_with_cast_size`.

    Sums three disjoint sets: the rest of the anchor film's cast, additional actors in the bitmaps
    of the actor's other large casts, and co-stars found only in small casts.
    """
    is_large = col("cast_size") > small_cast
    large_cast_credits = credits.where(is_large)
    ensembles = spill(_build_ensembles(large_cast_credits))
    bitmaps = spill(_build_ensemble_bitmaps(large_cast_credits, ensembles))

    anchor_casts = large_cast_credits.select(
        col("actor_id").alias("mate"), col("film_id").alias("anchor")
    )
    bitmap_byte = expr(
        "bigint(conv(hex(substring(bitmap, int(bit DIV 8) + 1, 1)), 16, 10))"
    )
    is_in_bitmap = getbit(bitmap_byte, (col("bit") % 8).cast("int")).eqNullSafe(1)
    pairs = _find_small_cast_co_stars(credits.where(~is_large), ensembles)
    pairs = lookup_join(pairs, anchor_casts, ["mate", "anchor"], "left_anti")
    pairs = lookup_join(pairs, bitmaps, ["ensemble", "block"], "left").where(
        ~is_in_bitmap
    )

    non_anchor_counts = bitmaps.groupBy("ensemble").agg(F.sum("beyond").alias("beyond"))
    large_cast_co_stars = (col("anchor_size") - 1 + zero_if_null("beyond")).alias(
        "co_stars"
    )
    partial_counts = [
        credits.select("actor_id", lit(0).alias("co_stars")),
        lookup_join(ensembles, non_anchor_counts, "ensemble", "left").select(
            "actor_id", large_cast_co_stars
        ),
        pairs.groupBy("actor_id").agg(count_distinct("mate").alias("co_stars")),
    ]
    return (
        union_all(partial_counts)
        .groupBy("actor_id")
        .agg(F.sum("co_stars").alias("co_stars"))
    )


def _sum_over_casts(credits: DataFrame, actor_values: DataFrame) -> DataFrame:
    """For each actor, sum `value` over the full cast of each of their films."""
    credit_values = lookup_join(credits, force_shuffle_join(actor_values), "actor_id")
    film_totals = credit_values.groupBy("film_id").agg(F.sum("value").alias("value"))
    credits_with_totals = lookup_join(
        credits, force_shuffle_join(film_totals), "film_id"
    )
    return credits_with_totals.groupBy("actor_id").agg(F.sum("value").alias("cast_sum"))


def page_rank(
    credits: DataFrame, tolerance: float = 9e-4, max_steps: int = 200
) -> DataFrame:
    """Compute the PageRank `score` of each actor who has a co-star, weighted by shared films.

    Let `ties` be an actor's weighted degree (shared films summed over co-stars), and
    `share` = score / ties. Then
        (ties + DAMPING * films) * share - DAMPING * cast_sum(share) = BASE_SCORE
    is a symmetric positive definite system that needs only the credits. The conjugate gradient
    method converges in far fewer steps than power iteration, and the Chronopoulos and Gear (1989)
    variant takes a single pass per step. Once no residual exceeds `tolerance` times the right-hand
    side, every score is provably within `tolerance` of its exact value.
    """
    co_star_credits = credits.where(col("cast_size") > 1)
    weighted_degree = F.sum(col("cast_size") - 1)
    state = co_star_credits.groupBy("actor_id").agg(
        weighted_degree.alias("ties"),
        (weighted_degree + DAMPING * F.count("*")).alias("diagonal"),
        lit(BASE_SCORE).alias("residual"),
        *(lit(0.0).alias(name) for name in ("share", "direction", "direction_product")),
    )
    # Apply the Jacobi (diagonal) preconditioner to the residual, then multiply by the matrix.
    residual = col("residual")
    preconditioned = residual / col("diagonal")
    product = residual - DAMPING * col("cast_sum")

    prev_norm = prev_alpha = None
    prev_state = state
    for _ in range(max_steps):
        cast_sums = _sum_over_casts(
            co_star_credits.drop("cast_size"),
            state.select("actor_id", preconditioned.alias("value")),
        )
        state, metrics = spill_and_measure(
            state.join(force_shuffle_join(cast_sums), "actor_id"),
            worst=zero_if_null(F.max(F.abs(residual))),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(product * preconditioned),
        )
        delete_spilled_tables(prev_state)
        prev_state = state
        if metrics["worst"] <= tolerance * BASE_SCORE:
            score = col("ties") * col("share") + residual
            return state.select("actor_id", score.alias("score"))
        norm = metrics["norm"]
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (
            metrics["curvature"] - (beta * norm / prev_alpha if beta else 0.0)
        )
        direction = preconditioned + beta * col("direction")
        direction_product = product + beta * col("direction_product")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "share": col("share") + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
        ).drop("cast_sum")
        prev_norm, prev_alpha = norm, alpha
    raise ArithmeticError(f"the scores did not settle within {max_steps} steps")


def compute_actor_centrality(film_actors: DataFrame) -> DataFrame:
    """Return each actor's co-star count and PageRank. Actors with co-stars average a score of 1."""
    credits = spill(credits_with_cast_size(film_actors))
    centrality = co_star_counts(credits).join(
        force_shuffle_join(page_rank(credits)), "actor_id", "left"
    )
    return centrality.fillna({"score": BASE_SCORE})
