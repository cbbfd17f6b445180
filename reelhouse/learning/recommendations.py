"""Film recommendations using cluster-based collaborative filtering.

Customers are clustered by taste, and films are ranked by popularity per cluster and month.
Recommendations come from the top of the customer's ranking. This avoids scoring each customer
against the full catalogue, so the cost scales linearly with the number of viewings.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelhouse.analytics.sales import current_paid_sales
from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.times import month_index
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.frames import explode_rows
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.sequences import SkewSafeWindow, running_sum
from reelhouse.storage.scratch import delete_spilled_tables, spill, spill_and_measure

# Weight of a viewing in the rankings for its own month and each preceding month. Customers get
# the ranking for the month of their last visit, so it mostly reflects their cluster's later viewings.
_POPULARITY_WEIGHTS = (4, 4, 3, 2, 1)
_RANKING_KEYS = ("taste", "month")
_GLOBAL_CLUSTER_ID = -1
_PAGE_SIZE = 1024


def film_viewings(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Return one row per customer and film, with the time of the first paid order."""
    sales = current_paid_sales(orders, showtimes).select(
        "customer_id", "film_id", "order_time"
    )
    first_order_time = F.min("order_time").alias("seen_at")
    return sales.dropna().groupBy("customer_id", "film_id").agg(first_order_time)


def mark_held_out(viewings: DataFrame, min_viewings: int = 3) -> DataFrame:
    """Add `held_out`, true for the latest viewing of each customer with at least `min_viewings`."""
    viewings = spill(viewings)
    latest = viewings.groupBy("customer_id").agg(
        count("*").alias("viewings"),
        F.max(struct("seen_at", "film_id"))["film_id"].alias("latest"),
    )
    held_out = (col("viewings") >= min_viewings) & (col("film_id") == col("latest"))
    with_latest = lookup_join(viewings, latest, "customer_id")
    return with_latest.select(*viewings.columns, held_out.alias("held_out"))


def _log_likelihoods(
    viewings: DataFrame, memberships: DataFrame, cluster_cols: list[str]
) -> DataFrame:
    """Compute each customer's log-likelihood under each cluster, with the maximum as `best`.

    Each cluster is a distribution over films, estimated from membership-weighted viewings and
    smoothed towards the global distribution.
    """
    smoothing = count("*") / (2 * len(cluster_cols))
    film_weights, totals = spill_and_measure(
        memberships.groupBy("film_id").agg(
            *((F.sum(name) + smoothing).alias(name) for name in cluster_cols)
        ),
        **{name: coalesce(F.sum(name), lit(1.0)) for name in cluster_cols},
    )
    log_probs = film_weights.withColumns(
        {name: log(col(name) / totals[name]) for name in cluster_cols}
    )
    log_likelihoods = spill(
        lookup_join(viewings, log_probs, "film_id")
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in cluster_cols))
        .withColumn("best", greatest(*cluster_cols))
    )
    delete_spilled_tables(film_weights)
    return log_likelihoods


def _membership_probabilities(
    log_likelihoods: DataFrame, cluster_cols: list[str]
) -> DataFrame:
    """Convert each customer's log-likelihoods to cluster probabilities using softmax."""
    weights = log_likelihoods.withColumns(
        {name: exp(col(name) - col("best")) for name in cluster_cols}
    )
    probs = ((col(name) / col("all")).alias(name) for name in cluster_cols)
    return weights.withColumn("all", sum(map(col, cluster_cols))).select(
        "customer_id", *probs
    )


def _has_converged(history: list[float], tolerance: float) -> bool:
    gains = [current - previous for previous, current in pairwise(history)]
    return len(gains) > 1 and gains[-1] <= min(tolerance, max(gains[-2], 0))


def fit_taste_clusters(
    viewings: DataFrame, num_clusters: int = 12, tolerance: float = 0.01
) -> DataFrame:
    """Fit a mixture model by expectation-maximisation and assign each customer a `taste` cluster.

    Training stops when an iteration improves the log-likelihood per viewing by at most `tolerance`.
    Clusters start out nearly identical, so it continues while gains are small but still increasing.
    """
    cluster_cols = [f"taste_{index}" for index in range(num_clusters)]
    initial_cluster = pmod(xxhash64("customer_id"), num_clusters)
    memberships = viewings.withColumns(
        {
            name: (initial_cluster == index).cast("double")
            for index, name in enumerate(cluster_cols)
        }
    )
    log_sum_exp = col("best") + log(
        sum(exp(col(name) - col("best")) for name in cluster_cols)
    )
    mean_log_likelihood = F.sum(log_sum_exp) / max(viewings.count(), 1)
    log_likelihoods, history = memberships, []
    while not _has_converged(history, tolerance):
        previous = log_likelihoods
        log_likelihoods = _log_likelihoods(viewings, memberships, cluster_cols)
        delete_spilled_tables(previous)
        history.append(
            log_likelihoods.agg(zero_if_null(mean_log_likelihood)).first()[0]
        )
        memberships = lookup_join(
            viewings,
            _membership_probabilities(log_likelihoods, cluster_cols),
            "customer_id",
        )
    # The margin breaks near ties deterministically, regardless of floating-point summation order.
    tie_threshold = col("best") - 1e-6
    best_clusters = (
        when(col(name) > tie_threshold, index)
        for index, name in enumerate(cluster_cols)
    )
    return log_likelihoods.select(
        "customer_id", coalesce(*best_clusters).alias("taste")
    )


def _global_ranking_keys() -> dict[str, Column]:
    return {"taste": lit(_GLOBAL_CLUSTER_ID), "month": lit(0)}


def _build_popularity_rankings(viewings: DataFrame) -> DataFrame:
    """Score film popularity per `taste` and `month`, and globally. Lower `standing` ranks first."""
    month = month_index(col("seen_at"))
    contributions = [
        {"taste": col("taste"), "month": month - lag, "weight": lit(weight)}
        for lag, weight in enumerate(_POPULARITY_WEIGHTS)
    ]
    contributions.append({**_global_ranking_keys(), "weight": lit(1)})
    # Hash-based jitter breaks ties so that a large ranking can be partitioned evenly.
    sort_key = pmod(xxhash64("film_id"), 2**20) / 2**20 - F.sum("weight")
    grouped = viewings.select("film_id", explode_rows(contributions)).groupBy(
        *_RANKING_KEYS, "film_id"
    )
    return grouped.agg(sort_key.alias("standing"))


def _explode_positions(customers: DataFrame) -> DataFrame:
    """Explode to one row per `position` from 1 to `depth`, repartitioning by page to avoid skew."""
    page_end = least(col("page") + _PAGE_SIZE - 1, "depth")
    return (
        customers.withColumn(
            "page", explode(sequence(lit(1), "depth", lit(_PAGE_SIZE)))
        )
        .repartition("customer_id", "page")
        .withColumn("position", explode(sequence("page", page_end)))
    )


def recommend(viewings: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend `top_k` unseen films per customer, or all unseen films if there are fewer.

    Backfill from the global all-time ranking when the customer's own ranking has too few films.
    """
    viewings = spill(viewings)
    # This depth leaves `top_k` candidates even if all the customer's seen films rank at the top.
    customer_stats = viewings.groupBy("customer_id").agg(
        (count("*") + top_k).alias("depth"),
        month_index(F.max("seen_at")).alias("month"),
    )
    customers = spill(customer_stats.join(fit_taste_clusters(viewings), "customer_id"))
    clustered_viewings = lookup_join(
        viewings, customers.select("customer_id", "taste"), "customer_id"
    )
    popularity = spill(_build_popularity_rankings(clustered_viewings))
    ranking_window = SkewSafeWindow.of(
        popularity, _RANKING_KEYS, ["standing", "film_id"]
    )
    rankings = ranking_window.scan(position=running_sum(lit(1))).rows()

    ranking_sizes = count_occurrences(popularity, *_RANKING_KEYS, name="length")
    fallback_customers = (
        lookup_join(customers, ranking_sizes, _RANKING_KEYS)
        .where("length < depth")
        .drop("length")
    )
    ranking_lookups = customers.unionByName(
        fallback_customers.withColumns(_global_ranking_keys())
    )
    priority = struct(col("taste") == _GLOBAL_CLUSTER_ID, "position")
    customer_window = Window.partitionBy("customer_id").orderBy("merit")
    return (
        lookup_join(
            _explode_positions(ranking_lookups), rankings, [*_RANKING_KEYS, "position"]
        )
        .groupBy("customer_id", "film_id")
        .agg(F.min(priority).alias("merit"))
        .join(viewings, ["customer_id", "film_id"], "left_anti")
        .select(
            "customer_id", row_number().over(customer_window).alias("place"), "film_id"
        )
        .where(col("place") <= top_k)
    )
