"""Test graph jobs against brute-force results on skewed and worst-case graphs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from reelhouse.networks import costars, expected, overlap, queries
from reelhouse.networks.identity import connected_components
from reelhouse.operators.frames import create_literal_df
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import spill, spill_and_measure
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    read_table,
    collect_sorted_rows,
    write_tables,
)


def write_casts(folder, casts) -> str:
    credits = [
        {"film_id": film, "actor_id": actor}
        for film, cast in enumerate(casts)
        for actor in cast
    ]
    return write_tables(folder, film_actors=credits)


def compute_exact_influence(folder: str) -> list[tuple]:
    credits = {
        (row["actor_id"], row["film_id"]) for row in read_table(folder, "film_actors")
    }
    actors, films = (sorted(set(ids)) for ids in zip(*credits))
    incidence = np.array(
        [[(actor, film) in credits for film in films] for actor in actors], float
    )
    adjacency = incidence @ incidence.T
    np.fill_diagonal(adjacency, 0)
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * transition, np.full(len(actors), 0.15)
    )
    approx_scores = (pytest.approx(score, rel=1e-3) for score in scores)
    return list(zip(actors, (adjacency > 0).sum(axis=0), approx_scores))


def test_influence_matches_exact_pagerank(spark, small):
    assert collect_sorted_rows(
        queries.actor_influence(spark, small)
    ) == compute_exact_influence(small)


def test_influence_handles_overlapping_large_casts_hubs_and_isolated_actors(
    spark, tmp_path
):
    rng = Random(2)
    large_casts = [range(100), range(60, 170), range(90, 160), range(100)]
    small_casts = [rng.sample(range(200), rng.randint(2, 6)) for _ in range(80)]
    hub_casts = [(300, co_star) for co_star in range(301, 360)]
    folder = write_casts(
        tmp_path, [*large_casts, *small_casts, *hub_casts, [400], [400, 400], [5]]
    )
    assert collect_sorted_rows(
        queries.actor_influence(spark, folder)
    ) == compute_exact_influence(folder)


def test_influence_returns_no_rows_for_empty_input(spark, empty):
    assert queries.actor_influence(spark, empty).count() == 0


def test_pagerank_iterations_do_not_broadcast(spark, tmp_path, monkeypatch):
    folder = write_casts(tmp_path, [(1, 2, 3), (3, 4), (5,)])
    plans = []

    def record_plan(df, **metrics):
        plans.append(get_executed_plan(df))
        return spill_and_measure(df, **metrics)

    monkeypatch.setattr(costars, "spill_and_measure", record_plan)
    assert collect_sorted_rows(
        queries.actor_influence(spark, folder)
    ) == compute_exact_influence(folder)
    assert len(plans) > 1
    assert not any("Broadcast" in plan for plan in plans)


def test_large_cast_is_not_expanded_into_pairs(spark, tmp_path):
    cast_size = 100_000
    folder = write_casts(tmp_path, [range(cast_size), range(cast_size)])
    scores_df = queries.actor_influence(spark, folder).selectExpr(
        "co_stars", "round(score, 3)"
    )
    assert Counter(collect_sorted_rows(scores_df)) == {(cast_size - 1, 1.0): cast_size}
    assert collect_sorted_rows(queries.similar_casts(spark, folder)) == [
        (0, 1, cast_size, 1.0)
    ]


def collect_co_star_counts(spark, folder: str, **kwargs) -> dict[int, int]:
    credits_df = costars.credits_with_cast_size(
        ParquetFolder(spark, folder)["film_actors"]
    )
    return dict(collect_sorted_rows(costars.co_star_counts(credits_df, **kwargs)))


@pytest.mark.parametrize("small_cast", [0, 4, 8])
def test_co_star_counts_are_independent_of_cast_size_threshold(
    spark, tmp_path, small_cast
):
    rng = Random(7)
    casts = [rng.sample(range(80), rng.randint(1, 14)) for _ in range(40)]
    folder = write_casts(tmp_path, casts)
    expected_counts = {
        actor: co_stars for actor, co_stars, _ in compute_exact_influence(folder)
    }
    assert (
        collect_co_star_counts(spark, folder, small_cast=small_cast) == expected_counts
    )


def test_co_star_counts_scale_linearly_with_hub_film_and_hub_actor(spark, tmp_path):
    actor_ids = range(100 * 3000)
    hub_casts = [[-1, *actor_ids[start : start + 100]] for start in actor_ids[::100]]
    counts = collect_co_star_counts(
        spark, write_casts(tmp_path, [actor_ids, *hub_casts])
    )
    assert Counter(counts.values()) == {len(actor_ids): len(actor_ids) + 1}


def test_overlapping_large_casts_do_not_materialize_pairs(spark, tmp_path, monkeypatch):
    rng = Random(9)
    casts = [rng.sample(range(1500), 170) for _ in range(60)]
    folder, spilled = write_casts(tmp_path, casts), []
    monkeypatch.setattr(
        costars, "spill", lambda df: spilled.append(spill(df)) or spilled[-1]
    )
    expected_counts = {
        actor: co_stars for actor, co_stars, _ in compute_exact_influence(folder)
    }
    assert collect_co_star_counts(spark, folder) == expected_counts
    assert max(df.count() for df in spilled) <= 1500


def test_hub_actor_generates_no_candidate_pairs(spark, tmp_path):
    casts = [(0, 2 * film + 1, 2 * film + 2) for film in range(60_000)]
    folder = write_casts(tmp_path, [*casts, (0, 1, -1)])
    assert collect_sorted_rows(queries.similar_casts(spark, folder)) == [
        (0, 60_000, 2, 0.5)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3), Fraction(4, 5)])
def test_similar_casts_matches_brute_force_jaccard(spark, tmp_path, threshold):
    rng = Random(6)
    casts = [
        set(rng.choices(range(16), range(1, 17), k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    expected_pairs = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(casts), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) >= threshold * len(left | right)
    ]
    credits_df = ParquetFolder(spark, write_casts(tmp_path, casts))["film_actors"]
    assert (
        expected_pairs
        and collect_sorted_rows(overlap.similar_casts(credits_df, threshold))
        == expected_pairs
    )


def test_separation_traverses_entire_chain(spark, tmp_path):
    folder = write_casts(tmp_path, [*pairwise(range(15)), (50, 51)])
    reachable = [(actor, 1, abs(actor - 1)) for actor in range(15)]
    unreachable = [(50, 1, None), (51, 1, None)]
    assert (
        collect_sorted_rows(queries.actor_separation(spark, folder))
        == reachable + unreachable
    )


def test_connected_components_labels_chain_and_star_graphs(spark):
    groups = [range(3000), range(5000, 5003), range(6000, 9000)]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((7000, leaf) for leaf in groups[2]),
    ]
    labels = dict(
        collect_sorted_rows(
            connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
        )
    )
    assert [len({labels[node] for node in group}) for group in groups] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def write_baskets(folder, baskets) -> str:
    sales = [
        (customer, film) for customer, basket in enumerate(baskets) for film in basket
    ]
    order_defaults = {
        "payment_status": "PAID",
        "number_of_tickets": 1,
        "total_price": Decimal(9),
    }
    return write_tables(
        folder,
        showtimes=[
            {"showtime_id": film, "film_id": film}
            for film in {film for _, film in sales}
        ],
        ticket_orders=[
            {
                **order_defaults,
                "order_id": order,
                "customer_id": customer,
                "showtime_id": film,
            }
            for order, (customer, film) in enumerate(sales)
        ],
    )


def test_counts_film_pairs_found_only_in_large_baskets(spark, tmp_path):
    rng = Random(8)
    large_baskets = [rng.sample(range(400), 300) for _ in range(9)]
    folder = write_baskets(
        tmp_path, large_baskets + [rng.sample(range(30), 4) for _ in range(100)]
    )
    pairs_df = queries.films_watched_together(spark, folder)
    assert_matches_sql(pairs_df, folder, expected.FILMS_WATCHED_TOGETHER_SQL)


def test_full_catalogue_baskets_are_counted_without_pair_expansion(spark, tmp_path):
    catalogue = range(40_000)
    single_film_baskets = [[film] for film in catalogue[2:]]
    folder = write_baskets(tmp_path, [catalogue] * 4 + [(0, 1)] + single_film_baskets)
    assert collect_sorted_rows(
        queries.films_watched_together(spark, folder).drop("lift")
    ) == [(0, 1, 5, 5, 5)]
