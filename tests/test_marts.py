"""Tests for mart models: hand-computed results on a small dataset, and physical query plans."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from reelhouse.marts import catalogue, queries, revenue
from reelhouse.marts.build import MartStore
from reelhouse.marts.expected import MART_SQL
from reelhouse.sources.folder import ParquetFolder
from tests.support import (
    assert_matches_sql,
    at,
    get_executed_plan,
    inject_failure,
    collect_sorted_rows,
    write_tables,
)


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def cinema(tmp_path_factory) -> str:
    """Write a dataset where film 3 and order 6 have no showtime and showtime 13 has an unknown film."""
    return write_tables(
        tmp_path_factory.mktemp("cinema"),
        films=_rows("film_id title", (1, "Dunkirk"), (2, "Second"), (3, "Unshown")),
        film_category=_rows(
            "film_id category_name", (1, "War"), (1, "Drama"), (2, "Drama")
        ),
        actors=_rows("actor_id actor_name", (1, "Sam"), (2, "Sam"), (3, "Ann")),
        film_actors=_rows("film_id actor_id", (1, 1), (1, 2), (1, 3), (2, 3)),
        cinemas=_rows("cinema_id name", (1, "Rex")),
        customers=_rows("customer_id full_name", (1, "Kim")),
        showtimes=_rows(
            "showtime_id film_id cinema_id", (11, 1, 1), (12, 2, 1), (13, 99, 1)
        ),
        ticket_orders=_rows(
            "order_id customer_id showtime_id number_of_tickets total_price order_time "
            "payment_status",
            (1, 1, 11, 2, Decimal(20), at(), "PAID"),
            (2, 1, 11, 4, Decimal(40), at(), "PAID"),
            (3, 1, 12, 5, Decimal(60), at(), "PAID"),
            (4, 1, 12, 9, Decimal(900), at(), "PENDING"),
            (5, 1, 13, 1, Decimal(7), datetime(2025, 1, 31, 23, 59), "PAID"),
            (6, 1, None, 1, Decimal(3), None, "PAID"),
        ),
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.film_revenues, [(1, "Dunkirk", 60, 6), (2, "Second", 60, 5)]),
        (queries.cinema_revenues, [(1, "Rex", 127, 12)]),
        (queries.category_revenues, [("Drama", 120, 11), ("War", 60, 6)]),
        (queries.customer_summary, [(1, "Kim", None, 4, 12, 127, 3)]),
        (queries.top_actors, [(1, "Sam", 60), (2, "Sam", 60), (3, "Ann", 120)]),
        (
            queries.avg_tickets,
            [
                (1, "Dunkirk", 2, 6, 3),
                (2, "Second", 1, 5, 5),
                (3, "Unshown", 0, None, None),
            ],
        ),
        (
            queries.film_cast,
            [
                (1, "Dunkirk", "Ann, Sam, Sam"),
                (2, "Second", "Ann"),
                (3, "Unshown", None),
            ],
        ),
    ],
)
def test_hand_computed_results(spark, cinema, query, expected):
    assert collect_sorted_rows(query(spark, cinema)) == expected


def test_monthly_revenue_sorts_by_month_with_nulls_last(spark, cinema):
    expected = [
        (datetime(2025, 1, 1), 7, 1),
        (datetime(2025, 3, 1), 120, 11),
        (None, 3, 1),
    ]
    assert queries.monthly_revenue(spark, cinema).collect() == expected


def test_model_parameters(spark, cinema):
    films_df = ParquetFolder(spark, cinema)["films"]
    assert [film.film_id for film in catalogue.specific_movie(films_df).collect()] == [
        1
    ]
    top_film_df = revenue.top_films(queries.film_revenues(spark, cinema), places=1)
    assert collect_sorted_rows(top_film_df) == [(1, "Dunkirk", 60, 6)]
    per_screening_df = revenue.avg_tickets(
        queries.showtime_sales(spark, cinema), films_df, True
    )
    assert collect_sorted_rows(per_screening_df)[0] == (1, "Dunkirk", 1, 6, 6)


def test_top_films_pushes_down_filter_prunes_columns_and_avoids_global_sort(
    spark, small
):
    plan = get_executed_plan(queries.top_films(spark, small))
    assert "EqualTo(payment_status,PAID)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "customer_id" not in plan and "created_at" not in plan


def test_rebuild_replaces_all_marts_atomically(spark, cinema, awkward, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.rebuild(ParquetFolder(spark, cinema).snapshots())
    snapshots = ParquetFolder(spark, awkward).snapshots()
    with pytest.raises(Exception, match="stopped"):
        store.rebuild({**snapshots, "cinemas": inject_failure(snapshots["cinemas"])})
    for mart, df in store.read_all().items():
        assert_matches_sql(df, cinema, MART_SQL[mart])

    store.rebuild(snapshots)
    for mart, sql in MART_SQL.items():
        assert_matches_sql(store.read(mart), awkward, sql)
