"""A small synthetic dataset with known patterns for the models to learn, plus edge-case rows.

Ratings vary by genre, popularity varies by cinema, and orders with long lead times are often
cancelled. Each customer buys tickets for a single genre and is active for only part of the year.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

_NUM_GENRES = 4
_LATER_EXTRACTION_TIME = datetime(2025, 12, 20)


def _day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def _generate_catalogue(rng: Random) -> dict[str, list[dict]]:
    """Generate the film, category and cast tables. Film n is released on day n."""
    films, categories, credits = [], [], []
    for film_id in range(340):
        genre = film_id % _NUM_GENRES
        rating = Decimal(18 + 8 * genre + rng.randint(-4, 4)) / 10
        films.append(
            {"film_id": film_id, "user_rating": rating, "created_at": _day(film_id)}
        )
        categories.append(
            {
                "category_id": film_id,
                "film_id": film_id,
                "category_name": f"kind {genre}",
            }
        )
        actor_ids = rng.sample(range(20 * genre, 20 * genre + 20), 3)
        credits += [
            {"film_id": film_id, "actor_id": actor_id} for actor_id in actor_ids
        ]
    return {"films": films, "film_category": categories, "film_actors": credits}


def _generate_showtime(rng: Random, showtime_id: int) -> dict:
    day = rng.randrange(30, 340)
    return {
        "showtime_id": showtime_id,
        "film_id": day - rng.randrange(30),
        "cinema_id": rng.randrange(4),
        "show_time": _day(day) + timedelta(hours=rng.choice([14, 20])),
    }


def _generate_customer_orders(
    rng: Random, customer_id: int, showtimes: list[dict]
) -> list[dict]:
    first_day = rng.randrange(30, 200)
    last_day = rng.choice([first_day + 40, 340])
    candidates = [
        showtime
        for showtime in showtimes
        if showtime["film_id"] % _NUM_GENRES == customer_id % _NUM_GENRES
        and _day(first_day) <= showtime["show_time"] <= _day(last_day)
    ]
    weights = [2 ** showtime["cinema_id"] for showtime in candidates]
    orders = []
    for showtime in rng.choices(candidates, weights, k=(last_day - first_day) // 10):
        lead_hours = 500 ** rng.random()
        is_cancelled = rng.random() < (0.6 if lead_hours > 100 else 0.05)
        orders.append(
            {
                "customer_id": customer_id,
                "showtime_id": showtime["showtime_id"],
                "number_of_tickets": 2,
                "total_price": Decimal(20),
                "order_time": showtime["show_time"] - timedelta(hours=lead_hours),
                "payment_status": "CANCELLED" if is_cancelled else "PAID",
            }
        )
    return orders


def _add_edge_case_rows(
    rng: Random, rows: list[dict], **edge_case_values: list
) -> list[dict]:
    """Return `rows` plus ten exact duplicates and three newer row versions per edge-case value."""
    overrides = [
        {column: value}
        for column, values in edge_case_values.items()
        for value in values
    ] * 3
    updates = zip(rng.sample(rows, len(overrides)), overrides)
    updated_rows = [
        {**row, **override, "extracted_at": _LATER_EXTRACTION_TIME}
        for row, override in updates
    ]
    return rows + rng.sample(rows, 10) + updated_rows


def generate(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    catalogue = _generate_catalogue(rng)
    showtimes = [_generate_showtime(rng, showtime_id) for showtime_id in range(900)]
    orders = [
        order
        for customer_id in range(500)
        for order in _generate_customer_orders(rng, customer_id, showtimes)
    ]
    return {
        "films": _add_edge_case_rows(
            rng,
            catalogue["films"],
            user_rating=[None, Decimal("9.9")],
            created_at=[None],
        ),
        "film_category": _add_edge_case_rows(
            rng, catalogue["film_category"], film_id=[None, -1], category_name=[None]
        ),
        "film_actors": _add_edge_case_rows(rng, catalogue["film_actors"], film_id=[-1]),
        "showtimes": _add_edge_case_rows(
            rng, showtimes, film_id=[None, -1], cinema_id=[None]
        ),
        "ticket_orders": _add_edge_case_rows(
            rng,
            [{**order, "order_id": order_id} for order_id, order in enumerate(orders)],
            customer_id=[None],
            showtime_id=[None, -1],
            number_of_tickets=[0, -2],
            total_price=[Decimal(-500)],
            order_time=[None],
            payment_status=[None, "paid"],
        ),
    }
