"""List price calculations for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelhouse.functions.amounts import to_money
from reelhouse.operators.dedupe import deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import FILMS, SHOWTIMES, TICKET_ORDERS


def with_list_price(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame
) -> DataFrame:
    """Add `film_id`, the film's current `unit_price` and `list_total`. Unknown values are null."""
    film_prices = deduplicate_snapshot(films, FILMS).select(
        "film_id", col("price").alias("unit_price")
    )
    showtime_films = deduplicate_snapshot(showtimes, SHOWTIMES).select(
        "showtime_id", "film_id"
    )
    priced_orders = lookup_join(
        orders,
        lookup_join(showtime_films, film_prices, "film_id", "left"),
        "showtime_id",
        "left",
    )
    return priced_orders.withColumn(
        "list_total", to_money(col("number_of_tickets") * col("unit_price"))
    )


def price_orders(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame
) -> DataFrame:
    """Compare the amount charged for each order with its total at the current list price."""
    return with_list_price(
        deduplicate_snapshot(orders, TICKET_ORDERS), showtimes, films
    ).select(
        "order_id",
        "film_id",
        "unit_price",
        "list_total",
        "total_price",
        to_money(col("total_price") - col("list_total")).alias("difference"),
    )
