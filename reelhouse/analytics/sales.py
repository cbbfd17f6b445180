"""Current sales data. Unlike the marts, it is deduplicated to the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.marts.revenue import paid_orders
from reelhouse.operators.dedupe import deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import SHOWTIMES, TICKET_ORDERS


def current_paid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose most recently extracted record is paid."""
    return paid_orders(deduplicate_snapshot(orders, TICKET_ORDERS))


def current_showtimes(showtimes: DataFrame) -> DataFrame:
    """Return the most recently extracted record for each showtime."""
    latest = deduplicate_snapshot(showtimes, SHOWTIMES)
    return latest.select("showtime_id", "film_id", "cinema_id", "show_time")


def current_paid_sales(
    orders: DataFrame, showtimes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich paid orders with the film, cinema and time of their showtime."""
    return lookup_join(
        current_paid_orders(orders), current_showtimes(showtimes), "showtime_id", how
    )


def valid_purchases(orders: DataFrame) -> DataFrame:
    """Return paid orders with a non-null `customer_id` and `order_time`."""
    return current_paid_orders(orders).dropna(subset=["customer_id", "order_time"])


def sales_per_showtime(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Return every showtime with its paid `tickets` and `revenue`, both null if it has no sales."""
    sales_totals = (
        current_paid_orders(orders)
        .groupBy("showtime_id")
        .agg(
            F.sum("number_of_tickets").alias("tickets"),
            F.sum("total_price").alias("revenue"),
        )
    )
    return current_showtimes(showtimes).join(sales_totals, "showtime_id", "left")
