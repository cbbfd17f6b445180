"""Ticket sales models.

Orders are pre-aggregated per showtime before joining, and per film before revenue is attributed to
genres or actors. This avoids a row-level shuffle and join fan-out on the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    when,
)

from reelhouse.functions.amounts import to_money, money_sum, zero_if_null, safe_ratio
from reelhouse.functions.times import month_start
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import PAID

TOP_N = 10


def _totals(
    revenue_col: str = "total_revenue", tickets_col: str = "total_tickets_sold"
) -> list[Column]:
    return [
        money_sum(revenue_col).alias("total_revenue"),
        F.sum(tickets_col).alias("total_tickets_sold"),
    ]


def _weight_by_copies(measure_col: str) -> Column:
    return col(measure_col) * col("copies")


def paid_orders(orders: DataFrame) -> DataFrame:
    """Filter to paid orders, the only ones that count as sales."""
    return orders.where(col("payment_status") == PAID)


def paid_sales(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Return each paid order with the film, cinema and time of its showtime."""
    showtime_details = showtimes.select(
        "showtime_id", "film_id", "cinema_id", "show_time"
    )
    sales = lookup_join(paid_orders(orders), showtime_details, "showtime_id")
    purchase_cols = ("order_time", "number_of_tickets", "total_price")
    return sales.select(
        "order_id", "customer_id", *showtime_details.columns, *purchase_cols
    )


def showtime_sales(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Aggregate paid orders, revenue and tickets per showtime; all are null if it has no sales."""
    showtime_totals = (
        paid_orders(orders)
        .groupBy("showtime_id")
        .agg(
            count("*").alias("paid_orders"),
            *_totals("total_price", "number_of_tickets"),
        )
    )
    showtime_details = showtimes.select("showtime_id", "film_id", "cinema_id")
    return lookup_join(showtime_details, showtime_totals, "showtime_id", "left")


def _attribute_totals(
    totals: DataFrame, dimension_df: DataFrame, key: str, *label_cols: str
) -> DataFrame:
    """Sum `totals` by `key` and attribute the full sum to each matching row of `dimension_df`."""
    totals_by_key = totals.dropna(subset="total_revenue").groupBy(key).agg(*_totals())
    return lookup_join(
        count_occurrences(dimension_df, key, *label_cols), totals_by_key, key
    ).select(
        key,
        *label_cols,
        to_money(_weight_by_copies("total_revenue")).alias("total_revenue"),
        _weight_by_copies("total_tickets_sold").alias("total_tickets_sold"),
    )


def revenue_by_dimension(
    sales: DataFrame, dimension_df: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Aggregate revenue and tickets by any dimension whose `key` is a `showtime_sales` column."""
    return _attribute_totals(sales, dimension_df, key, label_col).withColumnRenamed(
        label_col, "name"
    )


def film_revenues(sales: DataFrame, films: DataFrame) -> DataFrame:
    """Return totals for each catalogued film that has sales, with its title as `name`."""
    return revenue_by_dimension(sales, films, "film_id", "title")


def cinema_revenues(sales: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Return totals for each cinema that has sales, including films missing from the catalogue."""
    return revenue_by_dimension(sales, cinemas, "cinema_id", "name")


def attribute_sales(
    sales: DataFrame, films: DataFrame, bridge_df: DataFrame, target_col: str
) -> DataFrame:
    """Attribute a catalogued film's full sales to each of its `target_col` values in `bridge_df`."""
    return _attribute_totals(
        _attribute_totals(sales, films, "film_id"), bridge_df, "film_id", target_col
    )


def category_revenues(
    sales: DataFrame, films: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Aggregate sales per genre.

    A film's sales count in full for each of its genres, so the total can exceed actual revenue.
    """
    attributed_sales = attribute_sales(sales, films, film_category, "category_name")
    return attributed_sales.groupBy("category_name").agg(*_totals())


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate sales by order month, sorted ascending with null order times in a final row."""
    month = month_start(col("order_time")).alias("revenue_month")
    totals = (
        paid_orders(orders)
        .groupBy(month)
        .agg(*_totals("total_price", "number_of_tickets"))
    )
    return totals.orderBy(asc_nulls_last("revenue_month"))


def customer_summary(
    orders: DataFrame, showtimes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate paid orders, tickets, spend and distinct films watched per customer."""
    showtime_counts = count_occurrences(showtimes, "showtime_id", "film_id")
    # Use grouping sets: two distinct counts plus the sums would triple every row before the shuffle.
    grouping_sets = [["customer_id", "film_id"], ["customer_id", "order_id"]]
    customer_totals = (
        lookup_join(paid_orders(orders), showtime_counts, "showtime_id")
        .groupingSets(grouping_sets, "customer_id", "film_id", "order_id")
        .agg(
            (grouping("film_id") == 0).alias("is_film"),
            F.sum(_weight_by_copies("number_of_tickets")).alias("tickets"),
            money_sum(to_money(_weight_by_copies("total_price"))).alias("spent"),
        )
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("total_orders"),
            F.sum(when(col("is_film"), col("tickets"))).alias("total_tickets"),
            money_sum(when(col("is_film"), col("spent"))).alias("total_spent"),
            count("film_id").alias("distinct_films_watched"),
        )
    )
    customer_counts = count_occurrences(customers, "customer_id", "full_name", "email")
    return lookup_join(customer_counts, customer_totals, "customer_id").select(
        "customer_id",
        "full_name",
        "email",
        "total_orders",
        _weight_by_copies("total_tickets").alias("total_tickets"),
        to_money(_weight_by_copies("total_spent")).alias("total_spent"),
        "distinct_films_watched",
    )


def avg_tickets(
    sales: DataFrame, films: DataFrame, distinct_showtimes: bool = False
) -> DataFrame:
    """Compute each film's showtime count, tickets sold and average tickets per showtime.

    The published metric counts a showtime once per paid order, or once if it has no sales. With
    `distinct_showtimes`, each showtime counts once, which gives a true per-showtime average.
    """
    weight = lit(1) if distinct_showtimes else coalesce("paid_orders", lit(1))
    film_totals = sales.groupBy("film_id").agg(
        F.sum(weight).alias("showtimes"), F.sum("total_tickets_sold").alias("tickets")
    )
    return lookup_join(
        count_occurrences(films, "film_id", "title"), film_totals, "film_id", "left"
    ).select(
        "film_id",
        "title",
        zero_if_null(_weight_by_copies("showtimes")).alias("total_showtimes"),
        _weight_by_copies("tickets").alias("total_tickets_sold"),
        safe_ratio(col("tickets"), col("showtimes")).alias("avg_tickets_per_showtime"),
    )


def _top_by_revenue(
    totals: DataFrame, key: str, label_col: str, places: int
) -> DataFrame:
    return totals.orderBy(desc("total_revenue"), key, asc_nulls_last(label_col)).limit(
        places
    )


def top_films(revenues: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top `places` rows of `film_revenues` by revenue, breaking ties by lowest ID."""
    return _top_by_revenue(revenues, "film_id", "name", places)


def top_actors(
    sales: DataFrame,
    films: DataFrame,
    film_actors: DataFrame,
    actors: DataFrame,
    places: int = TOP_N,
) -> DataFrame:
    """Return the top `places` actors by revenue, attributing a film's full revenue to each actor."""
    attributed_sales = attribute_sales(sales, films, film_actors, "actor_id")
    actor_totals = _attribute_totals(
        attributed_sales, actors, "actor_id", "actor_name"
    ).drop("total_tickets_sold")
    return _top_by_revenue(actor_totals, "actor_id", "actor_name", places)
