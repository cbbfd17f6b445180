"""Audience reports: customer cohorts, age bands and estimated audience sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from reelhouse.analytics.sales import current_paid_sales, valid_purchases
from reelhouse.functions.amounts import money_sum
from reelhouse.functions.text import first_flag_name, normalize_email
from reelhouse.functions.times import completed_years, month_index, month_start
from reelhouse.marts.revenue import paid_orders
from reelhouse.operators.dedupe import deduplicate_snapshot, first_per_key
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import CUSTOMERS, FILM_CATEGORY, USERS

# Inclusive bounds of each age band. Any other age is treated as a data error.
AGE_BANDS = ((0, 17), (18, 29), (30, 44), (45, 59), (60, 110))

# A sketch has 2 ** 13 registers: about 4 kB at most, for a standard error near 1%.
_HLL_LG_CONFIG_K = 13


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by month of first purchase and months since then."""
    monthly_revenue = (
        valid_purchases(orders)
        .groupBy("customer_id", month_start(col("order_time")).alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    # Every customer is active in their first month, so the peak active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "total_revenue",
        )
    )


def _birth_dates(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Look up each customer's date of birth by email, using the oldest (lowest id) site account."""

    def key_by_email(df: DataFrame, *columns: str) -> DataFrame:
        normalized_email = normalize_email(col("email")).alias("email")
        return df.select(normalized_email, *columns).dropna(subset="email")

    accounts = key_by_email(deduplicate_snapshot(users, USERS), "id", "date_of_birth")
    oldest_accounts = first_per_key(accounts, ["email"], "id")
    customer_emails = key_by_email(
        deduplicate_snapshot(customers, CUSTOMERS), "customer_id"
    )
    return lookup_join(customer_emails, oldest_accounts, "email").select(
        "customer_id", "date_of_birth"
    )


def age_by_category(
    orders: DataFrame,
    showtimes: DataFrame,
    customers: DataFrame,
    users: DataFrame,
    film_category: DataFrame,
) -> DataFrame:
    """Aggregate paid orders and tickets by genre and the buyer's age band on the show date."""
    age = completed_years(col("date_of_birth"), col("show_time").cast("date"))
    band_conditions = {
        f"{low}-{high}": col("age").between(low, high) for low, high in AGE_BANDS
    }
    sales = current_paid_sales(orders, showtimes)
    film_sales = (
        lookup_join(sales, _birth_dates(customers, users), "customer_id", "left")
        .withColumn("age", age)
        .groupBy(
            "film_id", first_flag_name(band_conditions, "unknown").alias("age_band")
        )
        .agg(count("*").alias("orders"), F.sum("number_of_tickets").alias("tickets"))
    )
    genres = deduplicate_snapshot(film_category, FILM_CATEGORY).select(
        "film_id", "category_name"
    )
    return (
        lookup_join(genres.dropna().distinct(), film_sales, "film_id")
        .groupBy("category_name", "age_band")
        .agg(
            F.sum("orders").alias("paid_orders"),
            F.sum("tickets").alias("total_tickets_sold"),
        )
    )


def _paid_orders_with_dimension(
    orders: DataFrame, showtimes: DataFrame, dimension: str
) -> DataFrame:
    """Join paid orders that have a customer to every non-null `dimension` value of their showtime."""
    lookup = showtimes.select("showtime_id", dimension).dropna().distinct()
    return lookup_join(
        paid_orders(orders).where(isnotnull("customer_id")), lookup, "showtime_id"
    )


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)


def film_audience(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Estimate the number of distinct paying customers per film."""
    orders_by_film = _paid_orders_with_dimension(orders, showtimes, "film_id").groupBy(
        "film_id"
    )
    return orders_by_film.agg(hll_sketch_estimate(_buyer_sketch()).alias("audience"))


def monthly_audience_sketches(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the buyers per cinema and order month."""
    return (
        _paid_orders_with_dimension(
            orders.where(col("order_time").isNotNull()), showtimes, "cinema_id"
        )
        .groupBy("cinema_id", month_start(col("order_time")).alias("order_month"))
        .agg(_buyer_sketch().alias("sketch"))
    )


def roll_up_audience(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate audiences per cinema and month, per cinema, per month and overall."""
    audience = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("cinema_id", "order_month").agg(audience.alias("audience"))
