"""Revenue and attendance reports for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    isnull,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from reelhouse.analytics.sales import (
    sales_per_showtime,
    current_paid_orders,
    current_paid_sales,
    current_showtimes,
)
from reelhouse.functions.amounts import to_money, money_sum, zero_if_null, safe_ratio
from reelhouse.functions.times import month_start
from reelhouse.marts.revenue import paid_orders
from reelhouse.operators.dedupe import count_occurrences, deduplicate_snapshot
from reelhouse.operators.frames import explode_rows
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import FILMS


def revenue_cube(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame
) -> DataFrame:
    """Aggregate sales and buyers by cinema, age rating and month, with all subtotals.

    `level` is the grouping ID, which distinguishes a subtotal from an unknown value: it adds 4, 2
    and 1 when cinema, rating and month, respectively, are rolled up.
    """
    dimensions = ("cinema_id", "rating", "revenue_month")
    ratings = deduplicate_snapshot(films, FILMS).select("film_id", "rating")
    rated_showtimes = lookup_join(
        current_showtimes(showtimes), ratings, "film_id", "left"
    )
    return (
        lookup_join(current_paid_orders(orders), rated_showtimes, "showtime_id", "left")
        .withColumn("revenue_month", month_start(col("order_time")))
        .groupBy(*dimensions, "customer_id")
        .agg(
            money_sum("total_price").alias("spent"),
            F.sum("number_of_tickets").alias("tickets"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            money_sum("spent").alias("total_revenue"),
            F.sum("tickets").alias("total_tickets_sold"),
            count_distinct("customer_id").alias("buyers"),
        )
        .select("level", *dimensions, "total_revenue", "total_tickets_sold", "buyers")
    )


def top_films_per_cinema(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` films by revenue per cinema and month, with their revenue share."""
    group_keys = ["cinema_id", "show_month"]
    film_revenue = (
        sales_per_showtime(orders, showtimes)
        .where(col("revenue").isNotNull() & col("cinema_id").isNotNull())
        .groupBy(
            "cinema_id", month_start(col("show_time")).alias("show_month"), "film_id"
        )
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    with_titles = lookup_join(
        film_revenue,
        deduplicate_snapshot(films, FILMS).select("film_id", "title"),
        "film_id",
    )
    # Aggregate totals separately so that Spark can apply the top-N limit before the window shuffle.
    totals = with_titles.groupBy(group_keys).agg(
        F.sum("total_revenue").cast("double").alias("whole")
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        desc("total_revenue"), "film_id"
    )
    share = try_divide(col("total_revenue").cast("double"), "whole")
    return (
        with_titles.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "film_id",
            "title",
            "total_revenue",
            share.alias("share"),
        )
    )


def daily_revenue_trend(orders: DataFrame, showtimes: DataFrame) -> DataFrame:
    """Compute daily revenue per cinema with a rolling 7-day sum, running total and 7-day lag."""
    daily_revenue = (
        current_paid_sales(orders, showtimes)
        .dropna(subset=["cinema_id", "order_time"])
        .groupBy("cinema_id", col("order_time").cast("date").alias("order_date"))
        .agg(money_sum("total_price").alias("revenue"))
    )
    day_window = Window.partitionBy("cinema_id").orderBy("day")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return to_money(
            F.sum("revenue").over(day_window.rangeBetween(start_offset, end_offset))
        )

    trends = {
        "revenue_7d": sum_revenue_between(-6, 0),
        "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
        "revenue_week_before": sum_revenue_between(-7, -7),
    }
    return (
        daily_revenue.withColumn("day", unix_date("order_date"))
        .withColumns(trends)
        .drop("day")
    )


def showtime_attendance(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame
) -> DataFrame:
    """Compute each film's total and unsold showtimes, and its mean and exact median tickets sold.

    The median is computed from a histogram, which stays small however many showtimes a film has.
    """
    histogram = (
        sales_per_showtime(orders, showtimes)
        .groupBy("film_id", zero_if_null("tickets").alias("sold"))
        .agg(
            count("*").alias("screenings"), count_if(isnull("tickets")).alias("unsold")
        )
    )
    film_window = Window.partitionBy("film_id")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("screenings").over(film_window.orderBy("sold")),
            "total": F.sum("screenings").over(film_window),
        }
    )
    running_count = col("reached")
    is_median_bin = col("total").between(
        2 * (running_count - col("screenings")), 2 * running_count
    )
    count_exprs = {
        "total_showtimes": F.sum("screenings"),
        "unsold_showtimes": F.sum("unsold"),
        "total_tickets_sold": F.sum(col("sold") * col("screenings")),
    }
    film_stats = cumulative_histogram.groupBy("film_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        avg(when(is_median_bin, col("sold"))).alias("median_tickets"),
    )
    film_ids = films.select("film_id").distinct()
    return film_ids.join(film_stats, "film_id", "left").select(
        "film_id",
        *(zero_if_null(name).alias(name) for name in count_exprs),
        safe_ratio(col("total_tickets_sold"), col("total_showtimes")).alias(
            "avg_tickets"
        ),
        "median_tickets",
    )


def revenue_tie_out(
    orders: DataFrame,
    showtimes: DataFrame,
    films: DataFrame,
    cinemas: DataFrame,
    customers: DataFrame,
    film_category: DataFrame,
) -> DataFrame:
    """Reconcile each mart's revenue, reporting what is lost to orphans or overcounted by fan-out.

    An order's weight in a mart is the number of joined rows it produces. Weights are computed by
    multiplying per-key counts, so the fan-out joins are never materialized.
    """

    def add_match_count(
        df: DataFrame, parent: DataFrame, join_key: str, count_col: str
    ) -> DataFrame:
        return lookup_join(
            df, count_occurrences(parent, join_key, name=count_col), join_key, "left"
        )

    showtime_matches = add_match_count(showtimes, films, "film_id", "films")
    showtime_matches = add_match_count(
        showtime_matches, film_category, "film_id", "genres"
    )
    showtime_matches = add_match_count(
        showtime_matches, cinemas, "cinema_id", "cinemas"
    )
    showtime_fanout = showtime_matches.groupBy("showtime_id").agg(
        count("*").alias("showtimes"),
        F.sum("films").alias("films"),
        F.sum("cinemas").alias("cinemas"),
        F.sum(col("films") * col("genres")).alias("genres"),
    )
    order_fanout = add_match_count(
        paid_orders(orders), customers, "customer_id", "customers"
    )
    order_fanout = lookup_join(order_fanout, showtime_fanout, "showtime_id", "left")
    weights = {
        "monthly_revenue": lit(1),
        "film_revenues": zero_if_null("films"),
        "cinema_revenues": zero_if_null("cinemas"),
        "customer_summary": zero_if_null(col("showtimes") * col("customers")),
        "category_revenues": zero_if_null("genres"),
    }

    def sum_weighted_revenue(multiplier: Column) -> Column:
        return to_money(zero_if_null(F.sum(to_money(col("total_price") * multiplier))))

    report_rows = (
        {
            "mart": lit(mart),
            "paid_total": sum_weighted_revenue(lit(1)),
            "lost": sum_weighted_revenue((weight == 0).cast("int")),
            "overcounted": sum_weighted_revenue(greatest(weight - 1, lit(0))),
            "mart_total": sum_weighted_revenue(weight),
        }
        for mart, weight in weights.items()
    )
    # Pre-aggregate by weight combination. Only a few occur, so the twenty sums run over few rows.
    by_weights = order_fanout.groupBy(
        "showtimes", "films", "cinemas", "genres", "customers"
    )
    return by_weights.agg(F.sum("total_price").alias("total_price")).select(
        explode_rows(report_rows)
    )
