"""Report queries that run the models over a folder of snapshots.

A sale is an order row whose status is exactly 'PAID'. Its revenue is the amount charged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelhouse.marts import catalogue, revenue
from reelhouse.marts.build import FEATURED_TITLE, STAGING_MODELS
from reelhouse.operators.frames import union_with_label
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path
from reelhouse.storage.tables import overwrite_table, overwrite_tables

_CAST_TABLES = ("films", "film_actors", "actors")


def _load_sales_and_snapshots(
    spark: SparkSession, folder: str, *others: str
) -> list[DataFrame]:
    """Return the sales per showtime, followed by the snapshots named in `others`."""
    return [
        showtime_sales(spark, folder),
        *ParquetFolder(spark, folder).tables(*others),
    ]


def stage_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write films, actors and credits unchanged as staging models and return their combined rows.

    `label` is the film title or actor name. ID columns that do not apply to a model are null.
    """
    snapshots = ParquetFolder(spark, folder).snapshots(STAGING_MODELS)
    staged_tables = overwrite_tables(
        spark, snapshots, new_scratch_path(spark, "staging")
    )
    null_id = lit(None).cast("bigint")
    null_label = lit(None).cast("string")
    cols_by_model = {
        "films": ("film_id", null_id, "title"),
        "actors": (null_id, "actor_id", "actor_name"),
        "film_actors": ("film_id", "actor_id", null_label),
    }
    audit_cols = ("created_at", "extracted_at")
    projections = {
        model: staged_tables[model]
        .select(*cols, *audit_cols)
        .toDF("film_id", "actor_id", "label", *audit_cols)
        for model, cols in cols_by_model.items()
    }
    return union_with_label(projections, "model")


def film_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each film as Excellent, Good, Average or Poor by its user rating.

    The first three categories have minimum ratings of 4.5, 4.0 and 3.0. Unrated films are Poor.
    """
    return catalogue.film_classification(ParquetFolder(spark, folder)["films"])


def specific_movie(
    spark: SparkSession, folder: str, title: str = FEATURED_TITLE
) -> DataFrame:
    """Return all columns of the films whose title exactly matches the featured title."""
    return catalogue.specific_movie(ParquetFolder(spark, folder)["films"], title)


def film_cast_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per film and credited actor, including films without a cast."""
    return catalogue.film_cast_rows(*ParquetFolder(spark, folder).tables(*_CAST_TABLES))


def film_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each film's cast as a sorted, comma-separated string, or null if it has no cast."""
    return catalogue.film_cast(*ParquetFolder(spark, folder).tables(*_CAST_TABLES))


def film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-facing catalogue: each film with its rating category and cast list."""
    return catalogue.film_ratings(*ParquetFolder(spark, folder).tables(*_CAST_TABLES))


def film_actor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each film's cast size and the average rating of its actors' films.

    The average covers every rated credit of every cast member, including the film itself.
    """
    return catalogue.film_actor_stats(
        *ParquetFolder(spark, folder).tables("films", "film_actors")
    )


def paid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write paid orders with their film, cinema and show time to a table and return it.

    This is the order-level detail for the revenue marts. Orders with no matching showtime are
    excluded.
    """
    sales = revenue.paid_sales(
        *ParquetFolder(spark, folder).tables("ticket_orders", "showtimes")
    )
    return overwrite_table(sales, new_scratch_path(spark, "paid-sales"))


def showtime_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid orders, revenue and tickets per showtime; all are null if it has no sales."""
    tables = ParquetFolder(spark, folder)
    return revenue.showtime_sales(tables["ticket_orders"], tables["showtimes"])


def attribute_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales attributed to each actor per film, which `top_actors` aggregates."""
    return revenue.attribute_sales(
        *_load_sales_and_snapshots(spark, folder, "films", "film_actors"), "actor_id"
    )


def film_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid revenue and tickets per film, excluding films with no sales."""
    return revenue.film_revenues(*_load_sales_and_snapshots(spark, folder, "films"))


def cinema_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid revenue and tickets per cinema, including showtimes of unknown films."""
    return revenue.cinema_revenues(*_load_sales_and_snapshots(spark, folder, "cinemas"))


def category_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid revenue and tickets per genre.

    A film's sales count in full for each of its genres, so the total can exceed actual revenue.
    """
    return revenue.category_revenues(
        *_load_sales_and_snapshots(spark, folder, "films", "film_category")
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid revenue and tickets by order month.

    This is the only model that reconciles to total paid revenue, because it has no joins and groups
    orders with a null order time into a final row.
    """
    return revenue.monthly_revenue(ParquetFolder(spark, folder)["ticket_orders"])


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid orders, tickets, spend and distinct films per customer.

    Only orders with a matching customer and showtime are included.
    """
    tables = ParquetFolder(spark, folder).tables(
        "ticket_orders", "showtimes", "customers"
    )
    return revenue.customer_summary(*tables)


def avg_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average tickets per showtime for each film, counting a showtime once per paid order.

    The result is closer to tickets per order; see `showtime_attendance` for the per-showtime value.
    """
    return revenue.avg_tickets(*_load_sales_and_snapshots(spark, folder, "films"))


def top_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten films by paid revenue, breaking ties by lowest ID."""
    return revenue.top_films(film_revenues(spark, folder))


def top_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten actors by revenue, attributing a film's full revenue to each actor."""
    return revenue.top_actors(*_load_sales_and_snapshots(spark, folder, *_CAST_TABLES))
