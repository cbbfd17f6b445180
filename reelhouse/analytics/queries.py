"""Entry points that run the analytical reports on a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics import audience, revenue
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path
from reelhouse.storage.tables import overwrite_table


def _read_sales_tables(
    spark: SparkSession, folder: str, *others: str
) -> list[DataFrame]:
    """Read `ticket_orders`, `showtimes` and the tables named in `others`, in that order."""
    return ParquetFolder(spark, folder).tables("ticket_orders", "showtimes", *others)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate paid revenue by cinema, age rating and month, with all subtotals.

    A null dimension is either an unknown value or a subtotal; `level` distinguishes the two.
    `buyers` is an exact distinct count at every level.
    """
    return revenue.revenue_cube(*_read_sales_tables(spark, folder, "films"))


def top_films_per_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three films by revenue for each cinema and month.

    Months are based on the show time. `share` is the film's fraction of the cinema's revenue that
    month.
    """
    return revenue.top_films_per_cinema(*_read_sales_tables(spark, folder, "films"))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per cinema with a rolling 7-day sum and a running total.

    Windows span calendar days, so a day without sales has no row but still counts toward the range.
    """
    return revenue.daily_revenue_trend(*_read_sales_tables(spark, folder))


def showtime_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tickets sold per showtime for every film.

    Each showtime counts once, and one with no sales counts as zero in both the mean and median.
    """
    return revenue.showtime_attendance(*_read_sales_tables(spark, folder, "films"))


def revenue_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total paid revenue with the total of each revenue mart.

    `lost` is revenue that a mart's joins drop because a parent row is missing. `overcounted` is the
    excess from join fan-out on duplicate keys or multiple genres.
    """
    others = ("films", "cinemas", "customers", "film_category")
    return revenue.revenue_tie_out(*_read_sales_tables(spark, folder, *others))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue by month of first purchase.

    Returns one row per cohort and month offset, with the number of its customers who made a
    purchase in that month.
    """
    return audience.customer_cohorts(ParquetFolder(spark, folder)["ticket_orders"])


def audience_age_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by genre and age band, joining the two databases on email.

    An order counts in every genre of its film. Buyers without a site account or a plausible age are
    in the 'unknown' band.
    """
    others = ("customers", "users", "film_category")
    return audience.age_by_category(*_read_sales_tables(spark, folder, *others))


def approx_film_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct paying customers per film.

    Estimates are nearly exact for small audiences and have an error of about 1% for large ones.
    """
    return audience.film_audience(*_read_sales_tables(spark, folder))


def approx_audience_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a buyer sketch per cinema and month, then roll the sketches up into audience estimates.

    A null cinema or month marks a total over that dimension. A customer counts once in each row.
    """
    sketches = audience.monthly_audience_sketches(*_read_sales_tables(spark, folder))
    return audience.roll_up_audience(
        overwrite_table(sketches, new_scratch_path(spark, "audiences"))
    )
