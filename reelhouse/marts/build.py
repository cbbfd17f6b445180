"""Build all models and publish them atomically."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelhouse.functions.amounts import to_money, money_sum
from reelhouse.marts import catalogue, revenue
from reelhouse.operators.frames import aggregate_each, cached
from reelhouse.session import run_concurrently
from reelhouse.sources.base import TableStore
from reelhouse.storage import files
from reelhouse.storage.tables import VersionedDataset, overwrite_table, overwrite_tables

STAGING_MODELS = ("films", "actors", "film_actors")
MARTS = (
    *STAGING_MODELS,
    "film_classification",
    "specific_movie",
    "film_ratings",
    "film_revenues",
    "cinema_revenues",
    "category_revenues",
    "monthly_revenue",
    "customer_summary",
    "avg_tickets",
    "top_films",
    "top_actors",
)
INPUT_TABLES = (
    *STAGING_MODELS,
    "film_category",
    "customers",
    "cinemas",
    "showtimes",
    "ticket_orders",
)

# The title that the `specific_movie` mart filters on.
FEATURED_TITLE = "Velmorra Rising"

_log = logging.getLogger(__name__)


class MartStore:
    """Versioned storage for the published marts. Readers get all tables from one complete build."""

    def __init__(
        self, spark: SparkSession, path: str, featured_title: str = FEATURED_TITLE
    ):
        self._spark = spark
        self._title = featured_title
        self._builds = VersionedDataset(spark, path)

    def exists(self) -> bool:
        """Return whether a build has been published."""
        return self._builds.latest() >= 0

    def read(self, mart_name: str) -> DataFrame:
        """Read one mart from the current build."""
        return self._spark.read.parquet(f"{self._builds.current_folder()}/{mart_name}")

    def read_all(self) -> dict[str, DataFrame]:
        """Read all marts from the same build, keyed by name."""
        spark = self._spark
        folder = self._builds.current_folder()
        return run_concurrently(
            spark, lambda name: spark.read.parquet(f"{folder}/{name}"), MARTS
        )

    def read_present(self, mart_names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the requested marts that have data files in the current build.

        Return an empty dict if no build has been published.
        """
        if not self.exists():
            return {}
        spark = self._spark
        folder = self._builds.current_folder()
        available_names = (
            name
            for name in mart_names
            if files.glob_names(spark, f"{folder}/{name}", "part-*")
        )
        return run_concurrently(
            spark, lambda name: spark.read.parquet(f"{folder}/{name}"), available_names
        )

    def rebuild(self, snapshots: Mapping[str, DataFrame]) -> None:
        """Rebuild and publish all marts. If the job fails, the previous build remains current."""
        sales = revenue.showtime_sales(
            snapshots["ticket_orders"], snapshots["showtimes"]
        )
        with cached(sales), self._builds.next_version() as folder:
            models = _build_independent_models(snapshots, sales, self._title)
            materialized_models = overwrite_tables(self._spark, models, folder)
            overwrite_table(
                revenue.top_films(materialized_models["film_revenues"]),
                f"{folder}/top_films",
            )
        _log.info("published %d marts in %s", len(MARTS), folder)

    def export(self, target: TableStore) -> None:
        """Export the current build to `target`, overwriting tables with the same names."""
        marts = self.read_all()
        run_concurrently(
            self._spark, lambda name: target.overwrite(name, marts[name]), marts
        )


def _build_independent_models(
    snapshots: Mapping[str, DataFrame], sales: DataFrame, title: str
) -> dict[str, DataFrame]:
    """Build the models that do not depend on another model."""
    films, actors, film_actors = (snapshots[name] for name in STAGING_MODELS)
    orders = snapshots["ticket_orders"]
    showtimes = snapshots["showtimes"]
    return {
        "films": films,
        "actors": actors,
        "film_actors": film_actors,
        "film_classification": catalogue.film_classification(films),
        "specific_movie": catalogue.specific_movie(films, title),
        "film_ratings": catalogue.film_ratings(films, film_actors, actors),
        "film_revenues": revenue.film_revenues(sales, films),
        "cinema_revenues": revenue.cinema_revenues(sales, snapshots["cinemas"]),
        "category_revenues": revenue.category_revenues(
            sales, films, snapshots["film_category"]
        ),
        "monthly_revenue": revenue.monthly_revenue(orders),
        "customer_summary": revenue.customer_summary(
            orders, showtimes, snapshots["customers"]
        ),
        "avg_tickets": revenue.avg_tickets(sales, films),
        "top_actors": revenue.top_actors(sales, films, film_actors, actors),
    }


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per mart: row count, plus revenue and tickets where available."""

    def select_measures(df: DataFrame) -> DataFrame:
        def first_existing_column(*names: str) -> Column:
            return next((col(name) for name in names if name in df.columns), lit(None))

        return df.select(
            to_money(first_existing_column("total_revenue", "total_spent")).alias(
                "revenue"
            ),
            first_existing_column("total_tickets_sold", "total_tickets")
            .cast("bigint")
            .alias("tickets"),
        )

    return aggregate_each(
        {name: select_measures(df) for name, df in marts.items()},
        "mart",
        money_sum("revenue").alias("revenue"),
        F.sum("tickets").alias("tickets"),
    )
