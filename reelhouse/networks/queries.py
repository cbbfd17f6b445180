"""Network report queries over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.networks import costars, identity, overlap
from reelhouse.sources.folder import ParquetFolder


def actor_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the degrees of separation between each actor and the most-credited actor.

    Actors who share a film are one hop apart. `distance` is null if no path exists.
    """
    return costars.compute_degrees_of_separation(
        ParquetFolder(spark, folder)["film_actors"]
    )


def actor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actor's centrality in the co-star graph.

    `score` is PageRank weighted by shared films, accurate to within 0.1%. It averages 1 across
    actors with co-stars and is 0.15 for all others.
    """
    return costars.compute_actor_centrality(ParquetFolder(spark, folder)["film_actors"])


def similar_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return film pairs with a cast similarity of at least 0.5, such as sequels and duplicates.

    `similarity` is the Jaccard index of the two casts. Only films with at least three actors are
    compared, and no qualifying pair is missed.
    """
    return overlap.similar_casts(ParquetFolder(spark, folder)["film_actors"])


def films_watched_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return film pairs with at least five customers in common, for cross-promotion.

    A `lift` above 1 means that the audiences overlap more than expected by chance.
    """
    tables = ParquetFolder(spark, folder)
    return overlap.find_co_watched_films(tables["ticket_orders"], tables["showtimes"])


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that belong to the same person, matching on normalised email or phone.

    `person_id` is the lowest customer id among all transitively linked accounts. Placeholder
    values such as 'n/a' or an all-zero phone number never match.
    """
    return identity.identity_groups(ParquetFolder(spark, folder)["customers"])
