"""Film catalogue models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    transform,
    try_divide,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.ratings import classify_ratings
from reelhouse.operators.dedupe import count_occurrences, deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import FILMS

DEFAULT_TITLE = "Dunkirk"


def film_classification(films: DataFrame) -> DataFrame:
    """Assign each film a rating category based on its user rating."""
    category = classify_ratings(col("user_rating")).alias("rating_category")
    return films.select("film_id", "title", "user_rating", category, "release_date")


def specific_movie(films: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Return all films whose title exactly matches `title`."""
    return films.where(col("title") == title)


def film_cast_rows(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return one row per film and credited actor.

    A film without a cast gets one row with null actor columns. These films are unioned in
    separately because Spark cannot split skewed partitions on the right side of a left join.
    """
    titles = films.select("film_id", "title")
    credits = film_actors.select("film_id", "actor_id")
    credits_with_names = lookup_join(
        credits, actors.select("actor_id", "actor_name"), "actor_id", "left"
    )
    films_without_cast = lookup_join(
        titles, credits.select("film_id").distinct(), "film_id", "left_anti"
    )
    return films_without_cast.unionByName(
        lookup_join(credits_with_names, titles, "film_id"), allowMissingColumns=True
    )


def film_cast(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each film's cast as a sorted, comma-separated string, or null if it has no cast.

    A name repeats when actors share it or input rows are duplicated. Duplicates are tracked as
    counts and only expanded when the final string is built.
    """
    credit_counts = count_occurrences(
        film_actors, "film_id", "actor_id", name="credits"
    )
    name_counts = count_occurrences(
        actors.dropna(subset="actor_name"), "actor_id", "actor_name"
    )
    cast_entry = struct("actor_name", (col("credits") * col("copies")).alias("times"))
    cast_by_film = (
        lookup_join(credit_counts, name_counts, "actor_id")
        .groupBy("film_id")
        .agg(sort_array(collect_list(cast_entry)).alias("cast"))
    )
    repeated_names = transform(
        "cast",
        lambda entry: array_repeat(
            entry.actor_name, (entry.times * col("copies")).cast("int")
        ),
    )
    return (
        count_occurrences(films, "film_id", "title")
        .join(cast_by_film, "film_id", "left")
        .select(
            "film_id",
            "title",
            array_join(flatten(repeated_names), ", ").alias("actors"),
        )
    )


def film_ratings(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return the catalogue with each film's rating category and cast list."""
    classified_films = films.select(
        "film_id",
        "title",
        "release_date",
        "price",
        "rating",
        "user_rating",
        classify_ratings(col("user_rating")).alias("rating_category"),
    )
    return lookup_join(
        classified_films,
        film_cast(films, film_actors, actors).drop("title"),
        "film_id",
        "left",
    )


def film_actor_stats(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Compute each film's cast size and the average rating across all of its actors' credits.

    Ratings are pre-aggregated to a sum and count per actor to avoid a self-join of the credits.
    """
    ratings = deduplicate_snapshot(films, FILMS).select("film_id", "user_rating")
    credits = film_actors.select("film_id", "actor_id").distinct()
    actor_rating_totals = (
        lookup_join(credits, ratings, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("user_rating").alias("points"), count("user_rating").alias("rated"))
    )
    cast_stats = (
        lookup_join(credits, actor_rating_totals, "actor_id", "left")
        .groupBy("film_id")
        .agg(
            count("*").alias("actor_count"),
            try_divide(F.sum("points").cast("double"), F.sum("rated")).alias(
                "avg_actor_rating"
            ),
        )
    )
    return ratings.join(cast_stats, "film_id", "left").select(
        "film_id", zero_if_null("actor_count").alias("actor_count"), "avg_actor_rating"
    )
