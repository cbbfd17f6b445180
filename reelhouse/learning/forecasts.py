"""Ticket demand forecasting and film rating prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    dayofweek,
    greatest,
    hour,
    isnull,
    lit,
    try_divide,
    when,
)

from reelhouse.analytics.sales import sales_per_showtime
from reelhouse.functions.amounts import zero_if_null
from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.learning.fitting import (
    LINEAR_REGRESSION,
    clamp,
    fit_and_score,
    assign_fold,
    mean_label,
    with_target_encoding,
)
from reelhouse.operators.dedupe import deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import FILM_CATEGORY, FILMS, HIGHEST_RATING, LOWEST_RATING
from reelhouse.storage.scratch import spill

_RATING_MIDPOINT = (LOWEST_RATING + HIGHEST_RATING) / 2


def _valid_rating() -> Column:
    rating = col("user_rating")
    return when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating.cast("double"))


def demand_forecast(
    orders: DataFrame, showtimes: DataFrame, films: DataFrame, since: datetime
) -> DataFrame:
    """Forecast paid tickets for each showtime at or after `since`.

    Baseline demand is the product of cinema, hour and weekday factors. A linear regression trained
    on earlier showtimes scales it by the film's sales history, rating and time since release.
    """
    show_time = col("show_time")
    catalogue = deduplicate_snapshot(films, FILMS).select(
        "film_id", "release_date", "user_rating"
    )
    examples = spill(
        lookup_join(
            sales_per_showtime(orders, showtimes), catalogue, "film_id", "left"
        ).select(
            "showtime_id",
            "cinema_id",
            "film_id",
            hour(show_time).alias("hour"),
            dayofweek(show_time.cast("date")).alias("weekday"),
            _valid_rating().alias("rating"),
            datediff(show_time.cast("date"), "release_date").alias("days_out"),
            when(
                show_time < timestamp_ntz_literal(since),
                zero_if_null("tickets").cast("double"),
            ).alias("label"),
            assign_fold("showtime_id"),
        )
    )
    mean = mean_label(examples, fallback=0.0)
    keys = ("cinema_id", "hour", "weekday", "film_id")
    examples = with_target_encoding(examples, keys, mean, prior_rows=10)
    factors = {key: 1 + try_divide(f"{key}_effect", lit(mean)) for key in keys}
    baseline = factors["cinema_id"] * factors["hour"] * factors["weekday"]
    film_features = {
        "usual": lit(1),
        "record": factors["film_id"] - 1,
        "acclaim": col("rating") - _RATING_MIDPOINT,
        "unrated": isnull("rating"),
        "new_release": col("days_out") < 21,
        "fading": col("days_out").between(35, 120),
    }
    features = {
        name: baseline * feature.cast("double")
        for name, feature in film_features.items()
    }
    scored = fit_and_score(
        examples, features, LINEAR_REGRESSION, ["showtime_id"], fallback=0.0
    )
    return scored.select(
        "showtime_id", greatest("score", lit(0.0)).alias("predicted_tickets")
    )


def rating_estimates(
    films: DataFrame, film_actors: DataFrame, film_category: DataFrame, since: datetime
) -> DataFrame:
    """Estimate a rating for each film that was added at or after `since` or has no valid rating.

    The model uses the ratings of older films with the same actors and genres.
    """
    label = when(
        col("created_at") < timestamp_ntz_literal(since), _valid_rating()
    ).alias("label")
    examples = spill(
        deduplicate_snapshot(films, FILMS).select(
            "film_id", label, assign_fold("film_id")
        )
    )
    mean = mean_label(examples, _RATING_MIDPOINT)

    def average_target_encoding(
        bridge: DataFrame, key: str, output_col: str, prior_rows: float
    ) -> DataFrame:
        joined = lookup_join(
            bridge.select("film_id", key).dropna().distinct(), examples, "film_id"
        )
        return (
            with_target_encoding(joined, [key], mean, prior_rows)
            .groupBy("film_id")
            .agg(avg(f"{key}_effect").alias(output_col))
        )

    categories = deduplicate_snapshot(film_category, FILM_CATEGORY)
    cast_effects = average_target_encoding(
        film_actors, "actor_id", "cast", prior_rows=2
    )
    genre_effects = average_target_encoding(
        categories, "category_name", "genres", prior_rows=50
    )
    encoded = examples.join(cast_effects, "film_id", "left").join(
        genre_effects, "film_id", "left"
    )
    features = {"cast_effect": col("cast"), "genre_effect": col("genres")}
    scored = fit_and_score(
        encoded, features, LINEAR_REGRESSION, ["film_id"], _RATING_MIDPOINT
    )
    clamped_score = clamp(col("score"), LOWEST_RATING, HIGHEST_RATING)
    return scored.select("film_id", clamped_score.alias("estimated_rating"))
