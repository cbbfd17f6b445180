"""Entry points that train and apply each model on a folder of Parquet tables.

`as_of` is the cutoff between the training data and the rows to score.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.learning import anomalies, forecasts, recommendations, risks, segments
from reelhouse.sources.folder import ParquetFolder


def cancellation_risk(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order placed at or after `as_of`.

    A logistic regression is trained on earlier orders that were paid or cancelled.
    """
    tables = ParquetFolder(spark, folder).tables("ticket_orders", "showtimes")
    return risks.predict_cancellation_risk(*tables, since=as_of)


def customer_lapse_risk(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Predict each customer's probability of no purchase in the three months from the `as_of` date.

    Every customer with a purchase before that date is scored on purchase frequency and recency.
    """
    return risks.predict_churn_risk(
        ParquetFolder(spark, folder)["ticket_orders"], today=as_of.date()
    )


def showtime_demand_forecast(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Forecast paid tickets for each showtime at or after `as_of`.

    The model is trained on earlier showtimes and supports programme and staff planning.
    """
    tables = ParquetFolder(spark, folder).tables("ticket_orders", "showtimes", "films")
    return forecasts.demand_forecast(*tables, since=as_of)


def film_rating_estimates(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Estimate user ratings for films added at or after `as_of` or without a valid rating.

    Estimates are based on the ratings of older films with the same actors and genres.
    """
    tables = ParquetFolder(spark, folder).tables(
        "films", "film_actors", "film_category"
    )
    return forecasts.rating_estimates(*tables, since=as_of)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and monetary value (RFM).

    Segments are numbered from 0 in ascending order of spend.
    """
    return segments.customer_segments(ParquetFolder(spark, folder)["ticket_orders"])


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten films per customer, holding out their latest viewing for evaluation.

    Films in the customer's training history are excluded, and `place` 1 is the top rank. To train
    on all viewings, call `recommendations.recommend` directly.
    """
    tables = ParquetFolder(spark, folder).tables("ticket_orders", "showtimes")
    viewings = recommendations.mark_held_out(recommendations.film_viewings(*tables))
    return recommendations.recommend(viewings.where("NOT held_out").drop("held_out"))


def change_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drops (silences) and spikes (bursts) in each table's change feed volume.

    Return one row per alert with its time range, delivered and expected row counts, and a `score`
    in standard deviations. Expected counts come from each table's baseline and weekly seasonality.
    """
    return anomalies.volume_anomalies(ParquetFolder(spark, folder)["change_feed"])
