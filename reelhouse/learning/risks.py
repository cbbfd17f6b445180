"""Order cancellation and customer churn risk models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from reelhouse.analytics.sales import current_showtimes, valid_purchases
from reelhouse.functions.times import timestamp_ntz_literal, seconds_between
from reelhouse.learning.fitting import (
    LOGISTIC_REGRESSION,
    fit_and_score,
    assign_fold,
    log_count,
    mean_label,
    with_target_encoding,
)
from reelhouse.operators.dedupe import deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import CANCELLED, PAID, TICKET_ORDERS
from reelhouse.storage.scratch import spill

_DEFAULT_PROBABILITY = 0.5


def predict_cancellation_risk(
    orders: DataFrame, showtimes: DataFrame, since: datetime
) -> DataFrame:
    """Predict the cancellation probability of each order placed at or after `since`.

    The model is trained on earlier paid or cancelled orders, using booking lead time, ticket count
    and the customer's cancellation history as features.
    """
    status = col("payment_status")
    is_past = col("order_time") < timestamp_ntz_literal(since)
    label = when(
        is_past & status.isin(PAID, CANCELLED), (status == CANCELLED).cast("double")
    )
    labelled = deduplicate_snapshot(orders.withColumn("label", label), TICKET_ORDERS)
    eligible_orders = labelled.where(isnotnull("label") | ~is_past)
    lead_hours = (
        seconds_between(col("order_time"), col("show_time")).cast("double") / 3600
    )
    examples = spill(
        lookup_join(
            eligible_orders, current_showtimes(showtimes), "showtime_id", "left"
        ).select(
            "order_id",
            "customer_id",
            "number_of_tickets",
            lead_hours.alias("lead_hours"),
            "label",
            assign_fold("order_id"),
        )
    )
    base_rate = mean_label(examples, _DEFAULT_PROBABILITY)
    examples = with_target_encoding(examples, ["customer_id"], base_rate, prior_rows=8)
    features = {
        "lead": log_count(col("lead_hours")),
        "lead_unknown": isnull("lead_hours").cast("int"),
        "party": log_count(col("number_of_tickets")),
        "record": log(base_rate + col("customer_id_effect") + 0.001),
    }
    scored = fit_and_score(
        examples, features, LOGISTIC_REGRESSION, ["order_id"], _DEFAULT_PROBABILITY
    )
    return scored.withColumnRenamed("score", "risk")


def predict_churn_risk(orders: DataFrame, today: date, months: int = 3) -> DataFrame:
    """Predict each existing customer's probability of no purchase in the `months` from `today`.

    The model is trained on features as of `months` earlier, where the outcome is known, and applied
    to features as of `today`. Orders on or after `today` are excluded.
    """
    order_date = col("order_time").cast("date")
    as_of = col("as_of")
    order_age_days = when(order_date < as_of, datediff(as_of, order_date))
    examples = (
        valid_purchases(orders)
        .where(order_date < lit(today))
        .withColumn(
            "as_of", explode(array(add_months(lit(today), -months), lit(today)))
        )
        .groupBy("customer_id", "as_of")
        .agg(
            count(order_age_days).alias("past_orders"),
            F.min(order_age_days).alias("days_idle"),
            F.max(order_age_days).alias("days_known"),
            count_if(order_age_days <= 30).alias("last_month"),
            count_if(order_age_days <= 90).alias("last_quarter"),
            when(as_of < lit(today), every(order_date < as_of).cast("double")).alias(
                "label"
            ),
        )
        .where(col("past_orders") > 0)
    )
    history_cols = (
        "past_orders",
        "days_idle",
        "days_known",
        "last_month",
        "last_quarter",
    )
    features = {f"log_{name}": log_count(col(name)) for name in history_cols}
    passthrough_cols = ["customer_id", "past_orders"]
    scored = fit_and_score(
        examples, features, LOGISTIC_REGRESSION, passthrough_cols, _DEFAULT_PROBABILITY
    )
    return scored.withColumnRenamed("score", "risk")
