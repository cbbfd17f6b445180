"""Detect distribution drift, which row-level rules cannot catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, lit, max_by, struct, try_divide

from reelhouse.functions.times import interval, month_start
from reelhouse.operators.dedupe import count_occurrences, deduplicate_snapshot
from reelhouse.operators.frames import explode_rows
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import TEXT, TICKET_ORDERS
from reelhouse.storage.scratch import spill


def monthly_drift(
    df: DataFrame, time_column: str, features: Mapping[str, Column]
) -> DataFrame:
    """Measure month-over-month distribution drift for each feature.

    `distance` is the total variation distance: the share of rows that would have to change value
    for the two distributions to match. `biggest_mover` is the value whose share changed most; null
    counts as a value. A month is omitted if the previous month has no data.
    """
    feature_rows = explode_rows(
        {"feature": lit(name), "value": value.cast(TEXT)}
        for name, value in features.items()
    )
    values_df = df.dropna(subset=time_column).select(
        month_start(col(time_column)).alias("month"), feature_rows
    )
    month = col("month")
    occurrences = col("copies")
    zero = lit(0)
    current_and_lagged_rows = [
        {"month": month, "now": occurrences, "before": zero},
        {"month": month + interval("1 month"), "now": zero, "before": occurrences},
    ]
    histogram_df = spill(
        count_occurrences(values_df, *values_df.columns)
        .select("feature", "value", explode_rows(current_and_lagged_rows))
        .groupBy("feature", "month", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    monthly_totals_df = (
        histogram_df.groupBy("feature", "month")
        .agg(F.sum("now").alias("row_count"), F.sum("before").alias("rows_before"))
        .where("row_count > 0 AND rows_before > 0")
    )

    def multiply_counts(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # Compare shares over a common denominator so that equal changes tie exactly.
    delta = F.abs(
        multiply_counts("now", "rows_before") - multiply_counts("before", "row_count")
    )
    distance = F.sum(delta).cast("double") / (
        2 * multiply_counts("row_count", "rows_before")
    )
    return (
        lookup_join(histogram_df, monthly_totals_df, ["feature", "month"])
        .groupBy(monthly_totals_df.columns)
        .agg(
            distance.alias("distance"),
            max_by("value", struct(delta, "value")).alias("biggest_mover"),
        )
    )


def order_drift(orders_df: DataFrame) -> DataFrame:
    """Measure monthly drift in payment status, tickets per order, ticket price and order hour."""
    features = {
        "payment_status": col("payment_status"),
        "number_of_tickets": col("number_of_tickets"),
        "ticket_price": floor(try_divide("total_price", "number_of_tickets")),
        "order_hour": hour("order_time"),
    }
    return monthly_drift(
        deduplicate_snapshot(orders_df, TICKET_ORDERS), "order_time", features
    )
