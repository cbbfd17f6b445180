"""Historical and point-in-time reports built from the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from reelhouse.analytics.sales import current_paid_sales
from reelhouse.changes.replay import get_table_changes
from reelhouse.functions.amounts import exact_mean, to_money, money_sum
from reelhouse.functions.text import first_flag_name
from reelhouse.functions.times import month_start, seconds_between
from reelhouse.operators.asof import asof_join
from reelhouse.operators.dedupe import last_per_key
from reelhouse.operators.sequences import (
    SkewSafeWindow,
    following,
    previous,
    running_sum,
)
from reelhouse.schema import FILMS, PAID, TICKET_ORDERS, TIMESTAMP, TableSpec
from reelhouse.sources.feed import is_delete
from reelhouse.storage.scratch import spill


def version_history(
    feed: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_columns`, with a validity period for each version.

    An update that changes no tracked column creates no version. A delete closes the current one.
    """
    changes = spill(
        get_table_changes(feed, spec.only(*tracked_columns)).drop("extracted_at")
    )
    tracked_values = when(~is_delete(), struct(*tracked_columns))
    version_number = running_sum((~is_delete()).cast("int"))
    return (
        SkewSafeWindow.of(changes, spec.key, ["lsn"])
        .scan(before=previous(tracked_values))
        .where(~tracked_values.eqNullSafe(col("before")))
        .scan(version=version_number, valid_to=following(col("changed_at")))
        .where(~is_delete())
        .rows()
        .select(
            *spec.key,
            "version",
            *tracked_columns,
            col("lsn").alias("from_lsn"),
            col("changed_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count payment status transitions and compute the mean time spent in the previous status."""
    status = coalesce("payment_status", lit("(none)"))
    state = when(is_delete(), "(deleted)").otherwise(status).alias("to_state")
    changes = get_table_changes(feed, TICKET_ORDERS.only("payment_status"))
    states = spill(changes.select("order_id", "lsn", "changed_at", state))
    transitions = (
        SkewSafeWindow.of(states, ["order_id"], ["lsn"])
        .scan(from_state=previous(col("to_state")))
        .where(~col("to_state").eqNullSafe(col("from_state")))
        .scan(moved_before=previous(col("changed_at")))
        .rows()
    )
    elapsed_seconds = seconds_between(col("moved_before"), col("changed_at"))
    return (
        transitions.fillna({"from_state": "(new)"})
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("moves"), exact_mean(elapsed_seconds).alias("mean_seconds")
        )
    )


def price_audit(orders: DataFrame, showtimes: DataFrame, feed: DataFrame) -> DataFrame:
    """Check each paid order's total against its film's ticket price as of the order time."""
    sales = current_paid_sales(orders, showtimes, how="left").select(
        "order_id", "film_id", "order_time", "number_of_tickets", "total_price"
    )
    prices = get_table_changes(feed, FILMS.only("price")).select(
        "film_id",
        "lsn",
        "changed_at",
        when(~is_delete(), col("price")).alias("price_then"),
    )
    sales_with_prices = asof_join(
        spill(sales),
        spill(prices),
        ["film_id"],
        "order_time",
        "changed_at",
        prefer="lsn",
    )
    diff = to_money(col("total_price") - col("number_of_tickets") * col("price_then"))
    verdict = first_flag_name(
        {"match": diff == 0, "over": diff > 0, "under": diff < 0}, "unknown"
    )
    return sales_with_prices.select(
        "order_id",
        "film_id",
        "price_then",
        diff.alias("difference"),
        verdict.alias("verdict"),
    )


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """Compute monthly revenue as of each month-end close, using only changes extracted by then.

    To avoid replaying the log per close, each order state is assigned the interval of closes at
    which it was current. States are aggregated by interval, and only the totals are exploded into
    one row per close.
    """
    changes = get_table_changes(
        feed, TICKET_ORDERS.only("total_price", "order_time", "payment_status")
    )
    states = changes.select(
        "order_id",
        "lsn",
        add_months(month_start(col("extracted_at")).cast("date"), 1).alias(
            "known_from"
        ),
        (~is_delete() & col("payment_status").eqNullSafe(PAID)).alias("counts"),
        month_start(col("order_time")).alias("revenue_month"),
        "total_price",
    )
    # One row per order and month keeps window partitions small, even for frequently updated orders.
    order_window = Window.partitionBy("order_id").orderBy("known_from")
    latest_state = F.max(struct("lsn", "counts", "revenue_month", "total_price")).over(
        order_window
    )
    known_until = lead("known_from").over(order_window)
    interval_totals = spill(
        last_per_key(states, ["order_id", "known_from"], "lsn")
        .select(
            "known_from", known_until.alias("known_until"), latest_state.alias("known")
        )
        .groupBy("known_from", "known_until", "known.counts", "known.revenue_month")
        .agg(count("*").alias("orders"), F.sum("known.total_price").alias("revenue"))
    )
    close_dates = interval_totals.agg(collect_set("known_from")).scalar()
    close_date = col("close")
    return (
        interval_totals.where("counts")
        .withColumn("closes", close_dates)
        .withColumn("close", explode("closes"))
        .where(close_date >= col("known_from"))
        .where(isnull("known_until") | (close_date < col("known_until")))
        .groupBy(close_date.cast(TIMESTAMP).alias("as_of"), "revenue_month")
        .agg(
            F.sum("orders").alias("paid_orders"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
