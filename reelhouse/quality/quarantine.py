"""Quarantine invalid orders with a rejection reason instead of blocking the whole load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from reelhouse.functions.text import first_flag_name
from reelhouse.operators.frames import cached
from reelhouse.operators.joins import flag_orphans
from reelhouse.quality.rules import VALID_STATUS
from reelhouse.storage.tables import overwrite_tables

CLEAN = "clean"
QUARANTINE = "quarantine"


def flag_orphan_orders(
    orders: DataFrame, customers: DataFrame, showtimes: DataFrame
) -> DataFrame:
    """Add the orphan flags required by `order_violation_conditions`."""
    flagged = flag_orphans(orders, customers, "customer_id", "unknown_customer")
    return flag_orphans(flagged, showtimes, "showtime_id", "unknown_showtime")


def order_violation_conditions() -> dict[str, Column]:
    """Return violation conditions for the ticket database's order constraints, by priority."""
    return {
        "bad_status": VALID_STATUS.broken(),
        "unknown_customer": col("unknown_customer"),
        "unknown_showtime": col("unknown_showtime"),
    }


def _flag_duplicates(orders: DataFrame) -> DataFrame:
    """Add a `duplicate` flag that is false for exactly one row per order, the latest extracted.

    Rows are ranked within each input partition, then only the top rows are ranked globally. Rows
    already flagged stay grouped by input partition, so no task receives all rows of a skewed key.
    """

    def is_duplicate_within(*partition_columns: Column | str) -> Column:
        latest_first = Window.partitionBy("order_id", *partition_columns).orderBy(
            desc("extracted_at")
        )
        return row_number().over(latest_first) > 1

    is_duplicate = col("duplicate")
    return (
        orders.withColumn("_heat", spark_partition_id())
        .withColumn("duplicate", is_duplicate_within("_heat"))
        .withColumn(
            "duplicate",
            is_duplicate | is_duplicate_within(when(is_duplicate, col("_heat"))),
        )
        .drop("_heat")
    )


def label_orders(
    orders: DataFrame, customers: DataFrame, showtimes: DataFrame
) -> DataFrame:
    """Add an `outcome` to each order row: 'duplicate', its first violation, or 'clean'."""
    flagged = flag_orphan_orders(_flag_duplicates(orders), customers, showtimes)
    outcome = first_flag_name(
        {"duplicate": col("duplicate"), **order_violation_conditions()}, CLEAN
    )
    return flagged.select(*orders.columns, outcome.alias("outcome"))


def quarantine_orders(
    orders: DataFrame, customers: DataFrame, showtimes: DataFrame, target_path: str
) -> dict[str, DataFrame]:
    """Overwrite the `clean` and `quarantine` tables under `target_path` and return them by name."""
    is_clean = col("outcome") == CLEAN
    with cached(label_orders(orders, customers, showtimes)) as labelled:
        outputs = {
            CLEAN: labelled.where(is_clean).drop("outcome"),
            QUARANTINE: labelled.where(~is_clean),
        }
        return overwrite_tables(orders.sparkSession, outputs, target_path)
