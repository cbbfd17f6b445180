"""Ingestion of bulk order uploads from box offices: land the files, then validate and load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl2

from reelhouse.functions.text import first_flag_name
from reelhouse.loading.conform import conform
from reelhouse.loading.inserts import filter_new_rows, assign_surrogate_keys
from reelhouse.loading.pricing import with_list_price
from reelhouse.quality.quarantine import flag_orphan_orders, order_violation_conditions
from reelhouse.schema import (
    BIGINT,
    CUSTOMERS,
    ORDER_UPLOADS_SCHEMA,
    TEXT,
    TICKET_ORDERS,
    extend_schema,
)
from reelhouse.sources.csv_files import read_csv
from reelhouse.storage.scratch import spill
from reelhouse.storage.tables import AtomicTable, read_or_empty, write_once

LOADED = "loaded"

CONVERTED_COLUMNS = ("number_of_tickets", "total_price", "order_time")
UPLOAD_FIELDS = (
    *CUSTOMERS.pick("full_name", "email"),
    *TICKET_ORDERS.pick("number_of_tickets", "order_time", "payment_status"),
    # The price is optional in uploads; the load derives it from the list price when missing.
    *(field.optional() for field in TICKET_ORDERS.pick("total_price")),
)

_ORDERS_SCHEMA = extend_schema(TICKET_ORDERS.snapshot_schema, line_id=BIGINT)
_QUARANTINE_SCHEMA = extend_schema(ORDER_UPLOADS_SCHEMA, outcome=TEXT)


def land_upload_files(spark: SparkSession, folder: str, target_path: str) -> DataFrame:
    """Write a folder of CSV files to a table, preserving the raw values, and return the table.

    An invalid header in any file rejects the whole batch: the error names the file, and the table
    is left unchanged.
    """
    table = AtomicTable(spark, target_path, ORDER_UPLOADS_SCHEMA)
    table.replace(read_csv(spark, folder, ORDER_UPLOADS_SCHEMA))
    return table.read()


def validate_upload_lines(
    uploads: DataFrame, customers: DataFrame, showtimes: DataFrame, films: DataFrame
) -> DataFrame:
    """Cast, price and validate each line. `outcome` is 'loaded' or the rejection reason."""
    flagged_df = flag_orphan_orders(
        conform(uploads, UPLOAD_FIELDS), customers, showtimes
    )
    (price_field,) = TICKET_ORDERS.pick("total_price")
    list_total = col("list_total").try_cast(price_field.type)
    enriched_df = with_list_price(flagged_df, showtimes, films).withColumns(
        {
            "total_price": coalesce("total_price", list_total),
            "order_time": nvl2("raw.order_time", "order_time", "received_at"),
        }
    )
    rejection_conditions = {
        "bad_value": ~col("valid"),
        **order_violation_conditions(),
        "no_price": isnull("total_price"),
    }
    outcome = first_flag_name(rejection_conditions, LOADED)
    return enriched_df.select(*uploads.columns, "raw", outcome.alias("outcome"))


class OrderStore:
    """An orders table that accepts bulk uploads, with a quarantine table for rejected lines.

    Both tables record the source `line_id` of each row, so a line is processed only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._orders = f"{path}/orders"
        self._quarantine = f"{path}/quarantine"

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the orders table from a snapshot if the table does not exist."""
        write_once(snapshot.withColumn("line_id", lit(None).cast(BIGINT)), self._orders)

    def orders(self) -> DataFrame:
        return read_or_empty(self._spark, self._orders, _ORDERS_SCHEMA)

    def quarantined(self) -> DataFrame:
        return read_or_empty(self._spark, self._quarantine, _QUARANTINE_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return one row per processed line, with its outcome and the resulting order, if any."""
        loaded_df = (
            self.orders().dropna(subset="line_id").withColumn("outcome", lit(LOADED))
        )
        return loaded_df.select(
            "line_id", "outcome", "order_id", *CONVERTED_COLUMNS
        ).unionByName(
            self.quarantined().select("line_id", "outcome"), allowMissingColumns=True
        )

    def load(
        self,
        uploads: DataFrame,
        customers: DataFrame,
        showtimes: DataFrame,
        films: DataFrame,
    ) -> None:
        """Append valid lines as orders, keyed in `line_id` order, and quarantine the rest."""
        new_df = filter_new_rows(uploads, self.outcomes(), ["line_id"])
        validated_df = spill(validate_upload_lines(new_df, customers, showtimes, films))
        is_valid = col("outcome") == LOADED

        keyed_df = assign_surrogate_keys(
            validated_df.where(is_valid), self.orders(), "order_id", "line_id"
        )
        received_at = col("received_at")
        timestamped_df = keyed_df.withColumns(
            {"created_at": received_at, "extracted_at": received_at}
        )
        timestamped_df.select(_ORDERS_SCHEMA.names).write.mode("append").parquet(
            self._orders
        )

        raw_cols = {field.name: col("raw")[field.name] for field in UPLOAD_FIELDS}
        rejected_df = validated_df.where(~is_valid).withColumns(raw_cols)
        rejected_df.select(_QUARANTINE_SCHEMA.names).write.mode("append").parquet(
            self._quarantine
        )
