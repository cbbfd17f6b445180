"""Load and validation queries over a folder of tables. Loads write to a copy in scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit

from reelhouse.changes.replay import decode_changes
from reelhouse.functions import text
from reelhouse.loading import inserts, pricing
from reelhouse.loading.conform import conform
from reelhouse.loading.uploads import CONVERTED_COLUMNS, UPLOAD_FIELDS, OrderStore
from reelhouse.schema import BIGINT, CUSTOMERS, FILM_ACTORS
from reelhouse.sources.feed import is_insert
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import new_scratch_path

GUEST_LOAD_TIME = datetime(2026, 1, 1)


def conform_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each uploaded line to the declared types and list its invalid columns.

    Malformed, invalid or out-of-range values and text over the column's length limit become null,
    and their columns are listed in `faults`. Invalid values never fail the job.
    """
    conformed_df = conform(ParquetFolder(spark, folder)["order_uploads"], UPLOAD_FIELDS)
    return conformed_df.select("line_id", *CONVERTED_COLUMNS, "faults", "valid")


def load_order_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded lines into the orders table and return the outcome of each line.

    A missing price defaults to the list price, and a missing order time to `received_at`. Valid
    lines are 'loaded' with consecutive new keys; the rest are quarantined with their raw values.
    """
    tables = ParquetFolder(spark, folder)
    order_store = OrderStore(spark, new_scratch_path(spark, "order-book"))
    order_store.start_from(tables["ticket_orders"])
    order_store.load(*tables.tables("order_uploads", "customers", "showtimes", "films"))
    return order_store.outcomes()


def append_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Append guests from the uploaded lines to the customers table and return the table.

    Each line without a `customer_id` creates a customer. Keys are assigned in line order, starting
    after the existing maximum. `line_id` is null for pre-existing rows.
    """
    tables = ParquetFolder(spark, folder)
    table_path = new_scratch_path(spark, "customers")
    null_line_id = lit(None).cast(BIGINT).alias("line_id")
    tables["customers"].select(*CUSTOMERS.columns, null_line_id).write.parquet(
        table_path
    )
    guest_lines = tables["order_uploads"].where(isnull("customer_id"))
    guest_details = guest_lines.select("line_id", "full_name", "email", "phone_number")
    inserts.append_with_defaults(
        table_path, guest_details, CUSTOMERS, "line_id", GUEST_LOAD_TIME
    )
    return spark.read.parquet(table_path)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new film credits from the change feed into `film_actors` and return the table.

    Existing (film, actor) pairs are unchanged. `added` flags the inserted rows.
    """
    tables = ParquetFolder(spark, folder)
    table_path = new_scratch_path(spark, "film-actors")
    existing_df = tables["film_actors"].select(
        *FILM_ACTORS.columns, lit(False).alias("added")
    )
    existing_df.write.parquet(table_path)
    credit_inserts = decode_changes(
        tables["change_feed"].where(is_insert()), FILM_ACTORS
    )
    incoming_df = credit_inserts.withColumn("added", lit(True))
    inserts.insert_if_absent(
        table_path, incoming_df, FILM_ACTORS.key, "lsn", "extracted_at"
    )
    return spark.read.parquet(table_path)


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the amount charged for each order with its total at the film's current price.

    No order is dropped: price and difference are null where the showtime, film or price is unknown.
    """
    tables = ParquetFolder(spark, folder)
    return pricing.price_orders(
        tables["ticket_orders"], tables["showtimes"], tables["films"]
    )


def normalize_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the phone number of each uploaded line to the digits that would be stored.

    Digits in any Unicode script are preserved. `truncated` flags numbers longer than 15 digits.
    """
    phone = col("phone_number")
    is_too_long = length(text.extract_digits(phone)) > text.MAX_PHONE_DIGITS
    return ParquetFolder(spark, folder)["order_uploads"].select(
        "line_id",
        phone,
        text.normalize_phone(phone).alias("phone_digits"),
        is_too_long.eqNullSafe(True).alias("truncated"),
    )
