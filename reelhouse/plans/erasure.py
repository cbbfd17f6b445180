"""Erase deleted customers' contact details from the storage layers that would retain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform_values, when

from reelhouse.changes.replay import deciding_changes
from reelhouse.operators.frames import union_with_label
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import (
    BIGINT,
    CHANGE_FEED_SCHEMA,
    CUSTOMERS,
    ORDER_UPLOADS_SCHEMA,
    TEXT,
)
from reelhouse.sources.feed import (
    decode_payload,
    is_delete,
    json_object,
    filter_by_tables,
    with_payload_map,
)
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.scratch import delete_spilled_tables, spill
from reelhouse.storage.tables import AtomicTable

CONTACT_COLUMNS = ("full_name", "email", "phone_number")


def _flag_deleted_customers(
    df: DataFrame, key: Column, deleted_df: DataFrame
) -> DataFrame:
    """Add `customer` (`key` as a string) and an `erased` flag for customers in `deleted_df`."""
    flags_df = deleted_df.withColumn("erased", lit(True))
    flagged_df = lookup_join(
        df.withColumn("customer", key.cast(TEXT)), flags_df, "customer", "left"
    )
    return flagged_df.fillna({"erased": False})


def _redact_contacts(df: DataFrame, deleted_df: DataFrame) -> DataFrame:
    redacted = {name: when(~col("erased"), col(name)) for name in CONTACT_COLUMNS}
    return (
        _flag_deleted_customers(df, col("customer_id"), deleted_df)
        .withColumns(redacted)
        .select(df.columns)
    )


def _without_sent_contacts(feed: DataFrame, deleted_df: DataFrame) -> DataFrame:
    """Redact deleted customers' payloads. Malformed ones may hold PII, so are nulled entirely."""
    customer_key = when(col("table_name") == CUSTOMERS.name, col("row_key"))
    flagged_df = _flag_deleted_customers(
        feed, customer_key, deleted_df
    ).withColumnRenamed("payload", "raw")
    is_erased = col("erased")
    parsed_df = with_payload_map(
        flagged_df.withColumn("payload", when(is_erased, col("raw")))
    )
    redacted_map = transform_values(
        "sent", lambda name, value: when(~name.isin(*CONTACT_COLUMNS), value)
    )
    payload = when(is_erased, json_object(redacted_map)).otherwise(col("raw"))
    return parsed_df.withColumn("payload", payload).select(feed.columns)


class CustomerDataStores:
    """The warehouse layers that store customer data: snapshot, change feed and landed uploads."""

    def __init__(self, spark: SparkSession, snapshots: str, log: str, uploads: str):
        self.snapshots = ParquetFolder(spark, snapshots)
        self.log = AtomicTable(spark, log, CHANGE_FEED_SCHEMA)
        self.uploads = AtomicTable(spark, uploads, ORDER_UPLOADS_SCHEMA)

    def deleted_customers(self) -> DataFrame:
        """Return the keys whose latest change is a delete. Reinserted customers are excluded."""
        latest_df = deciding_changes(
            filter_by_tables(self.log.read(), CUSTOMERS.name), ["row_key"]
        )
        return latest_df.where(is_delete()).select(col("row_key").alias("customer"))

    def erase_deleted(self) -> None:
        """Null deleted customers' contact details in all layers. Safe to rerun if interrupted."""
        deleted_df = spill(self.deleted_customers())
        # Each layer retains its previous version for readers, so a second pass overwrites that too.
        for _ in range(2):
            customers_df = _redact_contacts(self.snapshots[CUSTOMERS.name], deleted_df)
            self.snapshots.overwrite(CUSTOMERS.name, customers_df)
            self.uploads.replace(_redact_contacts(self.uploads.read(), deleted_df))
            self.log.replace(_without_sent_contacts(self.log.read(), deleted_df))
        delete_spilled_tables(deleted_df)

    def contact_details(self) -> DataFrame:
        """Return every stored row's contact details, flagging customers subject to erasure."""
        deleted_df = self.deleted_customers()

        def select_contacts(df: DataFrame, key: str, position: Column) -> DataFrame:
            return _flag_deleted_customers(df, col(key), deleted_df).select(
                col("customer").alias("row_key"),
                position.cast(BIGINT).alias("position"),
                *CONTACT_COLUMNS,
                "erased",
            )

        changes_df = filter_by_tables(self.log.read(), CUSTOMERS.name)
        decoded_df = decode_payload(changes_df, CUSTOMERS.pick(*CONTACT_COLUMNS))
        layers = {
            "snapshot": select_contacts(
                self.snapshots[CUSTOMERS.name], "customer_id", lit(None)
            ),
            "log": select_contacts(decoded_df, "row_key", col("lsn")),
            "uploads": select_contacts(
                self.uploads.read(), "customer_id", col("line_id")
            ),
        }
        return union_with_label(layers, "layer")
