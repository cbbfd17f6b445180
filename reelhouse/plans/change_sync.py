"""The minutely job: append CDC events from both databases to the nine typed change logs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from reelhouse.schema import DATABASES, TABLES_BY_DATABASE
from reelhouse.sources.feed import stream_feed
from reelhouse.streaming.change_log import ChangeLog
from reelhouse.streaming.job import DEFAULT_TRIGGER_INTERVAL
from reelhouse.streaming.log_files import extract_date


def start_change_sync(
    spark: SparkSession,
    feed_path: str,
    target_path: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    databases: Iterable[str] = DATABASES,
    follow_columns: bool = False,
) -> list[StreamingQuery]:
    """Start one streaming query per database. If `every` is None, each stops once caught up.

    Each query has its own checkpoint, so one database can fail or lag without blocking the other.
    Rows from tables that a database does not publish, such as heartbeats, are dropped.
    `follow_columns` enables schema evolution: undeclared fields become columns of the table's log.
    """

    def start_query(database: str) -> StreamingQuery:
        changes_df = stream_feed(spark, feed_path).where(col("source_db") == database)
        log = ChangeLog(
            spark, target_path, TABLES_BY_DATABASE[database], follow_columns
        )
        return log.follow(changes_df, every, position=database)

    return [start_query(database) for database in databases]


def summarize_logs(log: ChangeLog) -> DataFrame:
    """Return change log control totals per table and operation."""
    return (
        log.deliveries()
        .groupBy("table_name", "op")
        .agg(
            count("*").alias("log_rows"),
            count_distinct("lsn").alias("changes"),
            count_if(~col("readable")).alias("unreadable_rows"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
        )
    )


def summarize_days(log: ChangeLog, run_date: date) -> DataFrame:
    """Return change log control totals and file counts per table and extraction date."""
    by_day = log.deliveries().groupBy(
        "table_name", extract_date().alias("extract_date")
    )
    totals_df = by_day.agg(
        (extract_date() < lit(run_date)).alias("closed"),
        count("*").alias("log_rows"),
        count_distinct("lsn").alias("changes"),
        F.max("lsn").alias("last_lsn"),
    )
    # Count files separately: combined with the distinct LSN count, each file path would be
    # buffered and shuffled once per change.
    file_counts_df = by_day.agg(count_distinct("file")).toDF("_table", "_date", "files")
    join_condition = expr("table_name = _table AND extract_date <=> _date")
    return totals_df.join(file_counts_df, join_condition).drop("_table", "_date")


def summarize_added_columns(log: ChangeLog) -> DataFrame:
    """Return the distinct values of added columns per delivery, as either text or JSON."""
    is_text = col("kind").isin("string", "boolean")
    value = col("value")
    key_columns = ("table_name", "lsn", "extracted_at", "field")
    return (
        log.added_values()
        .groupBy(*key_columns, "kind", value)
        .agg(count("*").alias("copies"))
        .select(
            *key_columns,
            "copies",
            when(is_text, value).alias("text_value"),
            when(~is_text, value).alias("json_value"),
        )
    )
