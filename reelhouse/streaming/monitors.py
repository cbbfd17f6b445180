"""Streaming volume and data quality metrics for the change feed."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from reelhouse.functions.times import tumbling_window_start
from reelhouse.operators.dedupe import last_per_key
from reelhouse.operators.frames import create_literal_df
from reelhouse.quality.rules import (
    ACCEPTED_VALUES,
    ARRIVAL_RULES,
    NOT_NULL,
    RANGE,
    Rule,
)
from reelhouse.schema import CHANGE_FEED_SCHEMA, Field
from reelhouse.sources.feed import (
    ANY_JSON,
    DELETE,
    INSERT,
    UPDATE,
    decode_payload,
    is_delete,
    is_late,
    json_content,
    json_number,
    filter_by_tables,
)
from reelhouse.storage.tables import IncrementalTable
from reelhouse.streaming.job import StreamJob


class _StreamingAggregationJob(StreamJob):
    """A streaming aggregation by `_KEY`. Each batch stores only the groups that it changed."""

    _KEY: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = self._count(create_literal_df(spark, [], CHANGE_FEED_SCHEMA)).schema
        # Row counts increase monotonically, so the highest count identifies a group's latest version.
        keep_latest = partial(last_per_key, key=self._KEY, order="row_count")
        self._counts = IncrementalTable(spark, f"{path}/counts", schema, keep_latest)

    @abstractmethod
    def _count(self, feed: DataFrame) -> DataFrame:
        """Aggregate the feed. The result must include a `row_count` column."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            self._count(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._counts.add)
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class ChangeVolume(_StreamingAggregationJob):
    """Count feed rows per table and hour of change, with counts per operation and of late rows."""

    _KEY = ("source_db", "table_name", "hour_start")

    def _count(self, feed: DataFrame) -> DataFrame:
        hourly_df = feed.withColumn(
            "hour_start", tumbling_window_start("changed_at", "1 hour")
        )
        return hourly_df.groupBy(*self._KEY).agg(
            count("*").alias("row_count"),
            *(
                count_if(col("op") == op).alias(f"{op}s")
                for op in (INSERT, UPDATE, DELETE)
            ),
            count_if(is_late()).alias("late_rows"),
            F.max("lsn").alias("last_lsn"),
        )


class ArrivalChecks(_StreamingAggregationJob):
    """Count inserts and updates that violate a null or domain rule, per table and extract date.

    Fields are validated as raw JSON values. Casting them to their column's type first would turn a
    rating of 45 into a null and hide it from the range check.
    """

    _KEY = ("table_name", "extract_date")

    def _count(self, feed: DataFrame) -> DataFrame:
        rule_columns = {
            name for rule in chain(*ARRIVAL_RULES.values()) for name in rule.columns
        }
        changes = filter_by_tables(feed, *ARRIVAL_RULES).where(~is_delete())
        return (
            decode_payload(
                changes, [Field(name, ANY_JSON) for name in sorted(rule_columns)]
            )
            .withColumn("extract_date", col("extracted_at").cast("date"))
            .groupBy(*self._KEY)
            .agg(
                count("*").alias("row_count"),
                count_if(~col("readable")).alias("unreadable_rows"),
                count_if(self._breaks(NOT_NULL)).alias("null_rows"),
                count_if(self._breaks(RANGE, ACCEPTED_VALUES)).alias("domain_rows"),
            )
        )

    @staticmethod
    def _breaks(*rule_kinds: str) -> Column:
        def get_raw_value(rule: Rule, column: str) -> Column:
            value = col(column)
            return (
                json_number(value, "double")
                if rule.kind == RANGE
                else json_content(value)
            )

        has_violation = lit(False)
        for table, rules in ARRIVAL_RULES.items():
            for rule in (rule for rule in rules if rule.kind in rule_kinds):
                for column in rule.columns:
                    has_violation |= (col("table_name") == table) & rule.is_faulty(
                        get_raw_value(rule, column)
                    )
        return col("readable") & has_violation
