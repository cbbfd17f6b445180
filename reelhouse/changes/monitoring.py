"""CDC health metrics: lag, out-of-order delivery, duplicates, missing changes and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    min_by,
    when,
    zip_with,
)

from reelhouse.changes.replay import ROW_KEY_COLUMNS, deduplicate_changes
from reelhouse.functions.amounts import exact_mean
from reelhouse.functions.text import concat_flag_names
from reelhouse.functions.times import seconds_between
from reelhouse.operators.frames import sketch_group
from reelhouse.operators.sequences import SkewSafeWindow, previous, running_min
from reelhouse.schema import TABLES, TableSpec
from reelhouse.sources.feed import (
    DELETE,
    INSERT,
    UPDATE,
    case_by_table,
    decode_tables,
    is_delete,
    is_insert,
    is_late,
    filter_by_tables,
    payload_fields,
)
from reelhouse.storage.scratch import spill

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _lag_seconds() -> Column:
    return seconds_between(col("changed_at"), col("extracted_at"))


def replication_lag(feed: DataFrame) -> DataFrame:
    """Compute lag and redelivered, late and out-of-order counts per table and change date.

    A change counts towards `overtaken_changes` if a later change to its table was delivered first.
    """
    # Bitwise NOT reverses the LSN order and, unlike negation, cannot overflow.
    changes = feed.groupBy("table_name", bitwise_not("lsn").alias("newest_first")).agg(
        min_by("changed_at", "extracted_at").alias("changed_at"),
        F.min("extracted_at").alias("extracted_at"),
        (count("*") - 1).alias("redeliveries"),
    )
    return (
        SkewSafeWindow.of(spill(changes), ["table_name"], ["newest_first"])
        .scan(earliest_since=running_min(col("extracted_at")))
        .rows()
        .groupBy("table_name", col("changed_at").cast("date").alias("change_date"))
        .agg(
            count("*").alias("changes"),
            F.sum("redeliveries").alias("redeliveries"),
            count_if(is_late()).alias("late_changes"),
            count_if(col("earliest_since") < col("extracted_at")).alias(
                "overtaken_changes"
            ),
            exact_mean(_lag_seconds()).alias("mean_lag_seconds"),
            F.max(_lag_seconds()).cast("double").alias("max_lag_seconds"),
        )
    )


def lag_quantiles(feed: DataFrame, sketch_size: int = 8_000) -> DataFrame:
    """Estimate delivery lag quantiles per table, with a rank error of about 3 / `sketch_size`."""
    sketch = kll_sketch_agg_double(_lag_seconds().cast("double"), sketch_size)
    estimates = (
        kll_sketch_get_quantile_double("lags", lit(quantile)).alias(name)
        for name, quantile in LAG_QUANTILES.items()
    )
    return (
        feed.groupBy("table_name", sketch_group())
        .agg(count("*").alias("rows"), sketch.alias("lags"))
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_double("lags", sketch_size).alias("lags"),
        )
        .select("table_name", "row_count", *estimates)
    )


def log_gaps(feed: DataFrame) -> DataFrame:
    """Find invalid operation sequences, which indicate a change missing from the log.

    A row must be inserted before it is updated or deleted, and deleted before it is inserted again.
    The missing change lies between `after_lsn` (the row's previous change, if any) and `lsn`.
    """
    changes = deduplicate_changes(filter_by_tables(feed, *TABLES)).select(
        "table_name", "row_key", "lsn", "op", "changed_at"
    )
    row_existed = col("existed").eqNullSafe(True)
    missing_op = when(row_existed, DELETE).otherwise(INSERT)
    return (
        SkewSafeWindow.of(spill(changes), ROW_KEY_COLUMNS, ["lsn"])
        .scan(after_lsn=previous(col("lsn")), existed=previous(~is_delete()))
        .where(row_existed == is_insert())
        .rows()
        .select(*changes.columns, "after_lsn", missing_op.alias("missing_op"))
    )


def update_churn(feed: DataFrame) -> DataFrame:
    """Count updates per table and set of changed columns, which is null for no-op updates.

    Each update is compared with its row's previous decodable change, and is excluded if that
    change is a delete or does not exist.
    """
    specs = list(TABLES.values())

    def build_value_array(spec: TableSpec) -> Column:
        return array(*(col(name).cast("string") for name in spec.columns))

    def get_changed_columns(spec: TableSpec) -> Column:
        return concat_flag_names(
            {name: get("unequal", i) for i, name in enumerate(spec.columns)}
        )

    after_image = when(~is_delete(), case_by_table(specs, build_value_array)).alias(
        "now"
    )
    decoded = decode_tables(feed, specs).where("readable")
    deliveries = decoded.select(
        *ROW_KEY_COLUMNS, "lsn", "op", "extracted_at", after_image
    )
    changes = deduplicate_changes(deliveries).drop("extracted_at")
    return (
        SkewSafeWindow.of(spill(changes), ROW_KEY_COLUMNS, ["lsn"])
        .scan(before=previous(col("now")))
        .where((col("op") == UPDATE) & isnotnull("before"))
        .rows()
        .withColumn(
            "unequal", zip_with("now", "before", lambda new, old: ~new.eqNullSafe(old))
        )
        .groupBy("table_name", "unequal")
        .count()
        .select("table_name", case_by_table(specs, get_changed_columns), "count")
        .toDF("table_name", "changed_columns", "updates")
    )


def schema_drift(feed: DataFrame) -> DataFrame:
    """Profile each top-level payload field and flag whether its table's schema declares it."""
    declared = [
        f"{name}.{column}" for name, spec in TABLES.items() for column in spec.columns
    ]
    return (
        payload_fields(filter_by_tables(feed, *TABLES).where(~is_delete()))
        .groupBy("table_name", "field")
        .agg(
            concat_ws(".", "table_name", "field").isin(declared).alias("declared"),
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
    )
