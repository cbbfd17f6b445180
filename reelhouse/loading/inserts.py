"""Idempotent appends to Parquet tables. Rerunning an append does not create duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.operators.dedupe import first_per_key
from reelhouse.operators.sequences import number_rows
from reelhouse.schema import TableSpec
from reelhouse.storage.scratch import spill


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`."""
    return df.join(existing_df.select(*key).distinct(), list(key), "left_anti")


def assign_surrogate_keys(
    df: DataFrame, existing_df: DataFrame, key: str, order: str
) -> DataFrame:
    """Assign consecutive keys after the existing maximum, sorted by the unique column `order`."""
    max_key = existing_df.agg(F.max(key)).first()[0]
    return number_rows(df, order, key, start=1 if max_key is None else max_key + 1)


def add_default_columns(
    df: DataFrame, spec: TableSpec, load_time: datetime
) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    defaults = {
        field.name: (
            timestamp_ntz_literal(load_time)
            if field.defaults_to_now
            else lit(None).cast(field.type)
        )
        for field in spec.fields
        if field.name not in df.columns
    }
    return df.withColumns(defaults)


def append_with_defaults(
    table_path: str,
    df: DataFrame,
    spec: TableSpec,
    line_id_col: str,
    load_time: datetime,
) -> None:
    """Append `df` to the Parquet table at `table_path` with surrogate keys and default values.

    `line_id_col` holds a unique number for each incoming row. It determines the key order and is
    stored in the table so that a rerun can skip rows that are already loaded.
    """
    existing_df = df.sparkSession.read.parquet(table_path)
    (key,) = spec.key
    new_df = spill(filter_new_rows(df, existing_df, [line_id_col]))
    output_df = add_default_columns(
        assign_surrogate_keys(new_df, existing_df, key, line_id_col), spec, load_time
    )
    output_df.select(existing_df.columns).write.mode("append").parquet(table_path)


def insert_if_absent(
    table_path: str, df: DataFrame, key: Sequence[str], *order: Column | str
) -> None:
    """Append the first row, by `order`, for each new non-null key. Existing rows are unchanged."""
    existing_df = df.sparkSession.read.parquet(table_path)
    deduplicated_df = first_per_key(df.dropna(subset=list(key)), key, *order)
    new_df = filter_new_rows(deduplicated_df, existing_df, key)
    new_df.select(existing_df.columns).write.mode("append").parquet(table_path)
