"""Schema evolution for the change logs: columns added automatically for new source fields.

These fields have no declared type, and the source may change it, so each value is stored as a
struct of `kind` (its JSON type) and `value` (the content of a string, otherwise its JSON text).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_keys,
    struct,
    try_element_at,
    when,
)

from reelhouse.schema import TEXT, TableSpec, struct_of
from reelhouse.sources.feed import json_content, json_kind
from reelhouse.storage import files

ADDED_COLUMN_TYPE = struct_of(kind=TEXT, value=TEXT)


def to_column_name(field: str) -> str:
    """Return a collision-safe column name. Spark ignores case, and a field may be named `lsn`."""
    sanitized = re.sub("[^a-z0-9]+", "_", field.lower())[:40]
    return f"{sanitized}__{sha256(field.encode()).hexdigest()[:16]}"


class AddedColumnRegistry:
    """Registry of added columns, stored as one small file per table and field."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def fields(self, table: str) -> list[str]:
        """Return the original source names of the fields registered for a table."""
        folder = f"{self._path}/{table}"
        entries = files.glob_names(self._spark, folder, "*")
        source_fields = {
            entry: files.read_text(self._spark, f"{folder}/{entry}")
            for entry in entries
        }
        # An interruption can leave a partial entry, but only for a batch that will be replayed.
        return sorted(
            field
            for entry, field in source_fields.items()
            if to_column_name(field) == entry
        )

    def take_up(
        self, batch_df: DataFrame, specs: Mapping[str, TableSpec]
    ) -> dict[str, Column]:
        """Register the undeclared fields in a batch's `sent` maps and return their columns."""
        tables_by_field = defaultdict(list)
        fields_df = batch_df.select("table_name", explode(map_keys("sent"))).distinct()
        for table, field in fields_df.collect():
            if field not in specs[table].columns:
                tables_by_field[field].append(table)
        registered_fields = {table: self.fields(table) for table in specs}
        columns = {}
        for field, tables in tables_by_field.items():
            for table in (
                table for table in tables if field not in registered_fields[table]
            ):
                files.write_text(
                    self._spark, f"{self._path}/{table}/{to_column_name(field)}", field
                )
            value = try_element_at("sent", lit(field))
            value_struct = struct(
                json_kind(value).alias("kind"), json_content(value).alias("value")
            )
            is_present = col("table_name").isin(tables) & value.isNotNull()
            columns[to_column_name(field)] = when(is_present, value_struct)
        return columns
