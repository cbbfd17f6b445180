"""Common interface for table stores, such as databases and Parquet folders."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


class IncompleteTableError(ValueError):
    """Raised when a table exists but is incomplete."""


class MissingColumnsError(IncompleteTableError):
    """Raised when a table is missing columns declared in its schema."""


class TableStore(Protocol):
    """A store of named tables that can be read and overwritten."""

    spark: SparkSession

    def location(self, table: str) -> str:
        """Return an identifier that matches across stores only for the same physical table."""

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the full table with exactly the columns and types in `schema`."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite one table without affecting the others."""


def conform_to_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`, matching source names case-insensitively."""
    columns = {name.lower(): name for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in columns]
    if missing:
        raise MissingColumnsError(
            f"table {table} lacks declared columns: {', '.join(missing)}"
        )
    return df.select(
        *(
            col(columns[field.name.lower()]).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
