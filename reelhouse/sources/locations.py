"""Factory that selects a table store implementation from a location string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelhouse.sources.base import TableStore
from reelhouse.sources.folder import ParquetFolder
from reelhouse.sources.jdbc import DEFAULT_READERS, JdbcDatabase


def open_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> TableStore:
    """Return a `JdbcDatabase` with JDBC `options` for a `jdbc:` URL, otherwise a `ParquetFolder`."""
    if not location.startswith("jdbc:"):
        return ParquetFolder(spark, location)
    options = dict(options or {})
    num_partitions = int(options.pop("numPartitions", DEFAULT_READERS))
    return JdbcDatabase(spark, location, options, num_partitions)
