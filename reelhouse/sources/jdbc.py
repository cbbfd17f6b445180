"""JDBC table store that partitions reads into key ranges with similar row counts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.sources.base import conform_to_schema
from reelhouse.storage.scratch import spill, temporary_scratch

DEFAULT_READERS = 8

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_RANGES_PER_READER = 4


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class JdbcDatabase:
    """A database configured by a URL and Spark JDBC options, such as `user` and `password`.

    Reads are partitioned on the first declared column, which must be an integer and should be
    indexed. `readers` is the maximum number of connections per read or write. Connections do not
    share a transaction, so each key range may reflect a different point in time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = DEFAULT_READERS

    def location(self, table: str) -> str:
        return f"{self.url}#{table}"

    def read(self, table: str, schema: StructType) -> DataFrame:
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table, properties=self._properties()
        )
        conformed_df = conform_to_schema(unpartitioned_df, table, schema)
        predicates = self._predicates(table, schema.names[0])
        if not predicates:
            return conformed_df
        partitioned_df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )
        return conform_to_schema(partitioned_df, table, schema)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, truncating it only after `df` has been fully materialized."""
        with temporary_scratch(self.spark):
            writer = spill(df).write.options(numPartitions=self.readers, truncate=True)
            writer.jdbc(
                self.url, table, mode="overwrite", properties=self._properties()
            )

    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def _predicates(self, table: str, key: str) -> list[str]:
        """Build partition predicates. Every row matches exactly one, even if inserted concurrently."""
        boundaries = self._cuts(table, key)
        if not boundaries:
            return []
        inner = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner,
            f"{key} >= {boundaries[-1]}",
        ]

    def _cuts(self, table: str, key: str) -> list[int]:
        """Compute partition boundaries by querying the key distribution.

        With a uniform stride between the minimum and maximum key, a single outlier would skew
        nearly all rows into one partition.
        """
        boundaries: list[int] = []
        for full_range in (
            self._measure(key, f"FROM {table}") if self.readers > 1 else ()
        ):
            target_rows = full_range.rows / self.readers
            cumulative_rows = 0
            for subrange in self._refine(
                table, key, full_range, target_rows / _RANGES_PER_READER
            ):
                if cumulative_rows >= target_rows * (len(boundaries) + 1):
                    boundaries.append(subrange.low)
                cumulative_rows += subrange.rows
        return boundaries

    def _refine(
        self, table: str, key: str, key_range: _KeyRange, max_rows: float
    ) -> Iterator[_KeyRange]:
        """Split `key_range` into ascending subranges with at most `max_rows` rows or a single key."""
        if key_range.rows <= max_rows or key_range.low == key_range.high:
            yield key_range
            return
        bin_width = max(
            (key_range.high - key_range.low) // (4 * _RANGES_PER_READER * self.readers),
            1,
        )
        histogram_clauses = (
            f"FROM (SELECT {key}, {key} - MOD({key}, {bin_width}) AS key_bin FROM {table} "
            f"WHERE {key} BETWEEN {key_range.low} AND {key_range.high}) binned GROUP BY key_bin"
        )
        for subrange in self._measure(key, histogram_clauses):
            yield from self._refine(table, key, subrange, max_rows)

    def _measure(self, key: str, clauses: str) -> list[_KeyRange]:
        query = (
            f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n {clauses}"
        )
        ranges_df = self.spark.read.jdbc(
            self.url, f"({query}) ranges", properties=self._properties()
        )
        return sorted(
            _KeyRange(*map(int, row)) for row in ranges_df.collect() if row[2]
        )
