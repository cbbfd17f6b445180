"""Deduplicate redelivered changes in a stream, with no limit on how late they arrive."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelhouse.functions.text import checksum
from reelhouse.schema import CHANGE_FEED_SCHEMA, TABLES
from reelhouse.sources.feed import filter_by_tables
from reelhouse.storage.tables import read_or_empty
from reelhouse.streaming.job import StreamJob

# Redeliveries of a change match on every feed column except `extracted_at`.
_CHANGE_DEDUP_COLUMNS = (
    "source_db",
    "table_name",
    "lsn",
    "op",
    "row_key",
    "changed_at",
    "payload",
)


def deduplicate_stream(
    stream: DataFrame, identity: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Deduplicate the stream on the `identity` columns and return the `keep` columns.

    The state store holds one SHA-256 per change. Streaming `dropDuplicates` has no map-side step,
    so each task first deduplicates its Arrow batches; otherwise a connector stuck resending one
    change would send its whole output to a single task. Only the checksums leave the JVM for that.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(checksums: pa.Array) -> pa.Array:
        return pa.array(~checksums.to_pandas().duplicated())

    return (
        stream.select(checksum(identity).alias("_checksum"), *keep)
        .withColumn("_is_first", is_first_in_batch.asNondeterministic()("_checksum"))
        .where("_is_first")
        .dropDuplicates(["_checksum"])
        .select(*keep)
    )


class ExactlyOnceLog(StreamJob):
    """A deduplicated log of raw changes to all tables, for consumers that are not idempotent."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        changes = deduplicate_stream(
            filter_by_tables(feed, *TABLES),
            _CHANGE_DEDUP_COLUMNS,
            _CHANGE_DEDUP_COLUMNS,
        )
        return changes.writeStream.format("parquet").option("path", f"{self._path}/log")

    def read(self) -> DataFrame:
        schema = StructType(
            [CHANGE_FEED_SCHEMA[name] for name in _CHANGE_DEDUP_COLUMNS]
        )
        return read_or_empty(self._spark, f"{self._path}/log", schema)
