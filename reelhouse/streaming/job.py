"""Streaming query lifecycle helpers and components shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER_INTERVAL = "1 minute"

_STREAM_SETTINGS = {
    # State is unbounded without a watermark, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A micro-batch is cached for only seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_stream_start_lock = Lock()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for unset configs. A query copies them on startup."""
    unset_keys = [key for key in _STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every`, or with an `availableNow` trigger if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _stream_start_lock, _apply_stream_settings(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def finish(queries: Iterable[StreamingQuery], fail_fast: bool = False) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    Queries that never terminate would mask a failure indefinitely. With `fail_fast`, they are
    stopped on the first failure so that the job's supervisor can detect it and restart the job.
    """
    running, failures = deque(queries), []
    while running and not (fail_fast and failures):
        query = running.popleft()
        try:
            if not query.awaitTermination(timeout=1):
                running.append(query)
        except StreamingQueryException as exc:
            failures.append(exc)
    for query in running:
        query.stop()
    if failures:
        raise failures[0]


class StreamJob(ABC):
    """Base class for a streaming job with its own directory for checkpoint, state and output."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @abstractmethod
    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, feed_df: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint."""
        return start_stream(
            self._spark, self._writer(feed_df), f"{self._path}/checkpoint", every
        )

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feed_df, every=None).awaitTermination()
        return self.read()


def make_sum_merge(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an `IncrementalTable` merge that sums all other columns by `key`, preserving types."""

    def merge(df: DataFrame) -> DataFrame:
        measures = (field for field in df.schema if field.name not in key)
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return df.groupBy(*key).agg(*sums)

    return merge
