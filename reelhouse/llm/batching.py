"""Arrow batch size control for passing text to Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelhouse.llm.arrays import Batches

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow`, first lowering the session's Arrow batch size unless explicitly set.

    Each task holds several copies of a batch off-heap, and Spark's default is 64 MB.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df.mapInArrow(func, schema)
