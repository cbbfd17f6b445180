"""Lossless CSV reading and writing that preserves every field verbatim.

Files are UTF-8 with a header row, and quotes are escaped by doubling. An unquoted empty field is
null, and a quoted one is an empty string. Records must end with LF: with any other line ending
Spark rewrites line breaks inside fields, so such files are rejected.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder, one CSV file per partition."""
    df.write.options(**_DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV folder. A header mismatch or malformed record raises an error naming the file.

    Multiline fields make files unsplittable, so files are read in parallel but each by one task.
    """
    # Spark reads any field equal to `nullValue` as null, even if it is quoted.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(
        **_DIALECT,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        columnPruning=False,
        mode="FAILFAST",
    )
    return reader.csv(folder)
