"""Test helpers for writing small tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.schema import TABLES
from reelhouse.sources.feed import stream_feed
from reelhouse.sources.folder import SCHEMAS

START_TIME = datetime(2025, 3, 9, 2)


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp relative to `START_TIME`, which falls in a North American DST gap."""
    return START_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def make_change(
    table: str, lsn: int, op: str, minute: float = 0, delay: float = 1, **row
) -> dict:
    """Build a CDC record for `row`, committed at `minute` and extracted `delay` minutes later."""
    spec = TABLES[table]
    return {
        "lsn": lsn,
        "source_db": spec.database,
        "table_name": table,
        "op": op,
        "row_key": ":".join(str(row[column]) for column in spec.key),
        "changed_at": at(minute),
        "extracted_at": at(minute + delay),
        "payload": json.dumps(row, default=datetime.isoformat),
    }


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet. `extracted_at` defaults to `START_TIME`, other columns to null."""
    records = [{"extracted_at": START_TIME, **row} for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table in `SCHEMAS` to `folder`, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_table(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails the job at runtime on any row whose first column is non-null."""
    first_column = col(df.columns[0])
    return df.where(when(first_column.isNotNull(), raise_error("stopped")).isNull())


class Inbox:
    """A landing directory for change feed files."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._folder = folder
        self._files = 0

    def deliver(self, *batches: list[dict]):
        """Write each batch to a file and return a stream that reads one file per micro-batch."""
        for rows in batches:
            self._files += 1
            # Write then rename, so a running stream never reads a partially written file.
            staging_path = self._folder / "_arriving"
            write_table(staging_path, "change_feed", rows)
            staging_path.rename(self._folder / f"{self._files}.parquet")
        return stream_feed(self._spark, str(self._folder), files_per_batch=1)


def list_parquet_files(root_dir: str) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_mtime_ns) for path in Path(root_dir).rglob("*.parquet")
    }
