"""Daily job that compacts the small files of closed days in the typed change logs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod

from reelhouse.operators.frames import create_literal_df
from reelhouse.schema import TABLES
from reelhouse.session import run_concurrently
from reelhouse.streaming.log_files import LogFiles, CompactionManifest, extract_date

ROWS_PER_FILE = 5_000_000

# A write task buffers one row group at a time. Readers also split files on row group boundaries.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 32 * 2**20}

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def _repartition_for_write(
    df: DataFrame, day_counts: dict[str, int], rows_per_file: int
) -> DataFrame:
    """Repartition to one partition per output file, packing small days and splitting large ones."""
    assignments = []
    file_count = 0
    remaining_capacity = 0
    for day, row_count in sorted(day_counts.items()):
        num_parts = ceil(row_count / rows_per_file)
        if row_count > remaining_capacity:
            file_count = file_count + num_parts
            remaining_capacity = rows_per_file
        remaining_capacity -= row_count
        assignments.append((day, file_count - num_parts, num_parts))
    plan_df = create_literal_df(
        df.sparkSession, assignments, "_day string, _first int, _parts int"
    )
    partition_id = col("_first") + pmod(
        F.hash("row_key", "lsn", "extracted_at"), "_parts"
    )
    assigned_df = df.join(
        broadcast(plan_df), extract_date().cast("string") == plan_df["_day"]
    )
    return assigned_df.repartitionById(file_count, partition_id).drop(*plan_df.columns)


def compact_closed_days(
    spark: SparkSession, path: str, run_date: date, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the rows extracted before `run_date` and record each day's row count.

    A compacted day is rewritten if it has received late rows. Compaction is atomic for readers and
    writes nothing if there is no new data. Do not run compactions concurrently.

    Days are assigned to files in date order. Rows within a file are not sorted, because the write
    task would have to buffer all of them.
    """
    log = LogFiles(spark, path)
    manifest, run_id = log.record, log.next_run
    closed_before = max(run_date.isoformat(), manifest.closed_before)
    last_batch = dict(manifest.last_batch)
    for batch in log.batches:
        last_batch[batch.position] = max(
            batch.number, last_batch.get(batch.position, -1)
        )

    def compact_table(table: str) -> tuple[dict[str, int], list[tuple[str, int]]]:
        """Return row counts for the days written and (position, first batch) pairs for open days."""
        if not (scans := log.unmerged(table)):
            return {}, []
        day_col = extract_date().cast("string")
        stats_df = (
            _union_by_name(scans)
            .groupBy(day_col, "_position")
            .agg(F.min("_batch"), count("*"))
        )
        day_counts, open_day_starts = Counter(), []
        for extract_day, position, first_batch, rows in stats_df.collect():
            if extract_day < closed_before:
                day_counts[extract_day] += rows
            else:
                open_day_starts.append((position, first_batch))
        if day_counts:
            compacted_days = manifest.days.get(table, {})
            day_counts.update(
                {
                    day: compacted_days[day][1]
                    for day in day_counts
                    if day in compacted_days
                }
            )
            full_days_df = _union_by_name(scans + log.merged(table, only=day_counts))
            rows = full_days_df.drop("_position", "_batch", "_file").withColumn(
                "_run", lit(run_id)
            )
            writer = _repartition_for_write(
                rows, day_counts, rows_per_file
            ).write.options(**_ROW_GROUP_OPTIONS)
            writer.mode("overwrite").parquet(log.run_folder(run_id, table))
        return day_counts, open_day_starts

    results = run_concurrently(spark, compact_table, TABLES)
    if not any(day_counts for day_counts, _ in results.values()):
        return
    first_needed = {position: batch_id + 1 for position, batch_id in last_batch.items()}
    days, superseded = {}, {}
    for table, (day_counts, open_day_starts) in results.items():
        compacted_days = manifest.days.get(table, {})
        days[table] = compacted_days | {
            day: (run_id, row_count) for day, row_count in day_counts.items()
        }
        rewritten = [
            f"{compacted_days[day][0]} {day}"
            for day in day_counts
            if day in compacted_days
        ]
        superseded[table] = manifest.superseded.get(table, []) + rewritten
        for position, batch_id in open_day_starts:
            first_needed[position] = min(first_needed[position], batch_id)
    log.write_record(
        CompactionManifest(
            closed_before,
            last_batch,
            first_needed,
            manifest.first_needed,
            days,
            superseded,
        )
    )
