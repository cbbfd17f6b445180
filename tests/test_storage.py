"""Test scratch storage and tables that tolerate interrupted writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, xxhash64

from reelhouse.operators.frames import create_literal_df, build_pushdown_filter
from reelhouse.storage import files
from reelhouse.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    delete_spilled_tables,
    new_scratch_path,
    spill,
    temporary_scratch,
)
from reelhouse.storage.tables import (
    AtomicTable,
    IncrementalTable,
    overwrite_table,
    write_once,
)
from reelhouse.streaming.job import make_sum_merge
from tests.support import inject_failure, collect_sorted_rows, settings


def test_spill_writes_to_checkpoint_dir(spark):
    spilled_df = spill(spark.range(3))
    assert collect_sorted_rows(spilled_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in spilled_df.inputFiles()
    )


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    existing_df = spill(spark.range(2))
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        spilled_files = spill(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert spilled_files and not any(
        files.exists(spark, path) for path in spilled_files
    )
    assert existing_df.count() == 2


def test_temporary_scratch_preserves_tables_from_other_threads(spark):
    with temporary_scratch(spark), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(spill, spark.range(2)).result()
    assert other_thread_df.count() == 2


def test_delete_spilled_tables_ignores_non_scratch_tables(spark, tmp_path):
    permanent_df = overwrite_table(spark.range(2), f"{tmp_path}/given")
    spilled_df = spill(spark.range(2))
    spilled_files = spilled_df.inputFiles()
    delete_spilled_tables(permanent_df, spilled_df)
    assert permanent_df.count() == 2 and not any(
        files.exists(spark, path) for path in spilled_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_atomic_table_is_rebuilt_from_itself_in_bounded_space(spark, tmp_path):
    table = AtomicTable(spark, str(tmp_path), spark.range(1).schema)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    for _ in range(3):
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert collect_sorted_rows(table.read()) == [(3,)]
    assert len(list(tmp_path.iterdir())) == 2


def test_atomic_table_preserves_data_when_write_fails(spark, tmp_path):
    table = AtomicTable(spark, str(tmp_path), spark.range(1).schema)
    for size in (1, 2):
        table.replace(spark.range(size))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(spark.range(3)))
    assert table.read().count() == 2
    table.replace(spark.range(4))
    assert table.read().count() == 4


def test_write_once_overwrites_partial_write_and_preserves_complete_write(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    spark.range(1).write.parquet(path)
    write_once(spark.range(2), path)
    write_once(spark.range(3), path)
    assert spark.read.parquet(path).count() == 2


def test_incremental_table_applies_each_batch_once_across_compactions(
    spark, tmp_path: Path
):
    schema = "key int, total bigint"
    table = IncrementalTable(
        spark, str(tmp_path), schema, make_sum_merge(["key"]), fold_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(6):
        batch_df = create_literal_df(spark, [(None, 1), (batch_id, 10)], schema)
        table.add(batch_df, batch_id)
        table.add(batch_df, batch_id)
        per_batch_rows = [(key, 10) for key in range(batch_id + 1)]
        assert collect_sorted_rows(table.read()) == [
            *per_batch_rows,
            (None, batch_id + 1),
        ]
    assert collect_sorted_rows(
        table.read(4, only=create_literal_df(spark, [(3,), (5,)], "key int"))
    ) == [(3, 10)]
    with pytest.raises(ValueError, match="checkpoint does not belong"):
        table.add(batch_df, 0)


def test_compaction_preserves_older_compacted_files_and_reuses_directories(
    spark, tmp_path: Path
):
    table = IncrementalTable(
        spark, str(tmp_path), "id bigint", lambda df: df, fold_every=3
    )
    for batch_id in range(8):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        if batch_id == 2:
            first_compaction_files = set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == list(zip(range(8)))
    assert first_compaction_files < set(table.read().inputFiles())
    assert len(list(tmp_path.iterdir())) == 6


def test_predicate_pushdown_skips_rows_between_distant_keys(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct()
    )
    table.add(spark.range(0, 1_000_000, 1, 1), 0)
    keys_df = create_literal_df(spark, [(5,), (None,), (999_990,)], "id bigint")
    assert collect_sorted_rows(table.read(only=keys_df)) == [(5,), (999_990,)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = table.read(only=keys_df)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


def test_pushdown_filter_covers_all_sparse_keys(spark):
    keys_df = spark.range(5000).select(xxhash64("id").alias("key"))
    keys_df = keys_df.union(
        create_literal_df(spark, [(-(2**63),), (2**63 - 1,)], "key bigint")
    )
    assert keys_df.where(build_pushdown_filter(keys_df, "key")).count() == 5002
