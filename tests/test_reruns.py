"""Test that loads, merges and compaction are restartable and idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from reelhouse.changes import upkeep
from reelhouse.changes.queries import COMPACTION_HORIZON
from reelhouse.loading import inserts
from reelhouse.loading.expected import LOAD_ORDER_UPLOADS_SQL
from reelhouse.loading.uploads import OrderStore
from reelhouse.operators.frames import create_literal_df
from reelhouse.schema import ACTORS, CHANGE_FEED_SCHEMA, TABLES, TICKET_ORDERS
from reelhouse.sources.feed import filter_by_tables
from reelhouse.sources.folder import ParquetFolder
from tests.support import (
    assert_matches_sql,
    at,
    make_change,
    inject_failure,
    collect_sorted_rows,
    write_tables,
)


def test_append_defaults_only_omitted_columns_and_is_idempotent(spark, tmp_path):
    table_path = f"{tmp_path}/actors"
    schema = "actor_id bigint, actor_name string, created_at timestamp_ntz, line bigint"
    create_literal_df(spark, [(-5, "Old", None, None)], schema).write.parquet(
        table_path
    )
    omitted_df = create_literal_df(
        spark, [(20, "B"), (10, "A")], "line bigint, actor_name string"
    )
    explicit_df = create_literal_df(
        spark, [(30, None)], "line bigint, created_at timestamp_ntz"
    )
    for df in (omitted_df, omitted_df, explicit_df):
        inserts.append_with_defaults(table_path, df, ACTORS, "line", at(30))
    assert collect_sorted_rows(spark.read.parquet(table_path)) == [
        (-5, "Old", None, None),
        (-4, "A", at(30), 10),
        (-3, "B", at(30), 20),
        (-2, None, None, 30),
    ]


def test_insert_if_absent_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    schema = "id int, note string"
    create_literal_df(spark, [(1, "old")] * 2, schema).write.parquet(table_path)
    incoming_df = create_literal_df(
        spark, [(1, "a"), (2, "c"), (2, "b"), (None, "d")], schema
    )
    for _ in range(2):
        inserts.insert_if_absent(table_path, incoming_df, ["id"], col("note"))
        assert collect_sorted_rows(spark.read.parquet(table_path)) == [
            (1, "old"),
            (1, "old"),
            (2, "b"),
        ]


def test_load_resumes_without_duplicates_and_quarantines_raw_lines(
    spark, awkward, tmp_path
):
    tables = ParquetFolder(spark, awkward)
    uploads_df = tables["order_uploads"]
    for batch_df in (uploads_df.where("line_id < 300"), uploads_df, uploads_df):
        store = OrderStore(spark, str(tmp_path))
        store.start_from(tables["ticket_orders"])
        store.load(batch_df, tables["customers"], tables["showtimes"], tables["films"])

    assert_matches_sql(store.outcomes(), awkward, LOAD_ORDER_UPLOADS_SQL)
    existing_df = store.orders().where("line_id IS NULL").drop("line_id")
    assert collect_sorted_rows(existing_df) == collect_sorted_rows(
        tables["ticket_orders"]
    )
    assert set(collect_sorted_rows(store.quarantined().drop("outcome"))) < set(
        collect_sorted_rows(uploads_df)
    )
    inserted_rows = collect_sorted_rows(
        store.orders().select("line_id", "created_at").dropna(subset="line_id")
    )
    assert inserted_rows and set(inserted_rows) < set(
        collect_sorted_rows(uploads_df.select("line_id", "received_at"))
    )


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    tables = ParquetFolder(spark, awkward)
    feed_df = tables["change_feed"]
    snapshot = upkeep.MergedSnapshot(spark, str(tmp_path), TICKET_ORDERS)
    snapshot.start_from(tables["ticket_orders"])
    initial_rows = collect_sorted_rows(snapshot.read())

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(upkeep, "merge_changes", lambda df, *_: inject_failure(df))
        snapshot.merge(feed_df)
    assert collect_sorted_rows(snapshot.read()) == initial_rows

    snapshot.merge(feed_df)
    merged_rows = collect_sorted_rows(snapshot.read().drop("origin"))
    snapshot.merge(feed_df)
    assert (
        collect_sorted_rows(snapshot.read().drop("origin"))
        == merged_rows
        != [row[:-1] for row in initial_rows]
    )

    quarantined_rows = collect_sorted_rows(snapshot.unreadable.read())
    assert any(payload for *_, payload in quarantined_rows) and set(
        quarantined_rows
    ) < set(collect_sorted_rows(feed_df))


def test_incremental_merge_decodes_only_new_events_and_ignores_stale_changes(
    spark, tmp_path
):
    def make_row(lsn: int, op: str, minute: int, actor_id: int) -> tuple:
        change = make_change(
            "actors", lsn, op, minute, actor_id=actor_id, actor_name=f"v{lsn}"
        )
        return tuple(map(change.get, CHANGE_FEED_SCHEMA.names))

    initial_df = ParquetFolder(spark, write_tables(tmp_path, actors=[{"actor_id": 1}]))[
        "actors"
    ]
    snapshot = upkeep.MergedSnapshot(spark, f"{tmp_path}/merged", ACTORS)
    snapshot.start_from(initial_df)
    batch1 = [
        make_row(5, "delete", 1, 1),
        make_row(6, "insert", 2, 2),
        make_row(7, "insert", 3, 3),
    ]
    batch2 = [
        make_row(3, "update", 4, 1),
        make_row(4, "update", 5, 2),
        make_row(8, "update", 6, 3),
    ]
    for feed, decoded_count in [
        (batch1, 3),
        (batch1 + batch2, 3),
        (batch1 + batch2, 0),
    ]:
        assert (
            snapshot.merge(create_literal_df(spark, feed, CHANGE_FEED_SCHEMA))
            == decoded_count
        )
    assert collect_sorted_rows(snapshot.read().drop("created_at")) == [
        (2, "v6", "inserted"),
        (3, "v8", "inserted"),
    ]


def test_compaction_preserves_state_and_is_idempotent_in_place(
    spark, awkward, tmp_path
):
    def get_latest_changes(log_df):
        """Deduplicate each LSN to its first delivery and return the highest-LSN change per key."""
        latest_first = sorted(
            log_df.collect(), key=lambda row: row.extracted_at, reverse=True
        )
        changes = {(row.lsn, row.table_name): row for row in latest_first}
        return {
            (row.table_name, row.row_key): row for _, row in sorted(changes.items())
        }

    feed_df = filter_by_tables(ParquetFolder(spark, awkward)["change_feed"], *TABLES)
    compacted_df = upkeep.compact_log(feed_df, COMPACTION_HORIZON, str(tmp_path))
    assert get_latest_changes(compacted_df) == get_latest_changes(feed_df)
    recompacted_df = upkeep.compact_log(compacted_df, COMPACTION_HORIZON, str(tmp_path))
    assert collect_sorted_rows(recompacted_df) == collect_sorted_rows(compacted_df)
