"""End-to-end tests for the scheduled jobs, run through the CLI."""

from __future__ import annotations

import json
import shlex
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelhouse import cli
from reelhouse.changes.upkeep import MergedSnapshot
from reelhouse.cli.commands import EXIT_GATE_FAILED
from reelhouse.loading.expected import LOAD_ORDER_UPLOADS_SQL
from reelhouse.loading.uploads import OrderStore
from reelhouse.marts.build import MARTS, MartStore
from reelhouse.marts.expected import TOP_FILMS_SQL
from reelhouse.plans import erasure
from reelhouse.plans.erasure import CustomerDataStores
from reelhouse.plans.refresh import full_refresh
from reelhouse.plans.restore import read_quarantined_rows
from reelhouse.plans.warehouse import Warehouse
from reelhouse.schema import ACTORS, CHANGE_FEED_SCHEMA, FILMS
from reelhouse.sources.base import IncompleteTableError, MissingColumnsError
from reelhouse.sources.csv_files import write_csv
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.tables import AtomicTable
from reelhouse.streaming.change_log import ChangeLog
from tests.support import (
    assert_matches_sql,
    make_change,
    inject_failure,
    collect_sorted_rows,
    write_table,
    write_tables,
)

FILM = {"film_id": 1, "title": "First", "user_rating": 4}
SHOWTIME = {"showtime_id": 1, "film_id": 1}
ORDER = {
    "order_id": 1,
    "showtime_id": 1,
    "number_of_tickets": 2,
    "payment_status": "PAID",
}
INSERTS = [
    make_change("films", 1, "insert", **FILM),
    make_change("showtimes", 1, "insert", **SHOWTIME),
    make_change("ticket_orders", 2, "insert", **ORDER),
]


@pytest.fixture
def run(spark):
    return lambda command: cli.main(shlex.split(command), spark)


def export(folder, total_price: int = 10) -> str:
    orders = [{**ORDER, "total_price": total_price}]
    return write_tables(
        folder, films=[FILM], showtimes=[SHOWTIME], ticket_orders=orders
    )


def test_sync_and_refresh_publish_only_when_quality_gate_passes(
    spark, run, tmp_path, capsys
):
    def sync_and_refresh(total_price: int, options: str = "") -> int:
        source = export(tmp_path / "export", total_price)
        assert (
            run(f"change-sync --feed {tmp_path}/feed --target {tmp_path}/logs --once")
            == 0
        )
        return run(
            f"hourly-refresh --film-db {source} --ticket-db {source} --log {tmp_path}/logs "
            f"--target {tmp_path}/warehouse --run-time 2026-01-01T00:00 {options}"
        )

    def read_published_rows() -> list[tuple]:
        return collect_sorted_rows(
            Warehouse(spark, f"{tmp_path}/warehouse").marts.read("top_films")
        )

    write_table(tmp_path / "feed/1.parquet", "change_feed", INSERTS)
    assert sync_and_refresh(10) == 0
    assert read_published_rows() == [(1, "First", Decimal(10), 2)]

    order_update = make_change("ticket_orders", 3, "update", **ORDER)
    write_table(tmp_path / "feed/2.parquet", "change_feed", [order_update])
    assert sync_and_refresh(20) == EXIT_GATE_FAILED
    captured = capsys.readouterr()
    assert (
        "ticket_orders failed row_count: 1" in captured.err
        and "caught_up" in captured.out
    )
    assert read_published_rows() == [(1, "First", Decimal(10), 2)]

    assert (
        run(f"publish --warehouse {tmp_path}/warehouse --log {tmp_path}/feed")
        == EXIT_GATE_FAILED
    )
    assert sync_and_refresh(20, "--replay-log") == 0
    assert read_published_rows() == [(1, "First", Decimal(20), 2)]

    history_df = Warehouse(spark, f"{tmp_path}/warehouse").gate_history()
    gate_results = collect_sorted_rows(
        history_df.select("checked_at", "gate_passed").distinct()
    )
    assert [passed for _, passed in gate_results] == [True, False, False, True]

    run(f"export-marts --warehouse {tmp_path}/warehouse --target {tmp_path}/served")
    assert len(list((tmp_path / "served").iterdir())) == len(MARTS)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/served/top_films.parquet"))
        == read_published_rows()
    )

    query = (
        "SELECT title, total_revenue FROM top_films JOIN snapshot_films USING (film_id)"
    )
    run(f"sql '{query}' --warehouse {tmp_path}/warehouse --output {tmp_path}/answer")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("First", Decimal(20))
    ]


def test_sync_resumes_seeded_log_after_initial_snapshot(spark, run, tmp_path):
    title_update = make_change(
        "films", 2, "update", minute=5, film_id=1, title="Second"
    )
    write_table(tmp_path / "feed/1.parquet", "change_feed", [*INSERTS, title_update])
    path_options = f"--feed {tmp_path}/feed --target {tmp_path}/logs"
    seed_command = (
        f"seed-log {path_options} --snapshots {export(tmp_path / 'export')} --tables"
    )
    run(f"{seed_command} films")
    run(f"change-sync {path_options} --once")
    run(f"{seed_command} films")

    log = ChangeLog(spark, f"{tmp_path}/logs")
    films_df = log.read("films").select("op", "lsn", "title")
    assert collect_sorted_rows(films_df) == [
        ("read", None, "First"),
        ("update", 2, "Second"),
    ]
    assert collect_sorted_rows(log.read("showtimes").select("op", "lsn")) == [
        ("insert", 1)
    ]
    with pytest.raises(ValueError, match="already holds changes"):
        run(f"{seed_command} showtimes")


def test_incremental_merges_keep_snapshot_up_to_date(spark, run, tmp_path):
    command = (
        f"merge-changes --snapshots {export(tmp_path / 'export')} --tables films "
        f"--feed {tmp_path}/feed --target {tmp_path}/merged"
    )
    steps = [
        (
            make_change("films", 4, "insert", minute=4, film_id=2, title="Second"),
            ["First", "Second"],
        ),
        (make_change("films", 3, "delete", minute=3, film_id=1), ["Second"]),
        (
            make_change("films", 2, "update", minute=2, film_id=1, title="Late"),
            ["Second"],
        ),
    ]
    for change, expected_titles in steps:
        write_table(tmp_path / f"feed/{change['lsn']}.parquet", "change_feed", [change])
        run(command)
        merged_df = MergedSnapshot(spark, f"{tmp_path}/merged/films", FILMS).read()
        assert collect_sorted_rows(merged_df.select("title")) == list(
            zip(expected_titles)
        )


def test_quarantine_orders_reports_rejection_reasons(run, awkward, tmp_path, capsys):
    run(f"quarantine-orders --snapshots {awkward} --target {tmp_path}")
    assert "unknown_showtime" in capsys.readouterr().out
    assert sorted(path.name for path in tmp_path.iterdir()) == ["clean", "quarantine"]


def test_one_database_syncs_while_the_other_fails(spark, run, tmp_path):
    write_table(tmp_path / "feed/1.parquet", "change_feed", INSERTS)
    blocking_file = tmp_path / "logs/batches/ticket_db"
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    command = f"change-sync --feed {tmp_path}/feed --target {tmp_path}/logs --once"
    with pytest.raises(StreamingQueryException):
        run(command)
    log = ChangeLog(spark, f"{tmp_path}/logs")
    assert collect_sorted_rows(log.read("films").select("title", "user_rating")) == [
        ("First", Decimal(4))
    ]

    with pytest.raises(StreamingQueryException):
        run(command.removesuffix("--once"))
    assert not spark.streams.active

    blocking_file.unlink()
    run(command)
    expected = [("films", 1), ("showtimes", 1), ("ticket_orders", 2)]
    assert collect_sorted_rows(log.deliveries().select("table_name", "lsn")) == expected


def test_refresh_drops_deleted_rows_and_preserves_other_tables(
    spark, run, tiny, tmp_path
):
    target = ParquetFolder(spark, f"{tmp_path}/snapshots")
    command = f"full-refresh --target {target.path} --source"
    run(f"{command} {tiny} --tables films actors")
    run(
        f"{command} {export(tmp_path / 'export')} --tables films --run-time 2026-01-01T01:00"
    )
    films_df = target["films"].select("title", "extracted_at")
    assert collect_sorted_rows(films_df) == [("First", datetime(2026, 1, 1, 1))]
    assert collect_sorted_rows(target["actors"]) == collect_sorted_rows(
        ParquetFolder(spark, tiny)["actors"]
    )


def test_refresh_validates_all_source_tables_before_overwriting(spark, tiny, tmp_path):
    source = ParquetFolder(spark, export(tmp_path / "export"))
    target = ParquetFolder(spark, export(tmp_path / "snapshots"))
    source.overwrite("films", ParquetFolder(spark, tiny)["films"])
    source.overwrite("actors", ParquetFolder(spark, tiny)["actors"].drop("actor_name"))
    with pytest.raises(MissingColumnsError):
        full_refresh(source, target, [FILMS, ACTORS], None)
    with pytest.raises(ValueError, match="from itself"):
        full_refresh(
            ParquetFolder(spark, f"file:{target.path}/"), target, [FILMS], None
        )
    assert target["films"].count() == 1


@pytest.mark.parametrize("plain", [False, True])
def test_failed_refresh_preserves_previous_snapshot(spark, tiny, tmp_path, plain):
    source = ParquetFolder(spark, tiny)
    target = ParquetFolder(spark, str(tmp_path), plain)
    for _ in range(2):
        full_refresh(source, target, [FILMS], None)
        with pytest.raises(Exception, match="stopped"):
            target.overwrite("films", inject_failure(source["films"]))
        assert collect_sorted_rows(target["films"]) == collect_sorted_rows(
            source["films"]
        )


def test_open_reader_is_isolated_from_refresh(spark, tiny, empty, tmp_path):
    source = ParquetFolder(spark, tiny)
    target = ParquetFolder(spark, str(tmp_path))
    full_refresh(source, target, [FILMS], None)
    pre_refresh_df = target["films"]
    full_refresh(ParquetFolder(spark, empty), target, [FILMS], None)
    assert (
        collect_sorted_rows(pre_refresh_df) == collect_sorted_rows(source["films"])
        and target["films"].isEmpty()
    )


def test_incomplete_export_is_not_read_as_empty_table(spark, tmp_path):
    (tmp_path / "films.parquet").mkdir()
    with pytest.raises(IncompleteTableError, match="films"):
        ParquetFolder(spark, str(tmp_path)).tables("films")


def test_audit_reads_only_published_marts(spark, run, tmp_path):
    def run_audit(output_name: str) -> dict:
        run(f"audit-marts --marts {tmp_path}/marts --output {tmp_path}/{output_name}")
        return {
            row[:3]: row[3:]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/{output_name}")
            )
        }

    assert list(run_audit("unpublished").values()) == [(None, None, "fail")] * 19
    run(f"rebuild-marts --snapshots {export(tmp_path)} --target {tmp_path}/marts")
    write_tables(tmp_path)
    audit_results = run_audit("published")
    assert audit_results["films", "price", "not_null"] == (1, 1, "fail")
    assert audit_results["films", "title", "not_null"] == (None, 0, "pass")


def test_restore_ignores_later_changes_and_does_not_overwrite_live_warehouse(
    spark, run, tmp_path
):
    late_insert = make_change(
        "ticket_orders", 1, "insert", delay=9999, total_price=7, **ORDER
    )
    delete_after_cutoff = make_change("films", 2, "delete", minute=1, film_id=1)
    write_table(
        tmp_path / "feed/1.parquet",
        "change_feed",
        [*INSERTS, late_insert, delete_after_cutoff],
    )
    command = (
        f"restore --feed {tmp_path}/feed --as-of 2025-03-09T02:00 --target {tmp_path}"
    )
    with pytest.raises(FileExistsError):
        run(command)
    for _ in range(2):
        run(f"{command}/restored")
    restored = Warehouse(spark, f"{tmp_path}/restored")
    assert collect_sorted_rows(
        restored.landing["ticket_orders"].select("total_price")
    ) == [(7,)]
    assert collect_sorted_rows(restored.marts.read("films").select("title")) == [
        ("First",)
    ]
    (quarantined_row,) = read_quarantined_rows(restored, "ticket_orders").collect()
    assert quarantined_row.asDict() == INSERTS[2]


def test_erasure_removes_pii_from_all_files_when_retried_after_failure(
    spark, run, tmp_path, monkeypatch
):
    # The customers, their details and the truncated payload are synthetic.
    deleted = {"customer_id": 1, "email": "gone@x"}
    reinserted = {"customer_id": 2, "email": "back@x"}
    feed = [
        make_change("customers", 1, "insert", tags=[{"s": '["é"]'}, 1.50], **deleted),
        {
            **make_change("customers", 2, "update", **deleted),
            "payload": '{"email":"gone@x',
        },
        *(
            make_change("customers", 2 + key, "delete", customer_id=key)
            for key in (1, 2)
        ),
        make_change("customers", 5, "insert", **reinserted),
    ]
    pii_tables = {
        "customers": [deleted, reinserted],
        "order_uploads": [deleted, reinserted, {"email": "guest@x"}],
    }
    source = ParquetFolder(
        spark, write_tables(tmp_path / "given", change_feed=feed, **pii_tables)
    )
    store_paths = {
        name: f"{tmp_path}/layers/{name}" for name in ("snapshots", "log", "uploads")
    }
    stores = CustomerDataStores(spark, **store_paths)
    stores.snapshots.overwrite("customers", source["customers"])
    stores.log.replace(source["change_feed"])
    stores.uploads.replace(source["order_uploads"])

    command = "erase-customers " + " ".join(
        f"--{name} {path}" for name, path in store_paths.items()
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            erasure, "_without_sent_contacts", lambda df, _: inject_failure(df)
        )
        run(command)
    run(command)

    file_contents = str(
        [
            pq.read_table(file).to_pylist()
            for file in tmp_path.glob("layers/**/*.parquet")
        ]
    )
    assert (
        "gone@x" not in file_contents
        and "back@x" in file_contents
        and "guest@x" in file_contents
    )
    payloads = dict(stores.log.read().select("lsn", "payload").collect())
    assert json.loads(payloads[1]) == {**json.loads(feed[0]["payload"]), "email": None}
    assert (len(payloads), payloads[2], payloads[5]) == (5, None, feed[4]["payload"])


def test_rebuild_marts_accepts_title_option(spark, run, tmp_path):
    run(
        f"rebuild-marts --snapshots {export(tmp_path)} --target {tmp_path}/marts --title First"
    )
    assert MartStore(spark, f"{tmp_path}/marts").read("specific_movie").count() == 1


def test_load_uploads_ingests_csv_files_as_orders(spark, run, tiny, tmp_path):
    write_csv(ParquetFolder(spark, tiny)["order_uploads"], f"{tmp_path}/files")
    run(
        f"load-uploads --files {tmp_path}/files --snapshots {tiny} --target {tmp_path}/book"
    )
    order_store = OrderStore(spark, f"{tmp_path}/book")
    assert_matches_sql(order_store.outcomes(), tiny, LOAD_ORDER_UPLOADS_SQL)


def test_replicates_selected_table_and_compacts_feed(spark, run, tmp_path):
    write_table(tmp_path / "feed/1.parquet", "change_feed", INSERTS * 2)
    run(
        f"stream replica --table films --feed {tmp_path}/feed --target {tmp_path}/films --once"
    )
    run(
        f"read-stream replica --table films --target {tmp_path}/films --output {tmp_path}/out"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("title")
    ) == [("First",)]
    run(
        f"compact-log --feed {tmp_path}/feed --target {tmp_path}/log --horizon 2026-01-01"
    )
    assert AtomicTable(
        spark, f"{tmp_path}/log", CHANGE_FEED_SCHEMA
    ).read().count() == len(INSERTS)


def test_scorecard_compares_snapshots_with_live_source(run, empty, tmp_path, capsys):
    run(f"scorecard --source {empty} --snapshots {export(tmp_path)}")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|films|fail|pass|pass|pass|" in output and "|row_count|4|1|" in output


def test_as_of_option_sets_model_training_cutoff(spark, run, tiny, tmp_path):
    options = f"--tables {tiny} --as-of 2020-01-01 --output {tmp_path}/out"
    run(f"report showtime_demand_forecast {options}")
    showtimes_df = (
        ParquetFolder(spark, tiny)["showtimes"].select("showtime_id").distinct()
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == showtimes_df.count()
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run(f"report top_films {options}")


def test_reports_are_listed_and_written(spark, run, tiny, tmp_path, capsys):
    assert run("list") == 0
    assert "top_films " in capsys.readouterr().out
    run("list revenue_tie_out")
    assert "`overcounted`" in capsys.readouterr().out
    run(f"report top_films --tables {tiny} --output {tmp_path}/out")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), tiny, TOP_FILMS_SQL)
