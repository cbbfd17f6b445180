"""Test data quality checks on edge cases and unreadable input."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from reelhouse.operators.frames import create_literal_df
from reelhouse.quality import queries
from reelhouse.quality.checks import table_health
from reelhouse.quality.column_tests import ColumnTest, run_column_tests
from reelhouse.quality.drift import monthly_drift
from reelhouse.quality.gate import INSERT_ONLY_GATE, REPLAYING_GATE
from reelhouse.quality.quarantine import quarantine_orders
from reelhouse.sources.folder import ParquetFolder
from tests.support import at, make_change, collect_sorted_rows, write_tables


def failures(gate, spark, folder: str) -> list[tuple]:
    tables = ParquetFolder(spark, folder)
    return sorted(
        gate.check(tables.snapshots(["films"]), tables["change_feed"]).failures
    )


def test_quality_gate_reports_all_failures_without_double_counting(spark, tmp_path):
    ratings = ("0.9", "1.0", "5.0", "5.1")
    films = [
        {"film_id": 1, "title": "", "user_rating": Decimal(rating)}
        for rating in ratings
    ]
    folder = write_tables(tmp_path, films=[*films, {"film_id": 2}])
    assert failures(INSERT_ONLY_GATE, spark, folder) == [
        ("films", "duplicate_key", 1),
        ("films", "not_null", 1),
        ("films", "range", 2),
        ("films", "row_count", 5),
    ]


def test_update_fails_insert_only_gate_but_passes_replaying_gate(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        films=[
            {
                "film_id": 1,
                "title": "A",
                "user_rating": Decimal(3),
                "extracted_at": at(10),
            }
        ],
        change_feed=[
            make_change("films", 1, "insert", film_id=1),
            make_change("films", 2, "update", film_id=1),
        ],
    )
    assert failures(INSERT_ONLY_GATE, spark, folder) == [("films", "row_count", 1)]
    assert failures(REPLAYING_GATE, spark, folder) == []


def test_reconciliation_detects_content_mismatch_when_counts_match(spark, tmp_path):
    def make_insert(showtime_id: int, **fields) -> dict:
        return make_change(
            "showtimes", showtime_id, "insert", showtime_id=showtime_id, **fields
        )

    feed = [
        make_insert(1, film_id=7),
        make_insert(2, cinema_id=7),
        {**make_insert(3), "payload": None},
        make_insert(5, film_id=7),
    ]
    snapshot_rows = [
        {"showtime_id": showtime_id, "film_id": 7} for showtime_id in (1, 2, 3, 4)
    ]
    folder = write_tables(tmp_path, showtimes=snapshot_rows, change_feed=feed)
    assert queries.reconcile_counts(spark, folder).where("status = 'fail'").isEmpty()
    failed_df = queries.reconcile_contents(spark, folder).where("status = 'fail'")
    assert collect_sorted_rows(failed_df) == [("showtimes", 1, 1, 1, 1, 1, "fail")]


def test_monthly_drift_measures_total_variation_distance(spark):
    months = {1: "aabb", 2: "ab", 3: "abcc", 5: "z"}
    rows = [
        (datetime(2025, month, 9), value) for month in months for value in months[month]
    ]
    df = create_literal_df(spark, rows, "time timestamp_ntz, kind string")
    assert collect_sorted_rows(monthly_drift(df, "time", {"kind": df.kind})) == [
        ("kind", datetime(2025, 2, 1), 2, 4, 0.0, "b"),
        ("kind", datetime(2025, 3, 1), 4, 2, 0.5, "c"),
    ]


def test_reconciliation_cutoff_has_microsecond_precision(spark, tmp_path):
    insert = make_change("actors", 1, "insert", actor_id=1)
    feed = [{**insert, "extracted_at": at(0, microsecond)} for microsecond in (0, 1)]
    folder = write_tables(tmp_path, actors=[{"actor_id": 1}], change_feed=feed)
    report_df = queries.reconcile_at_cutoff(spark, folder)
    assert collect_sorted_rows(report_df)[0] == ("actors", at(), 1, 1, 1, "pass")


def test_null_keys_count_as_duplicates_in_quality_gate_but_not_unique_tests(spark):
    df = create_literal_df(
        spark,
        [(key, at()) for key in (1, 1, 1, None, None)],
        "id int, extracted_at timestamp_ntz",
    )
    assert table_health(df, ["id"], []).violations == {"duplicate_key": 2}
    tests = [
        ("m", "id", "not_null"),
        ("m", "id", "unique"),
        ("m", "x", "unique"),
        ("n", "id", "unique"),
    ]
    report_df = run_column_tests(
        spark, {"m": df}, [ColumnTest(*test) for test in tests]
    )
    assert collect_sorted_rows(report_df) == [
        (*test, n, "fail") for test, n in zip(tests, [2, 1, None, None])
    ]


def test_unknown_column_test_type_raises(spark):
    with pytest.raises(ValueError, match="positive"):
        run_column_tests(spark, {}, [ColumnTest("films", "price", "positive")])


def test_unreadable_tables_fail_their_own_checks_only(spark, tmp_path):
    folder = write_tables(tmp_path)
    # Simulate a corrupt Parquet file.
    (tmp_path / "films.parquet").write_text("not Parquet")
    (tmp_path / "film_actors.parquet").unlink()
    assert collect_sorted_rows(queries.dq_scorecard(spark, folder)) == [
        ("actors", "pass", "pass", "N/A", "pass"),
        ("film_actors", "fail", "N/A", "N/A", "fail"),
        ("film_category", "pass", "pass", "N/A", "pass"),
        ("films", "fail", "fail", "fail", "fail"),
        ("users", "pass", "pass", "N/A", "pass"),
    ]
    failed_df = queries.reconcile_counts(spark, folder).where("status = 'fail'")
    assert collect_sorted_rows(failed_df) == [
        (table, 0, None, None, "fail") for table in ("film_actors", "films")
    ]


def test_unreadable_change_feed_fails_only_row_count_checks(spark, tmp_path):
    folder = write_tables(tmp_path)
    (tmp_path / "change_feed.parquet").unlink()
    expected_summary = [
        ("domain", 1, 0),
        ("duplicate", 5, 0),
        ("null", 4, 0),
        ("row_count", 0, 5),
    ]
    assert collect_sorted_rows(queries.dq_summary(spark, folder)) == expected_summary
    counts_df = queries.reconcile_counts(spark, folder).drop("table_name")
    assert collect_sorted_rows(counts_df) == [(None, 0, None, "fail")] * 9


def test_quarantine_rerun_overwrites_both_tables(spark, awkward, tiny, tmp_path):
    for folder in (awkward, tiny):
        orders_df, *parent_dfs = (
            ParquetFolder(spark, folder)
            .snapshots(["ticket_orders", "customers", "showtimes"])
            .values()
        )
        outputs = quarantine_orders(orders_df, *parent_dfs, str(tmp_path))
    assert collect_sorted_rows(
        outputs["clean"].union(outputs["quarantine"].drop("outcome"))
    ) == collect_sorted_rows(orders_df)
