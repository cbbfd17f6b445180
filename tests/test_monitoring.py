"""Tests for change data capture (CDC) monitoring reports against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from reelhouse.changes import queries
from reelhouse.quality.queries import constraint_check, log_freshness
from tests.support import at, make_change, collect_sorted_rows, write_tables


def test_missed_runs_are_counted_per_day_across_a_gap(spark, tmp_path):
    job = {"deployment_id": 1, "job_id": "hourly_refresh", "state": "success"}
    run_times = [
        datetime(2025, 12, *parts)
        for parts in [(1, 0), (1, 1), (1, 1, 30), (3, 22), (3, 23)]
    ]
    folder = write_tables(
        tmp_path, sync_runs=[{**job, "run_time": ts} for ts in run_times]
    )
    assert collect_sorted_rows(
        queries.sync_job_health(spark, folder).select("run_date", "runs", "missed")
    ) == [
        (date(2025, 12, 1), 3, 22),
        (date(2025, 12, 2), 0, 24),
        (date(2025, 12, 3), 2, 22),
    ]


def test_reports_foreign_keys_with_late_arriving_parents(spark, tmp_path):
    showtimes = [(1, 0, 7), (2, 4, 7), (3, 11, 7), (4, 0, 8), (5, 0, None)]
    feed = [
        make_change(
            "showtimes", lsn, "insert", minute, showtime_id=lsn, cinema_id=cinema_id
        )
        for lsn, minute, cinema_id in showtimes
    ]
    feed.append(make_change("cinemas", 9, "insert", 10, cinema_id=7))
    assert collect_sorted_rows(
        queries.late_parents(spark, write_tables(tmp_path, change_feed=feed))
    ) == [("showtimes", "cinema_id", "cinemas", 4, 2, 1, 480.0, 600.0)]


def test_update_churn_distinguishes_changes_from_noop_updates(spark, tmp_path):
    versions = [("A", None), ("A", None), ("A", ""), ("B", None), ("B", None)]
    feed = [
        make_change(
            "cinemas",
            lsn,
            "update" if lsn else "insert",
            cinema_id=1,
            name=name,
            location=location,
        )
        for lsn, (name, location) in enumerate(versions)
    ]
    assert collect_sorted_rows(
        queries.update_churn(spark, write_tables(tmp_path, change_feed=feed * 2))
    ) == [
        ("cinemas", "location", 1),
        ("cinemas", "name,location", 1),
        ("cinemas", None, 2),
    ]


def test_log_gaps_reports_missing_operation(spark, tmp_path):
    ops = ["update", "insert", "delete", "delete", "insert", "update"]
    feed = [make_change("actors", lsn, op, actor_id=1) for lsn, op in enumerate(ops)]
    gaps_df = queries.log_gaps(spark, write_tables(tmp_path, change_feed=feed))
    assert collect_sorted_rows(gaps_df.select("lsn", "after_lsn", "missing_op")) == [
        (0, None, "insert"),
        (1, 0, "delete"),
        (3, 2, "insert"),
    ]


def test_constraint_check_counts_character_length_and_null_violations(spark, tmp_path):
    names = ["é" * 255, "e" * 256, "", None, None]
    folder = write_tables(
        tmp_path, actors=[{"actor_id": 1, "actor_name": name} for name in names]
    )
    failed_df = constraint_check(spark, folder).where("status = 'fail'")
    assert collect_sorted_rows(
        failed_df.select("table_name", "column_names", "violations")
    ) == [
        ("actors", "actor_name", 1),
        ("actors", "actor_name", 2),
    ]


def test_log_freshness_distinguishes_idle_table_from_stalled_database(spark, tmp_path):
    feed = [
        make_change("actors", 1, "insert", minute=-9, delay=1, actor_id=1),
        make_change("actors", 1, "insert", minute=-9, delay=12, actor_id=1),
        make_change("actors", 2, "update", minute=0, delay=7, actor_id=1),
    ]
    snapshots = {
        "actors": [{"actor_id": 1}],
        "films": [{"film_id": 1}],
        "cinemas": [{"cinema_id": 1}],
    }
    report_df = log_freshness(
        spark, write_tables(tmp_path, change_feed=feed, **snapshots)
    )
    assert collect_sorted_rows(report_df.dropna(subset="cutoff")) == [
        ("actors", at(), at(7), at(3), True, 1, at(7)),
        ("cinemas", at(), None, None, False, 0, None),
        ("films", at(), None, at(3), True, 0, None),
    ]
