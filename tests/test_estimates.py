"""Tests that sketch-based reports match the exact results within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.analytics.expected import CINEMA_AUDIENCE_SQL, FILM_AUDIENCE_SQL
from reelhouse.analytics.queries import approx_audience_rollup, approx_film_audience
from reelhouse.changes.monitoring import LAG_QUANTILES
from reelhouse.changes.queries import approx_lag_quantiles
from reelhouse.quality.queries import WATCHED_KEYS, approx_hot_keys
from tests.support import read_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (approx_film_audience, FILM_AUDIENCE_SQL),
        (approx_audience_rollup, CINEMA_AUDIENCE_SQL),
    ],
    ids=["film", "rollup"],
)
def test_audience_estimates(spark, folder, query, sql):
    estimates = collect_sorted_rows(query(spark, folder))
    exact_rows = collect_sorted_rows(run_sql(folder, sql))
    assert estimates == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in exact_rows
    ]


def test_lag_quantiles(spark, folder):
    lags_by_table = defaultdict(list)
    for row in read_table(folder, "change_feed"):
        lags_by_table[row["table_name"]].append(
            (row["extracted_at"] - row["changed_at"]).total_seconds()
        )
    for table, row_count, *estimates in collect_sorted_rows(
        approx_lag_quantiles(spark, folder)
    ):
        lags = np.array(lags_by_table.pop(table))
        assert row_count == len(lags)
        for quantile, estimate in zip(LAG_QUANTILES.values(), estimates, strict=True):
            assert (
                (lags < estimate).mean() - 0.002
                <= quantile
                <= (lags <= estimate).mean() + 0.002
            )
    assert not lags_by_table


def test_hot_keys(spark, folder):
    feed = read_table(folder, "change_feed")
    values_by_source = {
        "change_feed.row_key": [
            f"{row['table_name']}/{row['row_key']}" for row in feed
        ],
        **{
            f"{table}.{key}": [row[key] for row in read_table(folder, table)]
            for table, key in WATCHED_KEYS
        },
    }
    estimated_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(approx_hot_keys(spark, folder))
    }
    for source, values in values_by_source.items():
        for value, exact_count in Counter(
            str(value) for value in values if value is not None
        ).items():
            estimate = estimated_counts.pop((source, value), None)
            if estimate is None:
                assert exact_count < 0.01 * len(values)
            else:
                assert abs(estimate - exact_count) <= 0.005 * len(values) <= exact_count
    assert not estimated_counts
