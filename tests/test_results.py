"""Compare every query that has an exact result with its DuckDB reference SQL."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelhouse.operators.sequences import HOT_GROUP_SETTING
from reelhouse.reports import REPORTS
from reelhouse.session import run_concurrently
from tests.support import assert_matches_sql, settings


def _get_expected_sql(name: str) -> str | None:
    module = REPORTS[name].__module__.replace(".queries", ".expected")
    if find_spec(module) is None:
        return None
    return getattr(import_module(module), f"{name.upper()}_SQL", None)


EXPECTED_SQL_BY_REPORT = {
    name: sql for name in REPORTS if (sql := _get_expected_sql(name))
}


def test_only_approximate_and_ml_reports_lack_reference_sql():
    without_sql = (
        name
        for name in REPORTS
        if name not in EXPECTED_SQL_BY_REPORT and not name.startswith("approx_")
    )
    modules = {
        REPORTS[name].__module__ for name in without_sql if name != "actor_influence"
    }
    assert modules == {"reelhouse.learning.queries"}


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_REPORT)
def test_result_matches_sql(spark, small, awkward, empty, name):
    def check_report(folder: str) -> None:
        result_df = REPORTS[name](spark, folder)
        assert_matches_sql(result_df, folder, EXPECTED_SQL_BY_REPORT[name])
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            node
            for node in ("Cartesian", "NestedLoopJoin", "EvalPython")
            if node in plan
        ]

    run_concurrently(spark, check_report, [small, awkward, empty])


@pytest.mark.parametrize(
    "name",
    [
        "customer_history",
        "order_status_transitions",
        "price_audit_as_of",
        "replication_lag",
        "log_gaps",
        "update_churn",
        "next_run_asof",
        "sync_outages",
        "similar_casts",
    ],
)
def test_result_matches_sql_when_hot_groups_are_split(spark, awkward, name):
    with settings(spark, {HOT_GROUP_SETTING: "2"}):
        assert_matches_sql(
            REPORTS[name](spark, awkward), awkward, EXPECTED_SQL_BY_REPORT[name]
        )
