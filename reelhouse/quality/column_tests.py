"""Declarative `unique` and `not_null` column tests for built models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from reelhouse.marts.build import MartStore
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.operators.frames import create_literal_df, explode_rows, union_all
from reelhouse.operators.joins import lookup_join
from reelhouse.quality.rules import NOT_NULL, status
from reelhouse.storage.scratch import spill

UNIQUE = "unique"

# A failing row is identified by the first of these columns present in its model.
ROW_IDS = ("film_id", "actor_id", "customer_id", "cinema_id")


class ColumnTest(NamedTuple):
    model: str
    column: str
    kind: str


def _make_column_tests(model: str, kind: str, columns: str) -> list[ColumnTest]:
    return [ColumnTest(model, column, kind) for column in columns.split()]


# The documented model constraints. The last two film_ratings columns are documented but missing
# from that model, so their tests fail; they are computed in `film_actor_stats`.
MODEL_TESTS = (
    *_make_column_tests("films", UNIQUE, "film_id"),
    *_make_column_tests(
        "films", NOT_NULL, "film_id title release_date price rating user_rating"
    ),
    *_make_column_tests("actors", UNIQUE, "actor_id"),
    *_make_column_tests("actors", NOT_NULL, "actor_id"),
    *_make_column_tests("film_actors", NOT_NULL, "film_id actor_id"),
    *_make_column_tests("film_ratings", UNIQUE, "film_id"),
    *_make_column_tests(
        "film_ratings", NOT_NULL, "film_id title release_date price user_rating"
    ),
    *_make_column_tests("film_ratings", NOT_NULL, "actor_count avg_actor_rating"),
)


def _build_default_results(
    spark: SparkSession, models: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return one row per test with its default violation count: 0, or null if it cannot run."""
    if unknown_kinds := {test.kind for test in tests} - {UNIQUE, NOT_NULL}:
        raise ValueError(f"unknown kinds of test: {', '.join(sorted(unknown_kinds))}")
    return create_literal_df(
        spark,
        (
            (index, *test, 0 if _can_run(test, models) else None)
            for index, test in enumerate(tests)
        ),
        "test_id int, model string, column_name string, test string, unbroken bigint",
    )


def _can_run(test: ColumnTest, models: Mapping[str, DataFrame]) -> bool:
    return test.model in models and test.column in models[test.model].columns


def _collect_test_values(
    spark: SparkSession, models: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Scan each model once, selecting nulls for `not_null` tests and non-nulls for `unique`."""
    value_dfs = [
        create_literal_df(spark, [], "row_id bigint, test_id int, value string")
    ]
    for model, df in models.items():
        test_rows = [
            {
                "test_id": lit(index),
                "value": col(test.column).cast("string"),
                "is_suspect": isnull(test.column) == (test.kind == NOT_NULL),
            }
            for index, test in enumerate(tests)
            if test.model == model and _can_run(test, models)
        ]
        if test_rows:
            row_id = next(
                (col(name) for name in ROW_IDS if name in df.columns), lit(None)
            )
            exploded_df = df.select(
                row_id.cast("bigint").alias("row_id"), explode_rows(test_rows)
            )
            value_dfs.append(exploded_df.where("is_suspect").drop("is_suspect"))
    return union_all(value_dfs)


def run_column_tests(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    tests: Sequence[ColumnTest] = MODEL_TESTS,
) -> DataFrame:
    """Return one result row per test. A missing model or column fails its test with a null count.

    `unique` counts duplicated non-null values, and `not_null` counts rows with a null value.
    """
    defaults_df = _build_default_results(spark, models, tests)
    occurrences = col("copies")
    violations_per_value = when(isnull("value"), occurrences).when(occurrences > 1, 1)
    counts_df = count_occurrences(
        _collect_test_values(spark, models, tests), "test_id", "value"
    )
    failures_df = counts_df.groupBy("test_id").agg(
        F.sum(violations_per_value).alias("found")
    )
    violations = coalesce("found", "unbroken").alias("violations")
    return defaults_df.join(failures_df, "test_id", "left").select(
        "model", "column_name", "test", violations, status(violations).alias("status")
    )


def audit_marts(
    spark: SparkSession, marts: MartStore, tests: Sequence[ColumnTest] = MODEL_TESTS
) -> DataFrame:
    """Run column tests on the published marts only, identifying the film or actor for each failure.

    Returns one row per test and `row_id` with its `failing_rows` count. A test that passes, or that
    cannot run because its mart or column is missing, has a single row with a null `row_id`.
    """
    models = marts.read_present({test.model for test in tests})
    defaults_df = _build_default_results(spark, models, tests)
    occurrences = col("copies")
    counts_df = spill(
        count_occurrences(
            _collect_test_values(spark, models, tests), "test_id", "value", "row_id"
        )
    )
    totals_df = counts_df.groupBy("test_id", "value").agg(
        F.sum(occurrences).alias("copies")
    )
    failures_df = (
        lookup_join(
            counts_df,
            totals_df.where(occurrences > 1),
            ["test_id", "value"],
            "left_semi",
        )
        .unionByName(counts_df.where(isnull("value")))
        .groupBy("test_id", "row_id")
        .agg(F.sum(occurrences).alias("found"))
    )
    failure_count = coalesce("found", "unbroken").alias("failing_rows")
    return defaults_df.join(failures_df, "test_id", "left").select(
        col("model").alias("mart"),
        "column_name",
        "test",
        "row_id",
        failure_count,
        status(failure_count).alias("status"),
    )
