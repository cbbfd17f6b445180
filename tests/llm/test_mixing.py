"""Tests for source mixing: per-source targets, sampling rates and rounding."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelhouse.llm.mixing import Mix, MixSettings, assign_cyclic_weights
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import documents, make_edge_case_documents, get_python_operators
from tests.support import collect_sorted_rows


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: max_copies * sizes[s]
            for s in uncapped
            if uncapped[s] * scale > max_copies * sizes[s]
        }
        if not newly_capped:
            return {
                **capped,
                **{source: weight * scale for source, weight in uncapped.items()},
            }
        capped.update(newly_capped)


def test_tilted_rates_meet_source_targets_without_python_operators(spark):
    rng = Random(10)
    sources = ["B", "a", "b", "hot", "é", "￿", "\U0001f600", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for doc_id, source in enumerate(
            rng.choices(sources, [1, 5, 4, 14, 3, 5, 1, 9], k=3000)
        )
    ]
    docs_df = documents(spark, rows)
    baseline, _ = get_python_operators(spark)
    mix = Mix.of(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    copy_counts = collect_sorted_rows(mix.rows().groupBy("doc_id").count())
    assert get_python_operators(spark, baseline)[1] == []
    assert copy_counts == collect_sorted_rows(
        mix.decisions().where("copies > 0").select("doc_id", "copies")
    )

    decisions = mix.decisions().collect()
    by_source = {
        source: [row for row in decisions if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(sources, (5, 2, 1) * 3)), 1.5, 2
    )
    assert {np.floor(targets[source] / sizes[source]) for source in sources} == {
        0,
        1,
        2,
    }
    for source, source_rows in by_source.items():
        size, rate, sampled_size = np.array(
            [(row.size, row.rate, row.taken) for row in source_rows]
        ).T
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert size @ rate == pytest.approx(targets[source], abs=0.5)
        assert abs(sampled_size.sum() - targets[source]) <= size.max() / 2
        assert (np.abs(sampled_size - rate * size) <= size).all() and (
            sampled_size <= 2 * size
        ).all()
        unclipped = (0 < rate) & (rate < 2)
        assert (
            len(set((np.log(rate[unclipped]) / np.sqrt(size[unclipped])).round(9))) <= 1
        )

    repartitioned_df = docs_df.repartition(5)
    rerun_df = Mix.of(
        repartitioned_df, assign_cyclic_weights(repartitioned_df, (5, 2, 1))
    ).decisions()
    assert (
        collect_sorted_rows(rerun_df.where("copies > 0").select("doc_id", "copies"))
        == copy_counts
    )


def test_custom_sizes_and_weights_meet_budget_with_extreme_tilt(spark):
    sizes = [1] * 200 + [10**9] + [5] * 100
    docs_df = documents(
        spark, [(n, str(size), "en", "ab"[n > 200]) for n, size in enumerate(sizes)]
    )
    weights_df = create_literal_df(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    settings = MixSettings(budget=2.5, max_copies=4, tilt=1)
    decisions_df = Mix.of(
        docs_df, weights_df, settings, col("text").cast("long")
    ).decisions()
    expected_sizes_df = decisions_df.groupBy("source").agg(
        F.sum(col("size") * col("rate"))
    )
    assert collect_sorted_rows(expected_sizes_df) == [
        ("a", pytest.approx(2.5 * sum(sizes))),
        ("b", 0),
    ]


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    mixed_df = Mix.of(
        docs_df, assign_cyclic_weights(docs_df, [1]), MixSettings(budget=9)
    ).rows()
    assert collect_sorted_rows(mixed_df) == [
        row
        for row in collect_sorted_rows(docs_df)
        if row[0] not in range(3)
        for _ in "12"
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows)
    mix = Mix.of(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert collect_sorted_rows(mix.decisions().select("target", "taken")) == [
        (0, 0)
    ] * len(rows)
    assert mix.rows().count() == 0
