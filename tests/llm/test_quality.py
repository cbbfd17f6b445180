"""Tests for the quality rules and classifier: metrics, parameter recovery and held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelhouse.llm import queries
from reelhouse.llm.quality_classifier import fit_quality_classifier
from reelhouse.llm.quality_rules import LabelModel, filter_by_rules, evaluate_rules
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    mean_by_label,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    get_python_operators,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_mixed_corpus(size: int, good_share: float) -> list[tuple[int, str]]:
    """Generate prose for IDs below `size * good_share` and low-quality text for the rest."""
    rng = Random(6)
    generators = [
        prose if doc_id < size * good_share else junk for doc_id in range(size)
    ]
    return [
        (doc_id, generators[doc_id](rng, rng.randint(40, 200)))
        for doc_id in range(size)
    ]


def test_metrics_match_python_reference(spark):
    rng = Random(7)
    fragments = ["a ", "a ", "b ", "A\t", "#> ", "\n", "a\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments[:n], k=rng.randint(0, 90)))
        for n in [3, 6, 8] * 60
    ]
    texts += ["a " * 8, "a " * 9, "ab c " * 4 + "a bc " * 4]
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(texts, 100)
    ] + make_edge_case_rows()
    results_df, _ = evaluate_rules(documents(spark, rows))
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in rows
    )
    assert collect_sorted_rows(results_df.select("doc_id", *METRIC_COLUMNS)) == expected
    assert results_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(8)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}
    true_labels = np.where(rng.random((20_000, 1)) < 0.65, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < list(accuracies.values()), true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < [0.5, 0.9, 0.7, 1]
    votes_df = create_literal_df(spark, votes.tolist(), "a int, b int, c int, d int")
    model = LabelModel.fit(votes_df, {name: col(name) for name in accuracies})
    assert model.prior == pytest.approx(0.65, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_rules_drop_low_quality_but_allow_one_negative_vote_without_python_operators(
    spark,
):
    symbol_heavy_text = prose(Random(9), 60) + " " + "$" * 10
    baseline, _ = get_python_operators(spark)
    results_df, _ = evaluate_rules(
        documents(spark, [*generate_mixed_corpus(200, 0.8), (-1, symbol_heavy_text)])
    )
    assert collect_sorted_rows(results_df.where("kept").select("doc_id")) == list(
        zip(range(-1, 160))
    )
    assert results_df.where("doc_id = -1").first().votes.symbols == -1
    assert get_python_operators(spark, baseline)[1] == []


def test_rules_handle_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted_rows(filter_by_rules(docs_df)) == [
        row for row in collect_sorted_rows(docs_df) if row[0] not in range(6)
    ]
    assert filter_by_rules(documents(spark, [])).count() == 0


def test_rule_results_match_labels(spark, small):
    results_df = queries.rule_verdicts(spark, small).where("NOT base_failed")
    pass_rates = mean_by_label(results_df, small, "quality", "kept")
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_classifier_learns_prior_and_quality_from_positive_labels_only(
    spark, good_share
):
    docs_df = documents(spark, generate_mixed_corpus(1500, good_share))
    num_good = int(1500 * good_share)
    classifier = fit_quality_classifier(
        docs_df, spark.range(0, num_good, 3).toDF("doc_id")
    )
    assert classifier.prior == pytest.approx(good_share, abs=0.05)
    unlabelled_scores = collect_sorted_rows(
        classifier.score(docs_df.where("doc_id % 3 > 0")).select("doc_id", "score")
    )
    assert (
        np.mean(
            [
                (score >= 0.3) == (doc_id < num_good)
                for doc_id, score in unlabelled_scores
            ]
        )
        > 0.98
    )


def test_classifier_handles_edge_cases_and_empty_input(spark):
    positives_df = create_literal_df(
        spark, [(10,), (10,), (None,), (999,)], "doc_id long"
    )
    scores = collect_sorted_rows(
        fit_quality_classifier(
            make_edge_case_documents(spark), positives_df
        ).corpus_scores
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in scores
    )
    untrained_classifier = fit_quality_classifier(documents(spark, []), positives_df)
    assert untrained_classifier.corpus_scores.count() == 0
    assert (
        untrained_classifier.score(documents(spark, [(1, None)])).first().score == 0.5
    )


def test_classifier_predictions_match_held_out_labels(spark, small):
    scored_df = queries.quality_scores(spark, small).where("held_out")
    positive_rates = mean_by_label(scored_df, small, "quality", "predicted")
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97
