"""Tests for the toxicity network and its thresholds. The toxic terms are made-up placeholders."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import queries, toxicity
from reelhouse.llm.text_cnn import NetworkSettings, fit_network
from reelhouse.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    tune_language_thresholds,
)
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mean_by_label,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows

SMALL_NETWORK_SETTINGS = NetworkSettings(buckets=1 << 14, steps=150)


def generate_examples(seed: int, count: int, phrases: tuple[list[str], list[str]]):
    """Generate texts and labels from (clean, toxic) phrase lists; every fourth text is toxic."""
    rng = Random(seed)
    labels = (np.arange(count) % 4 == 0).astype(int)
    texts = [
        f"{prose(rng, 20)} {rng.choice(phrases[y])} {prose(rng, 20)}" for y in labels
    ]
    return texts, labels


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    texts, labels = generate_examples(1, 8, ([""], ["grobnak"]))
    network = fit_network(pa.array(texts), labels, NetworkSettings(buckets=64, steps=3))
    counts, labels = np.array([4, 0, 7]), np.array([1, 0, 0])
    embeddings = np.random.default_rng(2).normal(size=(11, network.filters[0].shape[2]))

    def compute_loss() -> float:
        scores = network.classify(network.pool(embeddings, counts))[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    dense_grads, embedding_grads = network.gradients(embeddings, counts, labels)
    for param, gradient in zip(
        [*network.dense_parameters(), embeddings], [*dense_grads, embedding_grads]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        baseline_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.02
        )
        param[index] -= 1e-3


def test_detects_unseen_inflection_at_end_of_long_text():
    texts, labels = generate_examples(
        3, 300, ([""], ["grobnaks", "grobnaked", "Grobnaking"])
    )
    network = fit_network(pa.array(texts), labels, SMALL_NETWORK_SETTINGS)
    long_text = prose(Random(4), 50_000)
    clean_score, toxic_score, *edge_case_scores = network.predict(
        pa.array([long_text, f"{long_text} GROBNAKISH!", *EDGE_CASE_TEXTS])
    )
    assert max(clean_score, *edge_case_scores) < 0.7 < toxic_score
    assert network.predict(pa.array(["grobnak", EDGE_CASE_TEXTS[4]]))[
        1
    ] == pytest.approx(edge_case_scores[4])


def test_wide_filters_learn_word_order():
    phrases = ["vile kind", "kind words are vile"], ["kind vile"]
    texts, labels = generate_examples(5, 400, (["", *phrases[0]], phrases[1]))
    network = fit_network(pa.array(texts), labels, NetworkSettings(buckets=1 << 14))
    texts, labels = generate_examples(6, 200, phrases)
    assert np.mean((network.predict(pa.array(texts)) >= 0.7) == labels) > 0.95


def test_tunes_threshold_per_language(spark):
    scores = {"de": (0.105, 0.405), "en": (0.1, 0.9), None: (0.855, 0.95)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    labelled_df = create_literal_df(
        spark, [*rows, ("fr", 0.2, 1)], "lang string, score double, toxic int"
    )
    thresholds = collect_sorted_rows(
        tune_language_thresholds(labelled_df, ToxicitySettings())
    )
    assert thresholds == [("de", 0.4), ("en", 0.7), ("fr", 0.7), (None, 0.86)]


def test_model_limits_training_bytes_and_handles_edge_cases(spark, monkeypatch):
    texts, labels = generate_examples(7, 600, ([""], ["grobnak"]))
    labels_df = make_labels_df(
        spark, [*enumerate(labels.tolist()), (0, 0), (1, None), (2, 7), (None, 1)]
    )
    training_texts = []
    monkeypatch.setattr(
        toxicity,
        "fit_network",
        lambda *args: training_texts.extend(args[0]) or fit_network(*args),
    )
    settings = ToxicitySettings(
        max_training_bytes=60_000, network=SMALL_NETWORK_SETTINGS
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df, settings)
    assert 59_000 < sum(len(text.as_py().encode()) for text in training_texts) <= 60_000

    clean_df = make_edge_case_documents(spark)
    toxic_df = documents(spark, [(None, "You grobnak.", None), (11, "Grobnak!", "xx")])
    docs_df = clean_df.unionByName(toxic_df, allowMissingColumns=True)
    assert collect_sorted_rows(model.remove_rejected(docs_df)) == collect_sorted_rows(
        clean_df
    )


def test_model_without_labels_rejects_no_documents(spark):
    model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    predictions_df = model.judge(make_edge_case_documents(spark)).select(
        "score", "rejected"
    )
    assert collect_sorted_rows(predictions_df.distinct()) == [(0.5, False)]
    assert model.judge(documents(spark, [])).count() == 0


def test_toxicity_predictions_match_held_out_labels(spark, small):
    scored_df = queries.toxicity_scores(spark, small).where("held_out")
    positive_rates = mean_by_label(scored_df, small, "toxic", "predicted")
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.8
