"""A quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

The corpus is a mixture of good and bad text. Subtracting the positives' contribution from the
corpus loss gives an unbiased estimate of the negatives' loss, which is clamped at zero (Kiryo et
al., 2017):

    risk = prior * E_positive[loss(g)] + max(0, E_corpus[loss(-g)] - prior * E_positive[loss(-g)])

With logistic loss and a linear g, this is the maximum of two convex functions, so it can be
minimised with Newton's method. Each step takes one full pass over the materialised features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, floor, lit

from reelhouse.llm.arrays import Batches, to_list_array, chunk_text_batches
from reelhouse.llm.batching import map_texts
from reelhouse.llm.frames import document_id, text_hash
from reelhouse.llm.numerics import sigmoid, softplus
from reelhouse.llm.style_features import FEATURE_COUNT, style_features
from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import spill_and_measure

# One weight per feature, followed by the intercept.
_NUM_WEIGHTS = FEATURE_COUNT + 1
_TOLERANCE = 1e-5
_SCORE_BINS = 1000


@dataclass(frozen=True)
class _Quadratic:
    """A function's value, gradient and Hessian at one point, packed into a flat array."""

    terms: np.ndarray

    @classmethod
    def of(cls, value: float, gradient: np.ndarray, hessian: np.ndarray) -> _Quadratic:
        return cls(np.concatenate([[value], gradient, hessian.ravel()]))

    def newton(self) -> tuple[float, np.ndarray]:
        """Return the minimum of the quadratic approximation and the Newton step that reaches it."""
        gradient = self.terms[1 : _NUM_WEIGHTS + 1]
        hessian = self.terms[_NUM_WEIGHTS + 1 :]
        step = -np.linalg.solve(hessian.reshape(_NUM_WEIGHTS, _NUM_WEIGHTS), gradient)
        return self.terms[0] + gradient @ step / 2, step


def _featurize(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        offsets = np.arange(len(chunk) + 1) * FEATURE_COUNT
        features = to_list_array(style_features(chunk["text"]).ravel(), offsets)
        yield chunk.drop_columns("text").append_column("features", features)


def _summed_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total logistic loss with every row labelled negative, as `_Quadratic` terms."""
    logits = features @ weights
    probs = sigmoid(logits)
    hessian = features.T * (probs * (1 - probs)) @ features
    return _Quadratic.of(softplus(logits).sum(), probs @ features, hessian).terms


def _partition_losses(weights: np.ndarray, batches: Batches) -> Batches:
    totals = np.zeros((3, 1 + _NUM_WEIGHTS + _NUM_WEIGHTS**2))
    for batch in batches:
        features = np.ones((len(batch), _NUM_WEIGHTS))
        features[:, :-1] = (
            batch["features"].flatten().to_numpy().reshape(-1, FEATURE_COUNT)
        )
        positives = features[batch["trusted"].to_numpy(zero_copy_only=False)]
        totals += [_summed_loss(x, weights) for x in (-positives, positives, features)]
    yield pa.record_batch({"term": np.arange(totals.size), "total": totals.ravel()})


def _minimise_max_risk(
    risk_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Minimise the maximum of two convex risks plus a ridge penalty, using damped Newton steps."""
    penalty = np.diag([*[ridge] * FEATURE_COUNT, ridge * 1e-3])

    def compute_newton_step(point: np.ndarray) -> tuple[float, float, np.ndarray]:
        penalty_terms = _Quadratic.of(
            point @ penalty @ point / 2, penalty @ point, penalty
        ).terms
        first, second = (risk + penalty_terms for risk in risk_fn(point))
        # By duality, the step comes from the convex combination with the highest minimum.
        combinations = (
            _Quadratic(first + alpha * (second - first))
            for alpha in np.linspace(0, 1, 201)
        )
        predicted_min, step = max(
            map(_Quadratic.newton, combinations), key=lambda result: result[0]
        )
        objective = max(first[0], second[0])
        return objective, objective - predicted_min, step

    objective, predicted_decrease, step = compute_newton_step(weights)
    while predicted_decrease > _TOLERANCE:
        trial = compute_newton_step(weights + step)
        if trial[0] <= objective - predicted_decrease / 10:
            weights, (objective, predicted_decrease, step) = weights + step, trial
        else:
            predicted_decrease, step = predicted_decrease / 2, step / 2
    return weights


def _score(weights: np.ndarray) -> Column:
    *coefficients, intercept = weights.tolist()
    terms = (col("features")[index] * coef for index, coef in enumerate(coefficients))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def _score_rows(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    return features_df.select("doc_id", "text_hash", _score(weights).alias("score"))


def _estimate_prior(features_df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    `weights` must rank the positives first. Above a score that only good text reaches, the fraction
    of the corpus divided by the fraction of positives equals the prior. Overestimating the prior
    lets the risk go negative, so the estimate is reduced by one standard error.
    """
    score_bin = floor(_score(weights) * _SCORE_BINS).alias("bin")
    bins = features_df.groupBy(score_bin).agg(count("*"), count_if("trusted"))
    corpus, positive = (
        np.array(sorted(bins.collect(), reverse=True), float)[:, 1:].cumsum(axis=0).T
    )
    error = 1 / np.sqrt(corpus[-1]) + 1 / np.sqrt(positive[-1])
    corpus, positive = (
        counts[positive > 0] / counts[-1] for counts in (corpus, positive)
    )
    best_bin = np.argmin((corpus + error) / positive)
    return float(corpus[best_bin] / positive[best_bin] / (1 + error / 2))


@dataclass(frozen=True)
class QualityClassifier:
    weights: np.ndarray
    prior: float
    """The estimated fraction of good text in the corpus."""
    corpus_scores: DataFrame
    """The output of `score` for the training corpus, available without rereading the corpus."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash` and a `score` in [0, 1] per row, based only on its text.

        Null and empty texts get the same score.
        """
        return _score_rows(_with_features(docs), self.weights)


def _with_features(docs: DataFrame) -> DataFrame:
    schema = "doc_id long, text_hash long, features array<float>"
    return map_texts(
        docs.select(document_id(), text_hash(), "text"), _featurize, schema
    )


def fit_quality_classifier(
    docs: DataFrame, positives: DataFrame, ridge: float = 1e-4
) -> QualityClassifier:
    """Train on all of `docs`, labelling rows whose `doc_id` is in `positives` as positive.

    Duplicate rows in `docs` count separately. Duplicate or unmatched IDs in `positives` are
    ignored. If no row is labelled positive, training is skipped and every score is 0.5.
    """
    labels = positives.select(document_id(), lit(True).alias("trusted")).distinct()
    features_df, counts = spill_and_measure(
        lookup_join(_with_features(docs), labels, "doc_id", "left").fillna(
            {"trusted": False}
        ),
        trusted=count_if("trusted"),
        all=count("*"),
    )

    def compute_mean_losses(weights: np.ndarray) -> np.ndarray:
        """Return mean losses: positives as positive, positives as negative, corpus as negative."""
        partial_sums = features_df.select("features", "trusted").mapInArrow(
            partial(_partition_losses, weights), "term long, total double"
        )
        totals = np.array(sorted(partial_sums.groupBy("term").sum("total").collect()))[
            :, 1
        ]
        return totals.reshape(3, -1) / [
            [counts["trusted"]],
            [counts["trusted"]],
            [counts["all"]],
        ]

    def compute_positive_vs_corpus_risk(
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        positive, _, corpus = compute_mean_losses(weights)
        return positive + corpus, positive + corpus

    def compute_non_negative_risk(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positive, positive_as_negative, corpus = compute_mean_losses(weights)
        return (
            prior * positive,
            prior * positive + corpus - prior * positive_as_negative,
        )

    weights, prior = np.zeros(_NUM_WEIGHTS), 0.5
    if counts["trusted"]:
        ranking_weights = _minimise_max_risk(
            compute_positive_vs_corpus_risk, weights, ridge
        )
        prior = _estimate_prior(features_df, ranking_weights)
        weights = _minimise_max_risk(compute_non_negative_risk, ranking_weights, ridge)
    return QualityClassifier(weights, prior, _score_rows(features_df, weights))
