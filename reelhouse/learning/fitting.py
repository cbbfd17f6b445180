"""Shared feature engineering, training and scoring helpers for the supervised models.

Each model builds a single DataFrame of examples. Rows to be scored have a null `label` from the
start, which prevents target leakage into features or coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import spill_and_measure

NUM_FOLDS = 8
L2_REG_PARAM = 1e-3


def assign_fold(id_col: str) -> Column:
    """Assign each example to a cross-fitting fold by hashing `id_col`."""
    return pmod(xxhash64(id_col), NUM_FOLDS).alias("fold")


def mean_label(examples: DataFrame, fallback: float) -> float:
    """Return the mean label, or `fallback` if there are no labelled examples."""
    return examples.agg(coalesce(avg("label"), lit(fallback))).first()[0]


def with_target_encoding(
    examples: DataFrame, keys: Iterable[str], mean: float, prior_rows: float
) -> DataFrame:
    """Add `<key>_effect` for each key: its out-of-fold target encoding, centred on `mean`.

    Only labels from other folds are used, so an example's own label never leaks. The encoding is
    smoothed with `prior_rows` pseudo-observations at the mean, and is zero for unseen values.
    """
    encoded = examples
    for key in keys:
        fold_stats = examples.groupBy(key, "fold").agg(
            zero_if_null(F.sum(col("label") - mean)).alias("excess"),
            count("label").alias("labels"),
        )
        residual_sum, label_count = (
            F.sum(stat_col).over(Window.partitionBy(key)) - col(stat_col)
            for stat_col in ("excess", "labels")
        )
        effect_col = f"{key}_effect"
        effects = fold_stats.select(
            key, "fold", (residual_sum / (label_count + prior_rows)).alias(effect_col)
        )
        encoded = lookup_join(encoded, effects, [key, "fold"], "left").fillna(
            {effect_col: 0.0}
        )
    return encoded


@dataclass(frozen=True)
class LinearModel:
    """An MLlib estimator factory and its inverse link function."""

    estimator: Callable[[], Estimator]
    response: Callable[[Column], Column] = lambda predictor: predictor
    """Inverse link function that maps the linear predictor to the score."""


LOGISTIC_REGRESSION = LinearModel(
    estimator=lambda: LogisticRegression(regParam=L2_REG_PARAM, tol=1e-4),
    response=lambda log_odds: 1 / (1 + exp(-log_odds)),
)
LINEAR_REGRESSION = LinearModel(
    estimator=lambda: LinearRegression(regParam=L2_REG_PARAM)
)


def fit_and_score(
    examples: DataFrame,
    features: Mapping[str, Column],
    model: LinearModel,
    passthrough_cols: list[str],
    fallback: float,
) -> DataFrame:
    """Fit on labelled examples and return `passthrough_cols` and `score` for the unlabelled ones.

    Null features are treated as zero. If the label is constant, training is skipped and the score
    is that constant, or `fallback` if there are no labels. Scoring uses a column expression, so the
    model is never serialized to the executors.
    """
    feature_cols = (
        zero_if_null(value).cast("double").alias(name)
        for name, value in features.items()
    )
    dataset, label_range = spill_and_measure(
        examples.select(*passthrough_cols, col("label").cast("double"), *feature_cols),
        least=coalesce(F.min("label"), lit(fallback)),
        greatest=coalesce(F.max("label"), lit(fallback)),
    )
    score = lit(label_range["least"])
    if label_range["least"] < label_range["greatest"]:
        vector = array_to_vector(array(*features)).alias("features")
        fitted = model.estimator().fit(
            dataset.dropna(subset="label").select("label", vector)
        )
        terms = (
            float(weight) * col(name)
            for name, weight in zip(features, fitted.coefficients)
        )
        score = model.response(sum(terms, lit(fitted.intercept)))
    return dataset.where(isnull("label")).select(
        *passthrough_cols, score.alias("score")
    )


def log_count(value: Column) -> Column:
    """Return ln(1 + value), treating negative and null values as zero."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
