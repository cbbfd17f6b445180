"""Toxicity filtering with a document-level CNN classifier and per-language thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from reelhouse.llm.arrays import Batches, chunk_text_batches
from reelhouse.llm.batching import map_texts
from reelhouse.llm.frames import (
    broadcast_if_small,
    document_id,
    text_hash,
    deterministic_uniform,
    exclude_documents,
)
from reelhouse.llm.text_cnn import NetworkSettings, TextNetwork, fit_network
from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import delete_spilled_tables, spill

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    max_training_rows: int = 20_000
    max_training_bytes: int = 16 << 20
    """The network is trained on the driver, on a random sample of labelled rows within both limits.
    Texts are never truncated. The remaining labelled rows are used to calibrate the thresholds."""
    calibration_share: float = 0.1
    """Fraction of labelled rows held out for calibration, even if they fit within the limits."""
    default_threshold: float = 0.7
    threshold_inertia: float = 4.0
    """Penalty, in misclassified rows, per unit of distance from the default threshold."""
    network: NetworkSettings = NetworkSettings()


@dataclass(frozen=True)
class ToxicityModel:
    network: TextNetwork
    thresholds: DataFrame
    """One (`lang`, `threshold`) row per language with calibration data."""
    default_threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `lang`, `score`, `threshold` and `rejected` for each row.

        Scores depend only on the text; null or empty text is scored as having no words. A null
        `lang` is treated as a separate language, and unseen languages use the default threshold.
        Duplicate rows are each scored, and empty input returns no rows.
        """
        scored = _score_documents(docs, self.network)
        join_key = struct("lang").alias("language")
        thresholds = self.thresholds.select(join_key, "threshold")
        threshold = coalesce("threshold", lit(self.default_threshold))
        return lookup_join(
            scored.select("*", join_key), thresholds, "language", "left"
        ).select(
            *scored.columns,
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("rejected"),
        )

    def remove_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of `docs` that `judge` rejects, keeping all columns."""
        return exclude_documents(docs, self.judge(docs).where("rejected"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the rows of `docs` labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other label values are ignored, and conflicts resolve to 1. With no labels, every score is 0.5.
    """
    labels = spill(
        labels.select(document_id(), col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .join(docs.select(document_id()).distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = _sample_training_data(docs, labels, settings)
    examples = sample.toArrow().sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending")]
    )
    network = fit_network(
        examples["text"], examples["toxic"].to_numpy(), settings.network
    )

    holdout = broadcast_if_small(labels.join(sample, "doc_id", "left_anti"))
    scored = _score_documents(docs.join(holdout, "doc_id", "left_semi"), network).join(
        holdout, "doc_id"
    )
    thresholds = spill(tune_language_thresholds(scored, settings))
    delete_spilled_tables(labels, sample)
    return ToxicityModel(network, thresholds, settings.default_threshold)


def tune_language_thresholds(
    labelled: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Select the lowest-cost `threshold` per language from rows of `lang`, `score` and `toxic`.

    The cost is the number of misclassified rows plus a penalty for deviating from the default, so
    languages with little data stay close to the default.
    """

    def evaluate_threshold(step: Column) -> Column:
        def add_errors(acc: Column, bucket: Column) -> Column:
            return acc + when(bucket.step >= step, bucket.clean).otherwise(bucket.toxic)

        threshold = step / _THRESHOLD_STEPS
        penalty = settings.threshold_inertia * F.abs(
            threshold - settings.default_threshold
        )
        cost = aggregate("histogram", penalty, add_errors)
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    candidates = transform(
        sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_threshold
    )
    return (
        labelled.groupBy("lang", floor(col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("step", "toxic", "clean"))).alias(
                "histogram"
            )
        )
        .select("lang", array_min(candidates)["threshold"].alias("threshold"))
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Materialize a deterministic sample of distinct labelled texts within the training limits."""
    sample_key = deterministic_uniform("doc_id")
    candidates = labels.where(sample_key >= settings.calibration_share).orderBy(
        sample_key, "doc_id"
    )
    texts = docs.select(document_id(), text_hash(), "text")
    sort_keys = [sample_key, "doc_id", "text_hash"]
    sampled_labels = (
        texts.join(broadcast(candidates.limit(settings.max_training_rows)), "doc_id")
        .groupBy("text_hash", octet_length("text").alias("size"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .where(col("size") <= settings.max_training_bytes)
        .orderBy(*sort_keys)
        .limit(settings.max_training_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(col("bytes_so_far") <= settings.max_training_bytes)
        .select("doc_id", "text_hash", "toxic")
    )
    return spill(
        texts.join(broadcast(sampled_labels), ["doc_id", "text_hash"]).distinct()
    )


def _score_batches(packed_network: bytes, batches: Batches) -> Batches:
    network = TextNetwork.from_bytes(packed_network)
    for chunk in chunk_text_batches(batches):
        scores = pa.array(network.predict(chunk["text"]))
        yield chunk.drop_columns("text").append_column("score", scores)


def _score_documents(docs: DataFrame, network: TextNetwork) -> DataFrame:
    texts = docs.select(document_id(), text_hash(), col("lang").cast("string"), "text")
    schema = "doc_id long, text_hash long, lang string, score double"
    return map_texts(texts, partial(_score_batches, network.to_bytes()), schema)
