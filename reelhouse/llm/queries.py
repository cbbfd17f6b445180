"""Queries that run each operator on a directory of tables, using the production corpus settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.decontamination import build_index, find_contamination
from reelhouse.llm.jaccard import JaccardJoin
from reelhouse.llm.mixing import Mix, assign_cyclic_weights
from reelhouse.llm.quality_classifier import fit_quality_classifier
from reelhouse.llm.quality_rules import evaluate_rules
from reelhouse.llm.sharding import hilbert_shards
from reelhouse.llm.token_counts import length_histogram
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.tokenizer import TokenizerFile
from reelhouse.llm.toxicity import fit_toxicity
from reelhouse.storage.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2
SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "size")
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7
GOOD_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _prediction_columns(held_out: Column, min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    results, _ = evaluate_rules(read_table(spark, sf_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as binary token files, then read them back as one row per document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(docs, output_dir, TokenizerFile.load(), END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return (
        JaccardJoin.of(read_table(spark, sf_dir, "documents")).groups().drop("n_rows")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight balanced shards on a Hilbert curve over source, language and size.

    `law` names the balancing criterion. Adding a shard shifts the shard boundaries, so
    `grown_shard` (a row's stable assignment with one more shard) is always null.
    """
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (zero_if_null(octet_length("text")).cast("long") + 1).alias("size"),
        zero_if_null(crc32("text")).alias("text_crc32"),
        "source",
        "lang",
    )
    return hilbert_shards(metadata, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words and benchmark items matched in each document by 13-word n-gram overlap."""
    index = build_index(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "index")
    )
    return find_contamination(index, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix sized at 150% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        Mix.of(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .decisions()
        .drop("rate")
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token length's quantile and the tokens remaining at that context limit."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), TokenizerFile.load()
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return model.judge(docs).select(
        *_prediction_columns(held_out, TOXIC_SCORE), "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside a held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    positives = read_table(spark, sf_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    scores = fit_quality_classifier(docs, positives).corpus_scores
    return scores.select(*_prediction_columns(held_out, GOOD_QUALITY_SCORE))
