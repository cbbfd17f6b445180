"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths,
and totals, quantiles and truncation statistics can all be derived from suffix sums over them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.arrays import Batches, chunk_text_batches
from reelhouse.llm.batching import map_texts
from reelhouse.llm.frames import with_prefix_sums
from reelhouse.llm.tokenizer import Encoder, TokenizerFile
from reelhouse.operators.frames import explode_rows
from reelhouse.storage.scratch import spill_and_measure


def _count_tokens(tokenizer: TokenizerFile, batches: Batches) -> Batches:
    encoder = Encoder(tokenizer)
    for chunk in chunk_text_batches(batches):
        yield pa.record_batch({"length": np.diff(encoder.encode(chunk["text"])[1])})


def length_histogram(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return one row per distinct document `length`, in tokens.

    `n_docs` counts documents of that length; `docs_longer` and `tokens_longer` count the longer
    documents and their tokens. `truncated_tokens` is the number of tokens left after truncating
    every document to that length. `quantile` is the fraction of documents at or below it.
    `total_docs` and `total_tokens` are the same in all rows.

    Duplicate rows in `docs` are all counted. Null or empty text has length 0, and empty input
    returns no rows.
    """
    lengths = map_texts(
        docs.select("text"), partial(_count_tokens, tokenizer), "length long"
    )
    n_docs, length = col("n_docs"), col("length")
    n_tokens = n_docs * length
    counts, totals = spill_and_measure(
        lengths.groupBy("length").agg(count("*").alias("n_docs")),
        docs=F.sum(n_docs),
        tokens=F.sum(n_tokens),
    )
    total_docs, total_tokens = (lit(total).cast("long") for total in totals.values())
    cumulative = with_prefix_sums(
        counts, [length.desc()], docs_longer=n_docs, tokens_longer=n_tokens
    )
    excess_tokens = col("tokens_longer") - length * col("docs_longer")
    return cumulative.select(
        "*",
        (total_tokens - excess_tokens).alias("truncated_tokens"),
        ((total_docs - col("docs_longer")) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `truncated_tokens` and `tokens_lost` for each `context_limit`."""

    def build_report_row(limit: int) -> dict[str, Column]:
        def suffix_sum(bin_value: Column, cumulative_col: str) -> Column:
            return zero_if_null(
                F.max(when(col("length") > limit, bin_value + col(cumulative_col)))
            )

        docs_cut = suffix_sum(col("n_docs"), "docs_longer")
        tokens_lost = (
            suffix_sum(col("n_docs") * col("length"), "tokens_longer")
            - docs_cut * limit
        )
        return {
            "context_limit": lit(limit).cast("long"),
            "docs_cut": docs_cut,
            "truncated_tokens": zero_if_null(F.max("total_tokens")) - tokens_lost,
            "tokens_lost": tokens_lost,
        }

    return histogram.select(explode_rows(map(build_report_row, limits)))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the minimum `length` covering that fraction of docs.

    `length` is null if there are no documents.
    """

    def build_quantile_row(probability: float) -> dict[str, Column]:
        fraction = Fraction(probability).limit_denominator(10**6)
        docs_covered = col("total_docs") - col("docs_longer")
        meets_quantile = (
            docs_covered * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        return {
            "share": lit(float(probability)),
            "length": F.min(when(meets_quantile, col("length"))),
        }

    return histogram.select(explode_rows(map(build_quantile_row, probabilities)))
