"""Build each document's set of word n-grams, ordered by ascending document frequency.

Frequencies are computed by shuffling packed arrays from blocks to buckets and back. Documents are
hash-partitioned into blocks. Each block sends each of its distinct n-grams once to the bucket that
counts it, and the bucket returns the totals in request order. This pre-aggregation avoids skew: an
n-gram in a third of all documents costs its bucket no more than one that occurs once per block.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    owners,
    pack_binary,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from reelhouse.llm.words import NON_SPACE, hash_strings, splitmix64, split_words
from reelhouse.session import parallelism

# An n-gram's key is its frequency class followed by this many bits of its hash.
_HASH_BITS = 58
_SET_SCHEMA = "doc_id long, size long, commonness double, prefix array<long>, shared long, grams binary"


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their `n`-word shingles reaches `threshold`."""

    n: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_bytes: int = 4 << 20
    """Target bytes of text that a task shingles at a time. Does not affect results."""

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def suffix_length(self, size):
        """Return how many of a set's most frequent n-grams prefix filtering can safely skip."""
        return (size * self.threshold.numerator - 1) // self.threshold.denominator

    def overlap_needed(self, total_size):
        """Return the minimum overlap for a match between sets whose sizes sum to `total_size`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-total_size * numerator // (numerator + denominator))


def _shingle_hashes(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    words = split_words(texts, NON_SPACE)
    # Zero-pad each text so that a text with fewer than n words still yields one shingle.
    starts = lengths_to_offsets(words.counts + n - 1)
    padded_hashes = np.zeros(starts[-1] + n, np.uint64)
    word_hashes = hash_strings(words.vocabulary.to_numpy(zero_copy_only=False))
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        window_hashes = splitmix64(
            window_hashes + padded_hashes[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    return window_hashes[
        concat_ranges(starts[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def _shingle_sets(
    texts: pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct hashes and its distinct (text index, hash index) pairs."""
    hashes, offsets = _shingle_hashes(texts, n)
    hashes, hash_indexes = np.unique(hashes, return_inverse=True)
    pairs = np.sort(owners(offsets) << 32 | hash_indexes)
    pairs = pairs[run_start_mask(pairs)]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _build_frequency_requests(block: pa.Table, n: int, buckets: int) -> pa.Table:
    hashes, _, hash_indexes = _shingle_sets(block["text"], n)
    # The high bits select the bucket and the low 32 bits identify the n-gram within it. N-grams
    # that collide on both are counted together, which may affect ordering but cannot lose a match.
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "names": pack_binary(hashes.astype(np.uint32), offsets),
            "counts": pack_binary(np.bincount(hash_indexes).astype(np.uint32), offsets),
        }
    )


def _compute_frequency_classes(bucket: pa.Table) -> pa.Table:
    """Compute frequency classes: 0 for a document frequency of 1, plus 2 for each doubling."""
    ngram_ids, offsets = unpack_binary(bucket["names"], np.uint32)
    _, indexes = np.unique(ngram_ids, return_inverse=True)
    totals = np.bincount(indexes, unpack_binary(bucket["counts"], np.uint32)[0])
    classes = np.minimum(
        np.ceil(2 * np.log2(totals)), (1 << 64 - _HASH_BITS) - 1
    ).astype(np.uint8)
    request_keys = bucket.select(["block", "bucket"])
    return request_keys.append_column("classes", pack_binary(classes[indexes], offsets))


def _rank(block: pa.Table, responses: pa.Table, similarity: Similarity) -> pa.Table:
    hashes, text_indexes, hash_indexes = _shingle_sets(block["text"], similarity.n)
    classes, _ = unpack_binary(responses.sort_by("bucket")["classes"])
    keys = classes.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS

    is_shared = classes[hash_indexes] > 0
    sizes = np.bincount(text_indexes, minlength=len(block))
    n_shared = np.bincount(text_indexes[is_shared], minlength=len(block))
    prefix_lengths = np.clip(n_shared - similarity.suffix_length(sizes), 0, n_shared)
    is_candidate = prefix_lengths > 0
    ngrams = keys[hash_indexes[is_shared & is_candidate[text_indexes]]]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    for text_index in np.flatnonzero(is_candidate):
        ngrams[offsets[text_index] : offsets[text_index + 1]].sort()

    prefixes = ngrams[concat_ranges(offsets[:-1], prefix_lengths)]
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    class_sums = np.bincount(owners(prefix_offsets), prefixes >> _HASH_BITS, len(block))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "commonness": class_sums / (sizes - similarity.suffix_length(sizes)),
            "prefix": to_list_array(prefixes.view(np.int64), prefix_offsets),
            "shared": np.diff(offsets),
            "grams": pack_binary(ngrams, offsets),
        }
    )


def ranked_sets(
    texts: DataFrame, skipped: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """Return a ranked n-gram set per row of `texts` (unique `doc_id`, `text`) not in `skipped`.

    `size` is the number of distinct n-grams. `grams` packs the keys of those that also occur in
    another document, rarest first; `shared` counts them, and `prefix` lists those before the
    suffix. If every n-gram in a document's prefix is unique to it, the document cannot match any
    other, so `grams` and `prefix` are empty and `shared` is 0. `commonness` is the mean frequency
    class of the prefix; among near duplicates, it is highest for the least edited copy.
    """
    spark = texts.sparkSession
    n_blocks = max(
        ceil(text_bytes / similarity.block_bytes), spark.sparkContext.defaultParallelism
    )

    def repartition_by(df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartitionById(min(n_blocks, parallelism(spark)), partition_col)

    # Union in the skipped IDs as null-text rows that sort first, to avoid an anti-join on `texts`.
    has_text = col("text").isNotNull()
    combined_df = texts.where(has_text).unionByName(skipped, allowMissingColumns=True)
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    row_number = F.row_number().over(
        Window.partitionBy("block", "doc_id").orderBy(has_text)
    )
    by_block = (
        repartition_by(combined_df.withColumn("block", block_id), "block")
        .withColumn("place", row_number)
        .where((col("place") == 1) & has_text)
        .select("block", "doc_id", "text")
        .groupBy("block")
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, similarity.n, buckets=n_blocks)

    def rank_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _rank(block, responses, similarity)

    requests = by_block.applyInArrow(
        build_requests, "block int, bucket int, names binary, counts binary"
    )
    by_bucket = repartition_by(requests, "bucket").groupBy("bucket")
    responses = by_bucket.applyInArrow(
        _compute_frequency_classes, "block int, bucket int, classes binary"
    )
    cogrouped = by_block.cogroup(repartition_by(responses, "block").groupBy("block"))
    return cogrouped.applyInArrow(rank_block, _SET_SCHEMA)
