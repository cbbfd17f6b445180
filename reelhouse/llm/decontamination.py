"""Detect benchmark text in training documents using a persisted positional inverted index.

The index is partitioned by document. A segment holds a few megabytes of whole documents, with word
positions numbered consecutively, and stores one posting list per term. This bounds every posting
list and search task by the segment size, regardless of how common a word or passage is.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    concat_ranges,
    chunk_text_batches,
    unpack_binary,
)
from reelhouse.llm.batching import map_texts
from reelhouse.llm.frames import document_id, text_hash, exclude_documents
from reelhouse.llm.postings import Postings, merge_spans
from reelhouse.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from reelhouse.operators.frames import union_all
from reelhouse.storage.scratch import new_scratch_path, spill, spill_and_measure

# In each segment, the row with a null term holds the document metadata.
_INDEX_SCHEMA = (
    "segment long, term string, positions binary, "
    "docs array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_MATCH_SCHEMA = "segment long, slot long, item_id string, start long, end long"


@dataclass(frozen=True)
class ContaminationRule:
    window: int = 13
    """Number of consecutive item words that must match. Shorter items must match in full."""
    slop: int = 0
    """Maximum number of extra words within a match. Zero requires an exact phrase match."""
    min_share: Fraction = Fraction(1, 20)
    """Minimum fraction of a document's words that must match to flag it as contaminated."""
    block_bytes: int = 8 << 20
    """Bytes of benchmark text a task holds at once. Larger benchmarks need one search per block."""

    def __post_init__(self):
        if self.window < 1 or self.slop < 0:
            raise ValueError(
                "the window must be positive and the slop must not be negative"
            )


def _build_segments(segment_bytes: int, batches: Batches) -> Batches:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, chunk in enumerate(
        chunk_text_batches(batches, segment_bytes), first_segment_id
    ):
        words = split_words(chunk["text"], ALPHANUMERIC)
        posting_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        docs = chunk.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        posting_lists = {
            "term": words.vocabulary.cast(pa.string()),
            "positions": pack_binary(
                posting_keys.astype("<u4"), lengths_to_offsets(np.bincount(words.codes))
            ),
        }
        doc_metadata = {
            "docs": to_list_array(docs.to_struct_array(), np.array([0, len(docs)]))
        }
        segment = pa.concat_tables(
            [pa.table(posting_lists), pa.table(doc_metadata)], promote_options="default"
        )
        yield from segment.add_column(
            0, "segment", pa.repeat(segment_id, len(segment))
        ).to_batches()


def build_index(
    docs: DataFrame, folder: str, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Write an inverted index of `docs` to a new Parquet table and return it.

    The index is reusable across benchmarks and rules. All rows are indexed, including duplicates
    and rows with a null text or id.
    """
    texts = docs.select(document_id(), text_hash(), "text")
    index = map_texts(texts, partial(_build_segments, segment_bytes), _INDEX_SCHEMA)
    index.write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(folder)


def _get_segment_docs(index: DataFrame) -> DataFrame:
    return index.where(col("term").isNull()).select("segment", "docs")


def _iter_known_windows(
    term_ids: np.ndarray, items: TokenizedTexts, window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (windows, item indices) per window length, skipping windows with unknown terms (-1)."""
    lengths = np.minimum(items.counts, window_size)
    unknown_prefix_sums = lengths_to_offsets(term_ids < 0)
    for length in np.unique(lengths[lengths > 0]):
        (item_idx,) = np.nonzero(lengths == length)
        window_counts = items.counts[item_idx] - length + 1
        starts = concat_ranges(items.bounds[item_idx], window_counts)
        is_known = unknown_prefix_sums[starts + length] == unknown_prefix_sums[starts]
        yield term_ids[starts[is_known, None] + np.arange(length)], np.repeat(
            item_idx, window_counts
        )[is_known]


def _search_segment(
    segment: pa.Table,
    item_ids: pa.Array,
    items: TokenizedTexts,
    rule: ContaminationRule,
) -> pa.Table:
    postings = Postings.of(*unpack_binary(segment["positions"], "<u4"))
    term_ids = pc.index_in(
        items.vocabulary, segment["term"].cast(pa.binary()).combine_chunks()
    )
    term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)[items.codes]
    doc_offsets = lengths_to_offsets(
        pc.struct_field(pc.list_flatten(segment["docs"]), "n_words").to_numpy()
    )
    # Merge spans per batch so that repetitive text does not accumulate a match at every position.
    spans = [np.empty((3, 0), np.int64)]
    for phrases, item_idx in _iter_known_windows(term_ids, items, rule.window):
        for matches in postings.find(phrases, rule.slop):
            doc_ends = doc_offsets[np.searchsorted(doc_offsets, matches[:, 1], "right")]
            phrase_idx, first_pos, last_pos = matches[matches[:, 2] < doc_ends].T
            spans.append(
                np.stack(merge_spans(item_idx[phrase_idx], first_pos, last_pos + 1))
            )
    item_idx, start, end = merge_spans(*np.hstack(spans))
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(doc_idx)),
            "slot": doc_idx,
            "item_id": item_ids.take(item_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
        }
    )


def _search_block(
    index: DataFrame, block: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Search for one block of benchmark items, shuffling only the posting lists of its terms."""
    benchmark = block.toArrow()
    item_ids = benchmark["item_id"].combine_chunks()
    items = split_words(benchmark["text"], ALPHANUMERIC)
    terms = pa.table({"term": items.vocabulary.cast(pa.string())})
    query_terms = index.sparkSession.createDataFrame(terms)
    posting_lists = index.drop("docs").join(broadcast(query_terms), "term", "left_semi")

    def search(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, item_ids, items, rule)

    segments = posting_lists.unionByName(
        _get_segment_docs(index), allowMissingColumns=True
    ).groupBy("segment")
    return spill(segments.applyInArrow(search, _MATCH_SCHEMA))


def _count_covered_words(spans: Column) -> Column:
    """Count the distinct word positions covered by `spans`, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        new_words = max_end - greatest(acc["reached"], span["start"])
        return struct(
            (acc["words"] + new_words).alias("words"), max_end.alias("reached")
        )

    initial = struct(
        *(lit(0).cast("long").alias(name) for name in ("words", "reached"))
    )
    return aggregate(spans, initial, add_span)["words"]


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Search the index for word windows from `benchmark` (`item_id`, `text`).

    Returns one row per indexed row: `doc_id`, `text_hash`, `n_words`, `matches` (half-open spans of
    word positions, each with its item id), `n_hit` (number of words covered by any match),
    `item_ids` (distinct and sorted as strings) and `contaminated`.

    Null text is treated as empty, and items without words never match. Items that share an id count
    as one. Items with a null id contribute to `n_hit` but are omitted from `item_ids`.
    """
    items, metrics = spill_and_measure(
        benchmark.select(col("item_id").cast("string"), "text").distinct(),
        bytes=zero_if_null(F.sum(octet_length(concat_ws(" ", "item_id", "text")))),
    )
    n_blocks = max(ceil(metrics["bytes"] / rule.block_bytes), 1)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    matches = (
        union_all(
            _search_block(index, items.where(block_id == i), rule)
            for i in range(n_blocks)
        )
        .groupBy("segment", "slot")
        .agg(
            sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches")
        )
    )
    docs = _get_segment_docs(index).select(
        "segment", posexplode("docs").alias("slot", "doc")
    )
    numerator, denominator = (
        Fraction(rule.min_share).limit_denominator(10**6).as_integer_ratio()
    )
    n_hit = col("n_hit")
    return (
        docs.join(matches, ["segment", "slot"], "left")
        .select("doc.*", coalesce("matches", array()).alias("matches"))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "item_ids", sort_array(array_distinct(array_compact("matches.item_id")))
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (n_hit * denominator >= col("n_words") * numerator),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter contaminated rows out of `docs`, preserving all columns."""
    index = build_index(docs, new_scratch_path(docs.sparkSession, "index"))
    return exclude_documents(
        docs, find_contamination(index, benchmark, rule).where("contaminated")
    )
