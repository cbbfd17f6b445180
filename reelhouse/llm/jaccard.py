"""An exact self-join on the Jaccard similarity of word n-grams (PPJoin+, Xiao et al., 2008).

Exact duplicates are reduced to one representative. Two representatives can match only if they share
one of their rarest n-grams, so they are joined on those prefixes. Length, positional and suffix
filters prune the candidate pairs, and each remaining pair is verified once.

Words are split on ASCII whitespace, with A to Z lower-cased. A text of fewer than n words has one
shingle; a null text, or one without words, has none and never matches. Documents are keyed by
`doc_id`: rows with a null id are ignored, and duplicate ids resolve to the text with the smallest
SHA-256. N-grams are compared by 58-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.arrays import Batches, unpack_binary
from reelhouse.llm.components import find_connected_components
from reelhouse.llm.frames import broadcast_if_small, document_id
from reelhouse.llm.shingles import Similarity, ranked_sets
from reelhouse.operators.frames import create_literal_df, union_all
from reelhouse.operators.joins import lookup_join
from reelhouse.session import parallelism
from reelhouse.storage.scratch import delete_spilled_tables, spill, spill_and_measure

# Long posting lists are joined in tiles of about this many documents per side.
TILE_ROWS = 2_000
_SUFFIX_PARTS = 16
_ENDS = ["low", "high"]

# Initial limit on remaining pairs per posting for switching to an all-pairs comparison, and its
# growth factors after a hub round that found links and after one that found none.
_FIRST_ALLOWANCE = 3
_GROWTH = 2
_GROWTH_IN_VAIN = 256


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _deduplicate_by_id(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, aggregating map-side so an id's rows don't all land in one block."""
    duplicate_ids = broadcast_if_small(copies.where(col("n_rows") > 1).select("doc_id"))
    canonical_text = min_by("text", _digest()).alias("text")
    deduplicated = (
        lookup_join(texts, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(canonical_text)
    )
    return lookup_join(texts, duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets.

    Both are split at the same pivots, and each part's overlap is at most its smaller side's size.
    """
    pivot_idx = np.arange(0, len(left), len(left) // _SUFFIX_PARTS + 1)
    left_sizes = np.diff(pivot_idx, append=len(left))
    right_sizes = np.diff(np.searchsorted(right, left[pivot_idx]), append=len(right))
    return int(np.minimum(left_sizes, right_sizes).sum())


def _verify_pairs(similarity: Similarity, batches: Batches) -> Batches:
    """Add an `overlap` column, which is null for pairs below the similarity threshold."""

    def unpack_sets(
        batch: pa.RecordBatch, side: str
    ) -> Iterator[tuple[np.ndarray, int]]:
        grams, offsets = unpack_binary(batch[f"{side}_grams"], np.uint64)
        return zip(np.split(grams, offsets[1:-1]), batch[f"{side}_size"].to_pylist())

    def compute_overlap(
        low: np.ndarray, low_size: int, high: np.ndarray, high_size: int
    ) -> int | None:
        min_overlap = similarity.overlap_needed(low_size + high_size)
        prefix_end = min(
            low[-1 - similarity.suffix_length(low_size)],
            high[-1 - similarity.suffix_length(high_size)],
        )
        i = low.searchsorted(prefix_end, "right")
        j = high.searchsorted(prefix_end, "right")
        overlap = _intersection_size(low[:i], high[:j])
        if overlap + suffix_overlap_bound(low[i:], high[j:]) < min_overlap:
            return None
        overlap += _intersection_size(low[i:], high[j:])
        return overlap if overlap >= min_overlap else None

    for batch in batches:
        pairs = zip(unpack_sets(batch, "low"), unpack_sets(batch, "high"))
        overlaps = pa.array(
            [compute_overlap(*low, *high) for low, high in pairs], pa.int64()
        )
        yield batch.drop_columns(["low_grams", "high_grams"]).append_column(
            "overlap", overlaps
        )


def _passes_candidate_filters(left: Column, right: Column) -> Column:
    """Check the length and positional filters; see `reach` in `JaccardJoin._postings`."""
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _candidate_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct cross-component id pairs whose postings pass the candidate filters."""
    left, right = col(left_col), col(right_col)
    ids = left["doc_id"], right["doc_id"]
    return (
        df.where(
            (left["component"] != right["component"])
            & _passes_candidate_filters(left, right)
        )
        .select(least(*ids).alias("low"), greatest(*ids).alias("high"))
        .distinct()
    )


def _active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return postings that could still merge two components, with their list's `hub` and `length`.

    `main` is the component of a sampled posting, so it is likely the largest one in the list.
    """
    doc = col("doc")
    loosest_bounds = struct(
        F.min(doc["size"]).alias("size"), F.max(doc["reach"]).alias("reach")
    )
    list_stats = postings.groupBy("gram").agg(
        F.max(doc).alias("hub"),
        count("*").alias("length"),
        min_by(doc["component"], xxhash64(doc["doc_id"], "gram")).alias("main"),
        loosest_bounds.alias("best"),
        (F.min(doc["component"]) < F.max(doc["component"])).alias("is_open"),
    )
    with_stats = lookup_join(postings, list_stats.where("is_open"), "gram")
    return with_stats.where(_passes_candidate_filters(doc, col("best"))).drop(
        "best", "is_open"
    )


def _is_outside_main_component() -> Column:
    return col("doc.component") != col("main")


def _cross_component_pairs(posting_lists: DataFrame, tile_rows: int) -> DataFrame:
    """Join each posting outside its list's main component with the rest of the list, in tiles."""
    n_tiles = ceil(col("length") / tile_rows)
    doc_tile = pmod(xxhash64("doc.doc_id"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    left = posting_lists.where(_is_outside_main_component()).select(
        "gram", doc_tile.alias("x"), all_tiles.alias("y"), "doc"
    )
    right = posting_lists.select(
        "gram", all_tiles.alias("x"), doc_tile.alias("y"), col("doc").alias("other")
    )
    # Repartition explicitly: Spark sizes tasks by input, but the cost is the product of both sides.
    join_keys = ["gram", "x", "y"]
    repartitioned = left.repartition(
        parallelism(posting_lists.sparkSession), *join_keys
    )
    return _candidate_pairs(repartitioned.join(right, join_keys), "doc", "other")


def _with_component(df: DataFrame, components: DataFrame, node: Column) -> DataFrame:
    """Add a `component` column for `node`, defaulting to the node's own id."""
    joined = lookup_join(df.withColumn("high", node), components, "high", "left")
    return joined.select(*df.columns, coalesce("low", "high").alias("component"))


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the similarity join. Use `links` for pairs or `groups` for clusters."""

    copies: DataFrame
    """One row per `doc_id`, with `n_rows` and `representative` (smallest id with the same text)."""
    _sets: DataFrame
    _similarity: Similarity
    _tile_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tile_rows: int = TILE_ROWS,
    ) -> JaccardJoin:
        texts = docs.select(document_id(), "text").where(col("doc_id").isNotNull())
        digests, metrics = spill_and_measure(
            texts.select("doc_id", _digest(), octet_length("text").alias("bytes"))
            .groupBy("doc_id")
            .agg(
                F.min("digest").alias("digest"),
                count("*").alias("n_rows"),
                F.max("bytes").alias("bytes"),
            ),
            bytes=zero_if_null(F.sum("bytes")),
        )
        min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
        representative = coalesce("first", "doc_id").alias("representative")
        matched = lookup_join(digests, min_ids, "digest", "left")
        copies = spill(matched.select("doc_id", "n_rows", representative))
        delete_spilled_tables(digests)
        exact_duplicates = copies.where(col("doc_id") != col("representative")).select(
            "doc_id"
        )
        shingle_sets = ranked_sets(
            _deduplicate_by_id(texts, copies),
            exact_duplicates,
            metrics["bytes"],
            similarity,
        )
        return cls(copies, spill(shingle_sets), similarity, tile_rows)

    def links(self) -> DataFrame:
        """Return all matching representative pairs: ids `low` < `high`, `overlap` and `similarity`.

        A group of k near-duplicates has up to k^2 / 2 links. `groups` does not need them all.
        """
        pairs = _cross_component_pairs(
            spill(_active_posting_lists(self._postings())), self._tile_rows
        )
        overlap = col("overlap")
        similarity = overlap / (col("low_size") + col("high_size") - overlap)
        matches = self._verified(pairs).where(overlap.isNotNull())
        return matches.select("low", "high", "overlap", similarity.alias("similarity"))

    def groups(self) -> DataFrame:
        """Return one row per `doc_id`, with `n_shingles`, `component_id` and `n_rows`.

        `component_id` is the smallest id in the document's connected component.
        """
        sizes = self._sets.select(col("doc_id").alias("representative"), "size")
        non_empty = _with_component(
            sizes.where("size > 0"), self._stars(), col("representative")
        )
        return lookup_join(self.copies, non_empty, "representative", "left").select(
            "doc_id",
            zero_if_null("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            "n_rows",
        )

    def _stars(self) -> DataFrame:
        """Compute connected components without verifying pairs that are already connected.

        Each round compares a posting list only with its hub, then drops the hubs and any lists that
        have merged into one component. This connects a group of near-duplicates in linear time. The
        final round compares all remaining pairs once they fit within a limit that grows each round,
        so the number of rounds is logarithmic in the length of the longest list.
        """
        postings = self._postings()
        max_pairs_per_posting = _FIRST_ALLOWANCE
        components = create_literal_df(postings.sparkSession, [], "low long, high long")
        seen_pairs = [components]
        while True:
            posting_lists, list_metrics = spill_and_measure(
                _active_posting_lists(postings),
                postings=count("*"),
                pairs=zero_if_null(
                    F.sum(
                        when(_is_outside_main_component(), col("length").cast("double"))
                    )
                ),
            )
            delete_spilled_tables(postings)
            if (
                is_last_round := list_metrics["pairs"]
                <= max_pairs_per_posting * list_metrics["postings"]
            ):
                pairs = _cross_component_pairs(posting_lists, self._tile_rows)
            else:
                pairs = _candidate_pairs(posting_lists, "doc", "hub")
            new_pairs = pairs.join(
                union_all(df.select(_ENDS) for df in seen_pairs), _ENDS, "left_anti"
            )
            verified, link_metrics = spill_and_measure(
                self._verified(new_pairs), links=count("overlap")
            )
            seen_pairs.append(verified)
            if link_metrics["links"]:
                links = verified.dropna(subset="overlap").select(_ENDS)
                prev_components = components
                components = find_connected_components(components.unionByName(links))
                delete_spilled_tables(prev_components)
            if is_last_round:
                delete_spilled_tables(posting_lists, *seen_pairs)
                return components
            postings = spill(self._without_hubs(posting_lists, components))
            max_pairs_per_posting *= (
                _GROWTH if link_metrics["links"] else _GROWTH_IN_VAIN
            )
            delete_spilled_tables(posting_lists)

    @staticmethod
    def _without_hubs(posting_lists: DataFrame, components: DataFrame) -> DataFrame:
        doc = col("doc")
        remaining = posting_lists.where(
            (doc["doc_id"] != col("hub.doc_id")) & (col("length") > 2)
        )
        labeled = _with_component(
            remaining.select("gram", "doc"), components, doc["doc_id"]
        )
        return labeled.select(
            "gram", doc.withField("component", col("component")).alias("doc")
        )

    def _postings(self) -> DataFrame:
        """Return one row per document and prefix n-gram.

        The overlap of two sets is bounded by the number of n-grams from their first shared one
        onward. `reach` is the size of the largest set that can still match under that bound. At the
        first position it is size / threshold (the length filter), and it decreases with position.
        """
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        max_match_size = expr(
            f"(shared - place) * {numerator + denominator} DIV {numerator} - size"
        ).alias("reach")
        doc = struct(
            "commonness",
            "doc_id",
            "size",
            max_match_size,
            col("doc_id").alias("component"),
        )
        exploded = self._sets.select("*", posexplode("prefix").alias("place", "gram"))
        return exploded.select("gram", doc.alias("doc"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        shingle_sets = self._sets.where(col("shared") > 0).select(
            "doc_id", "size", "grams"
        )
        for side in _ENDS:
            pairs = lookup_join(
                pairs, shingle_sets.toDF(side, f"{side}_size", f"{side}_grams"), side
            )
        pairs = pairs.select(
            "low", "high", "low_size", "high_size", "low_grams", "high_grams"
        )
        schema = "low long, high long, low_size long, high_size long, overlap long"
        return pairs.mapInArrow(partial(_verify_pairs, self._similarity), schema)


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, preserving all columns.

    Rows with a null `doc_id` or no words belong to no group and are retained.
    """
    groups = JaccardJoin.of(docs, similarity).groups()
    is_canonical = col("doc_id") == col("component_id")
    affected_ids = broadcast_if_small(
        groups.where(~is_canonical | (col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        )
    )
    canonical_row = min_by(struct("*"), struct(isnull("text"), _digest())).alias("row")
    duplicate_id_rows = docs.join(
        affected_ids.where("stays"), docs["doc_id"] == affected_ids.doc_id, "left_semi"
    )
    unaffected_rows = docs.join(
        affected_ids, docs["doc_id"] == affected_ids.doc_id, "left_anti"
    )
    return unaffected_rows.union(
        duplicate_id_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
    )
