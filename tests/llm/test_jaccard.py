"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm import expected, jaccard, queries
from reelhouse.llm.components import find_connected_components
from reelhouse.llm.jaccard import (
    JaccardJoin,
    remove_near_duplicates,
    suffix_overlap_bound,
)
from reelhouse.llm.shingles import Similarity
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    run_sql,
    extract_words,
)
from tests.support import collect_sorted_rows


def make_shingles(text: str | None, n: int) -> set[tuple]:
    words = extract_words(text)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> list[tuple[int, int, int]]:
    shingle_sets = enumerate(make_shingles(text, similarity.n) for text in texts)
    return [
        (low, high, len(left & right))
        for (low, left), (high, right) in combinations(shingle_sets, 2)
        if left and len(left & right) >= similarity.threshold * len(left | right)
    ]


def brute_force_clusters(
    texts: list[str | None], similarity: Similarity
) -> list[tuple[int, int, int]]:
    labels = np.arange(len(texts))
    for low, high, _ in brute_force_similar_pairs(texts, similarity):
        labels[labels == max(labels[[low, high]])] = min(labels[[low, high]])
    return [
        (i, len(make_shingles(text, similarity.n)), labels[i])
        for i, text in enumerate(texts)
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [f"x{rng.random()}"], [words[i], "the"]])
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate exact duplicates, near-duplicate stars and chains, and texts sharing a footer."""
    rng = Random(seed)
    footer = prose(rng, 25)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "one  two\n", footer]
    for _ in range(25):
        variants = [
            prose(rng, rng.choice([8, 30, 80, 200])) + rng.choice(["", " " + footer])
        ]
        for _ in range(rng.choice([0, 1, 3, 20])):
            parent = rng.choice([variants[0], variants[-1]])
            variants.append(apply_random_edits(rng, parent + " end", rng.randint(0, 3)))
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [Similarity(block_bytes=5_000), Similarity(n=2, threshold=Fraction(3, 5))],
)
def test_links_and_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.n)
    join = JaccardJoin.of(documents(spark, enumerate(texts)), similarity, tile_rows=4)
    assert collect_sorted_rows(join.groups().drop("n_rows")) == brute_force_clusters(
        texts, similarity
    )

    representatives = [
        i if text is None else texts.index(text) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(join.copies.select("doc_id", "representative")) == list(
        enumerate(representatives)
    )
    expected_links = [
        link
        for link in brute_force_similar_pairs(texts, similarity)
        if {*link[:2]} <= {*representatives}
    ]
    assert collect_sorted_rows(join.links().drop("similarity")) == expected_links


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    assert collect_sorted_rows(
        JaccardJoin.of(documents(spark, enumerate(texts))).links()
    ) == [(0, 1, 80, 0.8)]


def test_large_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    rng = Random(3)
    original = prose(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(2_000)]
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs_df):
        verified_pairs.extend(collect_sorted_rows(pairs_df.select("low", "high")))
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    groups_df = JaccardJoin.of(documents(spark, enumerate(texts))).groups()
    assert collect_sorted_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(texts)


@given(*[st.sets(st.integers(0, 120))] * 2)
def test_suffix_bound_never_underestimates_overlap(left, right):
    bound = suffix_overlap_bound(
        *(np.array(sorted(values), np.uint64) for values in (left, right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    shuffled = Random(4).sample(range(1000, 1200), 200)
    components = [range(200), shuffled, range(5000, 6000)]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        *((5999, leaf) for leaf in components[2][:-1]),
    ]
    components_df = find_connected_components(
        create_literal_df(spark, map(sorted, edges), "low long, high long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (n, min(nodes)) for nodes in components for n in nodes if n > min(nodes)
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = remove_near_duplicates(
        docs_df.where("doc_id IS DISTINCT FROM 11")
    )
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        -(2**62),
        0,
        1,
        2,
        3,
        4,
        5,
        10,
        None,
    ]
    duplicate_ids_df = JaccardJoin.of(docs_df).copies.where("n_rows > 1")
    assert collect_sorted_rows(duplicate_ids_df.select("doc_id")) == [(10,), (11,)]


def test_deduplication_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_match_reference_sql(spark, small):
    expected_table = run_sql(small, expected.NEAR_DUPLICATE_GROUPS_SQL)
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small)
    ) == collect_sorted_rows(expected_table)


def test_repeated_ids_are_deduplicated_before_blocking(spark, monkeypatch):
    received_ids = []
    original_ranked_sets = jaccard.ranked_sets

    def ranked_sets_spy(texts, *args):
        received_ids.extend(collect_sorted_rows(texts.select("doc_id")))
        return original_ranked_sets(texts, *args)

    monkeypatch.setattr(jaccard, "ranked_sets", ranked_sets_spy)
    rows = [*[(7, "a b c d e f"), (7, None)] * 500, (3, "A b c d e f")]
    groups_df = JaccardJoin.of(documents(spark, rows)).groups()
    assert collect_sorted_rows(groups_df) == [(3, 2, 3, 1), (7, 2, 3, 1000)]
    assert received_ids == [(3,), (7,)]
