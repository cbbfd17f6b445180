"""Test the index-based contamination search against a brute-force scan."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm import expected, queries
from reelhouse.llm.arrays import lengths_to_offsets
from reelhouse.llm.decontamination import (
    ContaminationRule,
    build_index,
    find_contamination,
    remove_contaminated,
)
from reelhouse.llm.postings import Postings
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    run_sql,
    extract_words,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def scan(words: list, phrase: list, slop: int) -> list[tuple[int, int]]:
    """Return the first and last position of each phrase match, found by brute force."""
    matches = []
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        candidates = iter(range(start, min(start + len(phrase) + slop, len(words))))
        positions = [
            next((pos for pos in candidates if words[pos] == term), None)
            for term in phrase
        ]
        if None not in positions:
            matches.append((start, positions[-1]))
    return matches


def reference_contamination_scan(
    doc_id: int, text: str | None, items: list[tuple], rule: ContaminationRule
):
    words = extract_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = extract_words(item_text, WORD_PATTERN)
        for start in range(max(len(terms) - rule.window + 1, bool(terms))):
            for first, last in scan(
                words, terms[start : start + rule.window], rule.slop
            ):
                hit_positions.update(range(first, last + 1))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


terms = st.integers(0, 2)


@given(
    st.lists(terms, max_size=30),
    st.lists(terms, min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_postings_intersection_matches_brute_force_scan(words, phrase, slop):
    term_ids = np.array(words, int)
    postings = Postings.of(
        term_ids.argsort(kind="stable"),
        lengths_to_offsets(np.bincount(term_ids, minlength=3)),
    )
    (matches,) = postings.find(np.array([phrase]), slop)
    assert [(first, last) for _, first, last in matches] == scan(words, phrase, slop)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(window=6, slop=2, block_bytes=600)]
)
def test_find_contamination_matches_reference_scan(spark, tmp_path, rule):
    random = Random(2)
    passages = [prose(random, length) for length in (2, 12, 13, 14, 30, 30, 45)]
    items = [
        *enumerate(passages, 8),
        (8, passages[4]),
        (None, "la " * 15),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    # A passage split across two adjacent documents must not match across the boundary.
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 40,
        *(" ".join(half) for half in np.split(passages[2].split(), [7])),
    ]
    for _ in range(60):
        words = (
            random.choice(passages).upper().replace("É", "é").replace("Ñ", "ñ").split()
        )
        words = words[random.choice([0, 0, 3]) :]
        words.insert(
            random.randint(0, len(words)), random.choice(["", "", "--", "extra"])
        )
        texts.append(" ".join([prose(random, random.choice([0, 50, 400])), *words]))
    docs = documents(spark, enumerate(texts)).coalesce(2)
    result_df = find_contamination(
        build_index(docs, f"{tmp_path}/index", 5_000), benchmark(spark, items), rule
    )
    expected_rows = [
        reference_contamination_scan(*doc, items, rule) for doc in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df.drop("text_hash", "matches")) == expected_rows
    assert {
        (n_hit > 0, is_contaminated)
        for _, _, n_hit, _, is_contaminated in expected_rows
    } > {(True, False), (True, True)}


def test_matches_include_word_positions_and_item_id(spark, tmp_path):
    index = build_index(
        documents(spark, [(1, "So: red, RED fox; a red fox!")]), f"{tmp_path}/index"
    )
    (row,) = find_contamination(index, benchmark(spark, [(7, "Red fox")])).collect()
    assert row.matches == [(2, 4, "7"), (5, 7, "7")]


def test_rows_with_duplicate_or_null_ids_are_filtered_by_text(spark):
    docs = make_edge_case_documents(spark)
    rows = make_edge_case_rows()
    leaked_texts = [rows[-3][1], rows[-2][1]]
    clean_df = remove_contaminated(docs, benchmark(spark, enumerate(leaked_texts)))
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[1] not in leaked_texts
    ]


def test_empty_tables(spark):
    assert (
        remove_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert (
        remove_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_benchmark_contamination_matches_reference_sql(spark, small):
    expected_table = run_sql(small, expected.BENCHMARK_CONTAMINATION_SQL)
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, small)
    ) == collect_sorted_rows(expected_table)
