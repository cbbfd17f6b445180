"""Tests for token files and token counts against a reference that tokenizes one text at a time."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm import queries, token_files
from reelhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from reelhouse.llm.token_files import TokenPart, read_token_files, write_token_files
from reelhouse.llm.tokenizer import Encoder, TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import read_table, collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@cache
def tokenizer(name: str = BYTE_LEVEL) -> TokenizerFile:
    return TokenizerFile.load(f"{os.environ['TOKENIZER_DIR']}/{name}")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name), memo_bytes=2_000)


def reference_token_ids(text: str | None, name: str = BYTE_LEVEL) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


fragments = st.sampled_from(
    [*" \n\t\r'.,|<a1é  ", "  ", "'s", "'ll", "<|endoftext|>", "An"]
)
texts = st.none() | st.text() | st.lists(fragments, max_size=25).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, max_size=4), st.sampled_from([BYTE_LEVEL] * 3 + [WORD_LEVEL]))
def test_chunked_encoding_matches_full_text_encoding(batch, name):
    ids, offsets = forgetful_encoder(name).encode(pa.array(batch, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(text, name) for text in batch
    ]


def test_only_byte_level_tokenizer_supports_chunking():
    assert tokenizer(BYTE_LEVEL).cuts is not None and tokenizer(WORD_LEVEL).cuts is None


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path, end_id, dtype):
    output_dir = f"{tmp_path}/a corpus"
    manifest_df = write_token_files(
        make_edge_case_documents(spark), output_dir, tokenizer(), end_id
    )
    stored_df = read_token_files(spark, output_dir, with_ids=True)
    expected = sort_rows(
        (doc_id, [*reference_token_ids(text), end_id])
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_sorted_rows(stored_df.select("doc_id", "ids")) == expected

    rows_by_offset = collect_sorted_rows(stored_df.select("start", "doc_id", "ids"))
    assert [doc_id for _, doc_id, _ in rows_by_offset] == [
        None,
        *(doc_id for doc_id, _ in expected[:-1]),
    ]
    all_tokens = np.concatenate(
        [
            np.memmap(file, dtype, "r")
            for file in sorted(Path(output_dir).glob("*.tokens"))
        ]
    )
    assert all(
        all_tokens[start : start + len(ids)].tolist() == ids
        for start, _, ids in rows_by_offset
    )

    last_part = manifest_df.orderBy("part").collect()[-1]
    assert (last_part.dtype, last_part.token_base + last_part.n_tokens) == (
        dtype,
        len(all_tokens),
    )
    assert (
        TokenPart(output_dir, last_part.part, dtype).ids(0).tolist()
        == rows_by_offset[last_part.doc_base][2]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_edge_case_documents(spark), output_dir, tokenizer(), end_id
        )


def test_duplicate_rows_are_distributed_across_part_files(spark, tmp_path):
    duplicates_df = spark.range(0, 600, 1, 6).selectExpr(
        "7 AS doc_id", "'the same words' AS text"
    )
    manifest_df = write_token_files(
        duplicates_df, str(tmp_path), tokenizer(), 2, part_bytes=1_000
    )
    assert max(part.n_docs for part in manifest_df.collect()) <= 200
    ids = [*reference_token_ids("the same words"), 2]
    stored_df = read_token_files(spark, str(tmp_path), with_ids=True).select(
        "start", "ids"
    )
    assert collect_sorted_rows(stored_df) == [(i * len(ids), ids) for i in range(600)]


def test_atomic_write_cleans_up_on_failure_and_does_not_overwrite(tmp_path):
    with pytest.raises(ConnectionError), token_files._atomic_write(
        str(tmp_path), 0, "docs"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert list(tmp_path.iterdir()) == []
    for content in (b"first", b"second"):
        with token_files._atomic_write(str(tmp_path), 0, "docs") as stream:
            stream.write(content)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"first"]


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer(), 2).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_encoded_documents_match_reference(spark, small):
    docs = sorted(read_table(small, "documents"), key=lambda doc: doc["doc_id"])
    encoded = [np.array([*reference_token_ids(doc["text"]), 2], "<u4") for doc in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]
    assert (
        collect_sorted_rows(queries.encoded_documents(spark, small).drop("part"))
        == expected
    )


def test_histogram_statistics_match_raw_lengths(spark):
    rng = Random(5)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 30)) for _ in range(94)),
    ] * 2
    lengths = sorted(len(reference_token_ids(text)) for text in corpus)
    histogram_df = length_histogram(documents(spark, enumerate(corpus)), tokenizer())

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    stats_df = histogram_df.select(
        "length", "n_docs", "truncated_tokens", "quantile", "total_tokens"
    )
    assert collect_sorted_rows(stats_df) == [
        (
            n,
            lengths.count(n),
            count_retained_tokens(n),
            np.mean(np.array(lengths) <= n),
            sum(lengths),
        )
        for n in sorted(set(lengths))
    ]
    limits = [0, 1, lengths[70], lengths[-1] - 1, 10**12]
    assert collect_sorted_rows(truncation_report(histogram_df, limits)) == [
        (
            n,
            sum(length > n for length in lengths),
            count_retained_tokens(n),
            sum(lengths) - count_retained_tokens(n),
        )
        for n in limits
    ]
    assert collect_sorted_rows(length_quantiles(histogram_df, [0, 0.07, 0.5, 1])) == [
        (percent / 100, lengths[max(ceil(percent * 2) - 1, 0)])
        for percent in (0, 7, 50, 100)
    ]


def test_token_counts_handle_edge_cases_and_empty_input(spark):
    totals_df = length_histogram(make_edge_case_documents(spark), tokenizer()).select(
        "total_docs", "total_tokens"
    )
    assert totals_df.first() == (
        len(make_edge_case_rows()),
        sum(len(reference_token_ids(row[1])) for row in make_edge_case_rows()),
    )
    empty_histogram_df = length_histogram(documents(spark, []), tokenizer())
    assert collect_sorted_rows(empty_histogram_df) == []
    assert collect_sorted_rows(truncation_report(empty_histogram_df, [8])) == [
        (8, 0, 0, 0)
    ]
    assert collect_sorted_rows(length_quantiles(empty_histogram_df, [0.5])) == [
        (0.5, None)
    ]
