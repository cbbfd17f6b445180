"""End-to-end corpus pipeline tests on synthetic data. The toxic term is a made-up placeholder."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from reelhouse.llm.token_files import read_token_files
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support import collect_sorted_rows

CLEAN, TOXIC = range(100, 300), range(300, 360)
COPY, NEAR_COPY, LEAK = 400, 401, 402


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(12)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: prose(rng, 100) for doc_id in CLEAN}
    texts.update({doc_id: f"{prose(rng, 100)} grobnak" for doc_id in TOXIC})
    benchmark_text = prose(rng, 20)
    texts.update(
        {
            COPY: texts[100],
            NEAR_COPY: f"{texts[101]} too",
            LEAK: f"{benchmark_text} {prose(rng, 80)}",
        }
    )
    tables = {
        "documents": make_edge_case_documents(spark).unionByName(
            documents(spark, texts.items()), True
        ),
        "labels": create_literal_df(
            spark,
            [(n, int(n in TOXIC)) for n in range(100, 360, 2)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_literal_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_filters_expected_documents_per_stage_and_encodes_output(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, df, folder: stage_inputs.append(df) or stage(
            spark, df, folder
        )

    *filters, encode_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*((n, spy_on(f)) for n, f in filters), encode_stage]
    )
    encoded_df = corpus_pipeline.run(spark, folder)

    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    id_counts = [
        Counter(df.toArrow()["doc_id"].to_pylist())
        for df in [*stage_inputs, encoded_df]
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert removed_ids[0] == list(TOXIC)
    assert removed_ids[1][0] == 10 and set(removed_ids[1][1:]) == {11, COPY, NEAR_COPY}
    assert removed_ids[2] == [LEAK]
    assert id_counts[4].keys() < id_counts[3].keys() and set(id_counts[4].values()) == {
        1,
        2,
    }
    stored_df = read_token_files(spark, encoded_df.first().folder)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        encoded_df.drop("folder")
    )


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0
