import random
from unittest import mock

import pytest

import corpus_pipeline
from rowtide.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

CLEAN_DOC_IDS = set(range(100, 300))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of clean documents plus one group of documents for each filter to remove."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = random_text(rng, 40)
    clean = [
        (n, random_text(rng, 120), "aa", f"s{n % 4}") for n in sorted(CLEAN_DOC_IDS)
    ]
    unidentified = [
        (1, "12 34", "aa", "s0"),
        (2, None, "aa", "s0"),
        (3, "αβγδ εζηθ ικλμ", None, "s0"),
    ]
    # Use placeholder words instead of real insults.
    toxic = [
        (
            n,
            f"{random_text(rng, 50)} grumble {random_text(rng, 20)} zorkish",
            "aa",
            "s1",
        )
        for n in range(400, 440)
    ]
    duplicates = [
        (500, clean[0][1], "aa", "s2"),
        (501, clean[1][1].upper(), "aa", "s2"),
    ]
    contaminated = [(600, f"{random_text(rng, 100)} {benchmark_text}", "aa", "s3")]
    labels = [(n, 1, int(n >= 400)) for n in [*range(100, 250), *range(400, 430)]]
    documents(
        spark, clean + unidentified + toxic + duplicates + contaminated
    ).write.parquet(DOCUMENTS.path(data_dir))
    create_local_df(spark, labels, LABELS.schema).write.parquet(LABELS.path(data_dir))
    create_local_df(spark, [(1, benchmark_text)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(data_dir)
    )
    return data_dir


def test_each_filter_removes_only_its_target_documents(spark, corpus_dir, tmp_path):
    docs = DOCUMENTS.load(spark, corpus_dir)
    dropped_ids_by_stage = [{1, 2, 3}, set(range(400, 440)), {500, 501}, {600}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert to_multiset(filtered_df) == to_multiset(
            row for row in docs.collect() if row.doc_id not in dropped_ids
        ), name
        docs = filtered_df


def test_run_mixes_filtered_documents_and_cleans_up_intermediate_output(
    spark, corpus_dir, tmp_path
):
    with mock.patch("rowtide.sources.scratch.scratch_root", return_value=str(tmp_path)):
        mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert {row.doc_id for row in mixed_rows} <= CLEAN_DOC_IDS and {
        row.copy_no for row in mixed_rows
    } == {1, 2}
    assert len(mixed_rows) == pytest.approx(1.5 * len(CLEAN_DOC_IDS), abs=4)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = stage(spark, docs, corpus_dir).drop("copy_no")
    assert result_df.dtypes == docs.dtypes and set() < set(
        to_multiset(result_df)
    ) <= set(to_multiset(docs))
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_stage_avoids_shuffling_text_and_falls_back_to_bloom_filter_without_broadcast(
    spark, unforgiving, corpus_dir, stage
):
    broadcast_df, bloom_df = (
        stage(session, DOCUMENTS.load(session, corpus_dir), corpus_dir)
        for session in (spark, unforgiving)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        broadcast_df
    ) and "rangepartitioning" not in get_physical_plan(broadcast_df)
    assert "_bloom_words" in get_physical_plan(bloom_df) and to_multiset(
        bloom_df
    ) == to_multiset(broadcast_df)
