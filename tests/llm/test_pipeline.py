"""Tests for the pipeline on a synthetic corpus with known cases for each filter to remove."""

import random

import pytest

import corpus_pipeline
from tapehouse.llm.queries import read_table
from tapehouse.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    UNSEEN_SYLLABLES,
    documents,
    insulting,
    generate_text,
    replace_words,
)

CLEAN = set(range(100))
TOXIC = set(range(100, 130))
UNKNOWN_LANGUAGE = {130, 131, 132}
COPIES = {133, 134}
LEAKS = {135}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    item, texts = generate_text(rng, 30), [generate_text(rng, 150) for _ in CLEAN] + [
        insulting(rng) for _ in TOXIC
    ]
    texts += [generate_text(rng, 80, UNSEEN_SYLLABLES), None, "123"]
    texts += [
        texts[0],
        replace_words(rng, texts[1], 2),
        f"{generate_text(rng, 90)} {item[:50]}x{item[51:]}",
    ]
    languages = [None if n in UNKNOWN_LANGUAGE else "aa" for n in range(len(texts))]
    labels = documents(spark, texts[:130], toxic=[int(n in TOXIC) for n in range(130)])
    documents(spark, texts, lang=languages).write.parquet(f"{path}/documents.parquet")
    labels.drop("text").write.parquet(f"{path}/labels.parquet")
    documents(spark, [item]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_filter_removes_only_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, UNKNOWN_LANGUAGE, COPIES, LEAKS]
    ):
        filtered = materialize(stage(spark, docs, folder))
        assert sorted(filtered.collect()) == sorted(
            r for r in docs.collect() if r.doc_id not in expected_dropped_ids
        )
        docs = filtered


def test_full_pipeline_tokenizes_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(CLEAN)
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) > 150 for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, folder, name, stage
):
    colliding_columns = dict.fromkeys(
        ["score", "rejected", "n_links", "leaks", "document"], EDGE_CASE_TEXTS
    )
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None, *range(1, len(EDGE_CASE_TEXTS))],
        **colliding_columns,
    )
    result = stage(spark, docs.union(docs), folder)
    rows = result.collect()
    if stage is corpus_pipeline.tokenize:
        assert [row.is_lossless for row in rows] == [True] * 2 * len(EDGE_CASE_TEXTS)
    else:
        assert result.columns == docs.columns and set(rows) <= set(docs.collect())
    assert stage(spark, docs.limit(0), folder).collect() == []
