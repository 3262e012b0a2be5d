"""Tests for the built-in corpus queries on the sample tables."""

import zlib

import pytest
from pyspark.sql.functions import expr

from tapehouse.llm import queries
from tapehouse.llm.__main__ import main
from tests.comparing import assert_matches_sql


def test_base_phrases_match_reference_sql(spark, sample_dir):
    scanned = queries.license_scan(spark, sample_dir).drop("labels", "score")
    assert_matches_sql(scanned, queries.BASE_PHRASE_MATCHES_SQL, sample_dir)


def test_jaccard_components_match_reference_sql(spark, sample_dir):
    result = queries.jaccard_components(spark, sample_dir)
    assert_matches_sql(result, queries.JACCARD_COMPONENTS_SQL, sample_dir)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "folds", "remainder", "accuracy"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 5, 0, 0.97),
        (queries.language_predictions, "documents", "lang_pred = lang", 5, 0, 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 3, 1, 0.93),
    ],
    ids=["quality", "language", "toxicity"],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, table, is_right, folds, remainder, accuracy
):
    joined = query(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, table), "doc_id"
    )
    rows = joined.select(
        "doc_id", "held_out", expr(is_right).alias("is_right")
    ).collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == remainder) for r in rows
    )
    outcomes = [row.is_right for row in rows if row.held_out]
    assert sum(outcomes) >= accuracy * len(outcomes) > 50


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.benchmark_leaks, "documents"),
        (queries.token_counts, "documents"),
        (queries.document_shards, "documents"),
        (queries.embedding_duplicates, "embeddings"),
        (queries.bpe_round_trip, "documents"),
    ],
)
def test_cli_writes_one_output_row_per_input_row(
    spark, small_dir, tmp_path, query, table
):
    main(
        [query.__name__, "--data", small_dir, "--output", str(tmp_path / "result")],
        spark,
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    expected = (
        queries.read_table(spark, small_dir, table).select(result.columns[0]).collect()
    )
    assert sorted(row[0] for row in result.collect()) == sorted(
        row[0] for row in expected
    )
