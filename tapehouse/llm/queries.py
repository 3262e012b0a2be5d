"""Queries that apply each operator to a full table with its production settings.

The data directory holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.

Constants ending in ``_SQL`` are DuckDB reference implementations used to test the adjacent query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length

from tapehouse.llm.bpe import BytePairCodec, encode_and_verify
from tapehouse.llm.decontamination import find_leaks
from tapehouse.llm.embeddings import deduplicate_vectors
from tapehouse.llm.jaccard import find_near_duplicates
from tapehouse.llm.languages import fit_language_identifier, identify_languages
from tapehouse.llm.license_templates import build_template_table
from tapehouse.llm.licenses import scan_licenses
from tapehouse.llm.quality import fit_quality, score_quality
from tapehouse.llm.sharding import write_shards
from tapehouse.llm.token_counts import UnigramCounter, count_tokens
from tapehouse.llm.toxicity import fit_toxicity, score_toxicity
from tapehouse.llm.training import assign_fold
from tapehouse.llm.vocabularies import (
    BYTE_BPE_FILENAME,
    SENTENCEPIECE_FILENAME,
    resolve_vocabulary_path,
)
from tapehouse.sources.workspace import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, allowing up to 10% of an item to differ."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs.select("doc_id", "text"), benchmark_df).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    counter = UnigramCounter.from_file(
        resolve_vocabulary_path(SENTENCEPIECE_FILENAME, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, counter).select("doc_id", "n_tokens")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, build_template_table(spark)).drop("text")


# Covers all columns except the labels and score derived from license notices.
BASE_PHRASE_MATCHES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS run
    FROM words
),
phrases (phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
        ('cc by nc ', 'cc-by-nc')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM runs JOIN phrases ON starts_with(run, phrase)) USING (doc_id)
GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of five folds ``held_out`` from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold(5) == 0
    scored_df = score_quality(docs, fit_quality(docs, labels.filter(~is_held_out)))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    return identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of three folds ``held_out`` from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold(3) == 1
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 64, path: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each document's shard and size in bytes.

    ``path`` defaults to a new location in the shared scratch directory.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, path or new_scratch_path(spark), range(n_shards))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_df.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches, component and keep flag at a cosine threshold of 0.9."""
    return deduplicate_vectors(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token IDs and decoded bytes."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_BPE_FILENAME, tokenizer_dir)
    )
    verified_df = encode_and_verify(read_table(spark, data_dir, "documents"), codec)
    return verified_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and near-duplicate count.

    Documents match if their three-word shingle sets have a Jaccard similarity of at least 0.9.
    """
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.9)


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM texts
    )
    QUALIFY place <= greatest(n - 3, 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
