"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import embeddings
from tapehouse.llm.embeddings import (
    PermutationSearch,
    deduplicate_vectors,
    measure_recall,
)
from tests.llm.corpora import collect_by_id, reference_connected_components


def vectors(spark, values, ids=None, element_type=pa.float32()):
    ids = pa.array(range(len(values)) if ids is None else ids, pa.int64())
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(values), pa.list_(element_type)),
        "kept": ids,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def normalize_vectors(values):
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def make_vectors_at_cosines(rng, base_vectors, cosines):
    """Return unit vectors with exactly the given cosine similarities to ``base_vectors``."""
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return (
        cosines[:, None] * base_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def exact_adjacency_matrix(values):
    normalized = normalize_vectors(values.astype(np.float64))
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(values), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(4000, 64)))
    neighbours = make_vectors_at_cosines(
        rng, base_vectors[:1000], rng.uniform(0.89, 0.91, 1000)
    )
    values = np.vstack([base_vectors, neighbours * 3]).astype(np.float32)
    expected = exact_adjacency_matrix(values).sum(axis=1)
    result = (
        deduplicate_vectors(vectors(spark, values)).toPandas().sort_values("vec_id")
    )
    assert (result.n_links.to_numpy() <= expected).all()
    assert result.n_links.sum() >= 0.95 * expected.sum() > 800


def test_finds_all_links_in_large_duplicate_clusters(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(400, 32)))
    tight_cluster = make_vectors_at_cosines(
        rng, base_vectors[[0] * 250], rng.uniform(0.995, 1, 250)
    )
    loose_cluster = make_vectors_at_cosines(
        rng, base_vectors[[0] * 80], rng.uniform(0.965, 0.975, 80)
    )
    values = rng.permutation(
        np.vstack([base_vectors, tight_cluster, loose_cluster, base_vectors[[1] * 100]])
    )
    values = values.astype(np.float32)
    adjacency = exact_adjacency_matrix(values)
    result = (
        deduplicate_vectors(vectors(spark, values)).toPandas().sort_values("vec_id")
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == reference_connected_components(
        len(values), zip(*np.nonzero(adjacency))
    )
    assert result.kept.tolist() == (result.vec_id == result.component_id).tolist()


def test_measure_recall_matches_brute_force_and_detects_low_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    neighbours = make_vectors_at_cosines(
        rng, base_vectors, rng.uniform(0.88, 0.94, 300)
    )
    values = np.vstack([base_vectors, neighbours, base_vectors[:30]]).astype(np.float32)
    df = vectors(spark, [*values, None, [0.0] * 32, [1.0]])
    search = PermutationSearch(listed=1, max_pivot_values=4000)
    result = deduplicate_vectors(df, search)
    n_found = sum(row.n_links for row in result.where("vec_id % 3 = 0").collect())
    recall = measure_recall(df, result, search, every=3)
    assert 0 < recall == n_found / exact_adjacency_matrix(values)[::3].sum() < 0.9
    assert 0.95 <= measure_recall(df, deduplicate_vectors(df), every=1) <= 1
    assert measure_recall(df.limit(0), result.limit(0)) == 1


def make_vectors_with_loose_cluster(size):
    """Generate vectors, a third of which have a pairwise cosine similarity of about 0.84."""
    rng = np.random.default_rng(size)
    values = normalize_vectors(rng.normal(size=(size, 64)))
    values[: size // 3] = make_vectors_at_cosines(
        rng, values[[0] * (size // 3)], np.full(size // 3, 0.84**0.5)
    )
    return values.astype(np.float32)


@pytest.mark.parametrize("size", [6_000, 30_000])
def test_recall_stays_high_as_loose_cluster_grows(spark, size):
    values = make_vectors_with_loose_cluster(size)
    expected = exact_adjacency_matrix(values[: size // 3]).sum(axis=1)
    result = (
        deduplicate_vectors(vectors(spark, values)).toPandas().sort_values("vec_id")
    )
    n_links = result.n_links.to_numpy()[: size // 3]
    assert (n_links <= expected).all()
    recall = n_links.sum() / expected.sum()
    assert recall >= 0.95


@pytest.mark.parametrize(
    "settings", [{"recall": 1}, {"min_shared": 24, "max_pivot_values": 12800}]
)
def test_exhaustive_search_matches_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 400)
    values = make_vectors_with_loose_cluster(1500)
    result = deduplicate_vectors(vectors(spark, values), PermutationSearch(**settings))
    n_links = result.toPandas().sort_values("vec_id").n_links
    assert n_links.tolist() == exact_adjacency_matrix(values).sum(axis=1).tolist()


def test_transitive_links_form_one_component(spark):
    angles = np.radians([0, 20, 40, 60, 150])
    values = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    result = deduplicate_vectors(vectors(spark, values)).orderBy("vec_id").collect()
    assert [row[1:] for row in result] == [
        (1, 0, True),
        (2, 0, False),
        (2, 0, False),
        (1, 0, False),
        (0, 4, True),
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, -0.0],
        [1.0, 0.0, 0.0],
        [1.0, 0.0],
    ]
    ids = [*range(12), 20, 20, 21, 22, 23, None]
    result = deduplicate_vectors(vectors(spark, invalid * 2 + valid, ids, pa.float64()))
    rows_by_id = {key: row[1:] for key, row in collect_by_id(result, "vec_id").items()}
    assert result.count() == len(ids)
    assert rows_by_id == {n: (0, n, True) for n in [*range(12), 23, None]} | {
        20: (3, 20, True),
        21: (3, 20, False),
        22: (3, 20, False),
    }


@pytest.mark.parametrize("values", [[], [None], [[1.0]]])
def test_empty_and_single_row_tables(spark, values):
    result = deduplicate_vectors(vectors(spark, values)).collect()
    assert [tuple(row) for row in result] == [(0, 0, 0, True)] * len(values)
