"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import jaccard, voronoi
from tapehouse.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tapehouse.llm.shingles import BY_SHINGLE, Shingling
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_connected_components,
    documents,
    generate_text,
    replace_words,
)


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_similar_pairs(sets, threshold):
    min_similarity = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and (overlap := len(a & b)) >= min_similarity * (len(a) + len(b) - overlap)
    ]


def assert_matches_brute_force(spark, texts, size, threshold, **options):
    sets = [shingle_set(text, size) for text in texts]
    pairs = brute_force_similar_pairs(sets, threshold)
    link_counts = Counter(n for pair in pairs for n in pair)
    component_ids = reference_connected_components(len(sets), pairs)
    result = find_near_duplicates(documents(spark, texts), size, threshold, **options)
    assert sorted(map(tuple, result.collect())) == [
        (n, len(sets[n]), component_ids[n], link_counts[n]) for n in range(len(sets))
    ]
    return pairs


def make_near_duplicate_chain(rng, steps, length=100):
    """Generate texts that each slightly edit the previous one, so the first and last diverge."""
    texts = [generate_text(rng, length)]
    for _ in range(steps):
        texts.append(replace_words(rng, texts[-1], rng.randint(1, 2)))
    return texts


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.3)])
def test_links_and_components_match_brute_force(spark, size, threshold):
    rng = random.Random(size)
    boilerplate = generate_text(rng, 80)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_near_duplicate_chain(rng, 20)]
    for length in (2, 4, 9, 20, 45, 100, 110, 215, 430, 3000):
        original = generate_text(rng, length)
        texts += [
            original,
            original.upper().replace(" ", "\n"),
            f"{original} {generate_text(rng, length // 10)}",
        ]
        texts += [
            replace_words(rng, original, rng.randint(0, length // 25 + 1))
            for _ in range(6)
        ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    assert len(assert_matches_brute_force(spark, texts, size, threshold)) > 100


def test_oversized_groups_are_partitioned_and_tiled(spark, monkeypatch):
    levels, original_divide = [], voronoi._divide
    monkeypatch.setattr(
        voronoi,
        "_divide",
        lambda *args: levels.append(args[2]) or original_divide(*args),
    )
    rng = random.Random(1)
    tight_cluster_base = generate_text(rng, 400)
    loose_cluster_base = generate_text(rng, 150)
    texts = [
        *make_near_duplicate_chain(rng, 150),
        *[
            replace_words(rng, tight_cluster_base, rng.choice([1, 1, 1, 5]))
            for _ in range(80)
        ],
        *[replace_words(rng, loose_cluster_base, rng.randint(0, 4)) for _ in range(60)],
        *[tight_cluster_base] * 50,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 3, 0.9, region_load=25_000)
    assert len(levels) > 1


def test_links_lightly_edited_copies_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, candidate_mask, threshold):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(voronoi, "_link_tile", fail_if_called)
    rng = random.Random(6)
    original = generate_text(rng, 150)
    texts = [replace_words(rng, original, 1) for _ in range(3000)]
    result = find_near_duplicates(documents(spark, texts), 3, 0.9)
    assert result.groupBy("component_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ]


def test_shared_template_does_not_create_large_candidate_groups(spark, monkeypatch):
    captured_dfs = []
    original_link_groups = voronoi.link_groups
    monkeypatch.setattr(
        voronoi,
        "link_groups",
        lambda *args: captured_dfs.append(args[0]) or original_link_groups(*args),
    )
    rng = random.Random(7)
    template = generate_text(rng, 120)
    pages = [f"{template} {generate_text(rng, 22)}" for _ in range(400)]
    texts = [*pages, *[f"{page} end" for page in pages[:150]], *pages[:20], template]
    rng.shuffle(texts)
    assert (
        len(assert_matches_brute_force(spark, texts, 3, 0.9, region_load=100_000))
        >= 150
    )
    assert (
        max(row["count"] for row in captured_dfs[0].groupBy("group").count().collect())
        < 20
    )


def test_unrelated_short_texts_are_not_grouped_as_candidates(spark, monkeypatch):
    captured_dfs = []
    original_link_sets = jaccard.link_sets
    monkeypatch.setattr(
        jaccard,
        "link_sets",
        lambda *args: captured_dfs.append(args[0]) or original_link_sets(*args),
    )
    texts = [" ".join(f"w{n}x{pos}" for pos in range(8)) for n in range(12_000)]
    result = find_near_duplicates(documents(spark, texts * 2))
    assert (
        result.filter("n_links = 1 AND component_id = doc_id % 12000").count() == 24_000
    )
    assert captured_dfs[0].count() == 0


def test_links_short_texts_when_only_empty_parts_match(spark):
    texts = [
        " ".join(f"w{n}x{pos}" for pos in range(length))
        for n in range(3000)
        for length in (8, 9)
    ]
    result = find_near_duplicates(documents(spark, texts))
    assert (
        result.filter("n_links = 1 AND component_id = doc_id - doc_id % 2").count()
        == 6000
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1, 4)])
def test_similar_sets_share_required_number_of_signatures(threshold):
    shingling = Shingling(1, threshold)
    rng = np.random.default_rng(0)
    n_shingle_only_matches = 0
    for union_size in rng.integers(1, 12, 20_000).tolist():
        shingles = rng.integers(-(2**63), 2**63, union_size)
        n_differing = int(union_size * (1 - threshold))
        n_left_only = rng.integers(n_differing + 1)
        left_partitionings = shingling.signed_cuts(
            shingles[: union_size - n_differing + n_left_only]
        )
        right_partitionings = shingling.signed_cuts(shingles[n_left_only:])
        matches = [
            a.parts
            for a, b in product(left_partitionings, right_partitionings)
            if a.parts == b.parts
            and len(np.intersect1d(a.signatures, b.signatures))
            >= max(a.needed, b.needed)
        ]
        assert matches
        n_shingle_only_matches += matches == [BY_SHINGLE]
    assert n_shingle_only_matches


@pytest.mark.parametrize("seed", range(5))
def test_recursive_search_within_task_finds_all_similar_pairs(seed):
    texts = make_near_duplicate_chain(random.Random(seed), 120)
    sets = Shingling(3, Fraction(4, 5)).sets(pa.array(texts))
    candidate_mask = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    adjacency = voronoi.find_similar_pairs(sets, candidate_mask, Fraction(4, 5))
    assert list(zip(*np.nonzero(adjacency))) == brute_force_similar_pairs(
        [shingle_set(t, 3) for t in texts], 0.8
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(1, 4)]
)
def test_compatible_set_sizes_share_partitioning_without_false_negatives(threshold):
    shingling = Shingling(3, threshold)
    for small in range(1, 200):
        for large in range(small, int(small / threshold) + 1):
            max_differing = int((small + large) * (1 - threshold) / (1 + threshold))
            n_parts, min_matches = shingling.cuts(small)[-1]
            assert (
                0
                < max(min_matches, dict(shingling.cuts(large))[n_parts])
                <= n_parts - max_differing
            )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(f"w{n}" for n in range(count)) for count in (12, 11, 10)]
    result = collect_by_id(find_near_duplicates(documents(spark, texts), 3, 0.9))
    assert [(result[n].n_shingles, result[n].component_id) for n in range(3)] == [
        (10, 0),
        (9, 0),
        (8, 2),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 100)
    other = generate_text(random.Random(3), 100)
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} end"),
        (None, text),
        (3, other),
        (4, None),
        (5, ""),
    ]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids, n_links=["own"] * 7, node=[1.5] * 7)
    docs = docs.select("node", "text", "doc_id", "n_links")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        (row.doc_id, row.n_links) for row in deduplicated.collect()
    ) == Counter((doc_id, "own") for doc_id in (7, None, 3, 4, 5))


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(documents(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        0,
    )
