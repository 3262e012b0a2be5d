"""Tests for benchmark leak detection against a reference edit distance implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import decontamination
from tapehouse.llm.decontamination import (
    ItemMatcher,
    find_closest_passage,
    drop_contaminated,
    find_leaks,
    normalize,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring, using full dynamic programming."""
    positions = np.arange(len(text) + 1)
    characters = np.array(list(text), "<U1")
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def edited(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def items(spark, *texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=150))
def test_bit_parallel_distance_matches_reference_edit_distance(pattern, text):
    distance, passage = find_closest_passage(pattern, text)
    assert passage in text
    assert (
        distance
        == min_substring_edit_distance(pattern, text)
        == min_substring_edit_distance(pattern, passage)
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_finds_exactly_the_items_within_max_edit_distance(error_rate, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = random.Random(0)
    patterns = [generate_text(rng, count) for count in (1, 2, 3, 5, 8, 13, 21, 50)]
    texts = []
    for pattern in patterns * 12:
        leak = edited(
            rng, pattern, rng.randint(0, int(1.8 * error_rate * len(pattern)) + 1)
        )
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice([0, 9])),
                    leak,
                    generate_text(rng, rng.choice([0, 9])),
                ]
            )
        )
    result = ItemMatcher(list(enumerate(patterns)), error_rate).leaks(pa.array(texts))[
        "leaks"
    ]
    for text, leaks in zip(texts, result):
        distances = [
            min_substring_edit_distance(pattern, normalize(text))
            for pattern in patterns
        ]
        expected = [
            (n, d)
            for n, d in enumerate(distances)
            if d <= error_rate * len(patterns[n]) + 1e-9
        ]
        assert sorted(leak[:2] for leak in leaks) == expected
    assert 0 < sum(map(bool, result)) < len(texts)


@pytest.mark.parametrize(
    "block_chars", [10**6, 150], ids=["one block", "several blocks"]
)
def test_finds_leaks_regardless_of_case_whitespace_or_position(spark, block_chars):
    rng = random.Random(1)
    first, second, third = (generate_text(rng, 25) for _ in range(3))
    texts = [
        f"{generate_text(rng, 200_000)} {first.upper().replace(' ', '  ')}",
        f"{second[:40]}#{second[41:]}\n{first} {first}",
        third[: len(third) // 2],
    ]
    benchmark = items(spark, first, first, second, third, ids=[5, 5, 6, 7])
    result = collect_by_id(
        find_leaks(documents(spark, texts), benchmark, block_chars=block_chars)
    )
    edited_item = f"{second[:40]}#{second[41:]}"
    assert [
        (row.contaminated, row.n_items, row.leaks) for _, row in sorted(result.items())
    ] == [
        (True, 1, [(5, 0, first)]),
        (True, 2, [(5, 0, first), (6, 1, edited_item)]),
        (False, 0, []),
    ]


def test_edge_case_documents_and_blank_items_produce_no_leaks(spark):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        leaks=["own"] * len(EDGE_CASE_TEXTS),
        row=EDGE_CASE_TEXTS,
    )
    benchmark = items(spark, None, "", " \n", "an item that no document holds")
    result = find_leaks(docs.union(docs), benchmark).collect()
    assert [(row.leaks, row.row == row.text) for row in result] == [
        ([], True)
    ] * 2 * len(EDGE_CASE_TEXTS)


def test_drop_contaminated_preserves_input_columns(spark):
    docs = documents(
        spark, ["the secret question", "other", None], [None, 1, 2], leaks=["own"] * 3
    )
    filtered = drop_contaminated(docs, items(spark, "The secret question?", ids=[None]))
    assert sorted(map(tuple, filtered.collect())) == [
        (1, "other", "own"),
        (2, None, "own"),
    ]


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), items(spark, "question")).count() == 0
    assert drop_contaminated(documents(spark, ["text"]), items(spark)).count() == 1
