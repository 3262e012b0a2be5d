"""Tests for license scanning against a brute-force comparison of blocks and templates."""

import random
import re
from fractions import Fraction

import pytest

from tapehouse.llm.license_templates import build_template_table
from tapehouse.llm.licenses import find_matching_blocks, scan_licenses
from tests.comparing import get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)


def scan(spark, texts, ids=None, **extra_columns):
    scanned = scan_licenses(
        documents(spark, texts, ids, **extra_columns), build_template_table(spark)
    )
    rows = scanned.select("text", *RESULT_COLUMNS).collect()
    assert len(rows) == len(texts)
    return {row.text: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_find_matching_blocks_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    templates = [
        rng.choices(vocabulary, weights, k=size) for size in (1, 2, 3, 5, 7, 9, 10, 10)
    ]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(0, 70)) for _ in range(40)]
    expected = sorted(
        (doc_id, start, str(label), float(containment))
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 10)
        for label, template in enumerate(map(set, templates))
        if (
            containment := Fraction(
                len(template & set(words[start : start + 20])), len(template)
            )
        )
        >= Fraction(str(threshold))
    )
    table = build_template_table(
        spark, [], [("", str(n), " ".join(t)) for n, t in enumerate(templates)]
    )
    result = find_matching_blocks(
        documents(spark, map(" ".join, texts)), table.union(table), threshold
    )
    assert (
        sorted(result.select("doc_id", "start", "label", "containment").collect())
        == expected
    )
    assert len(expected) > 50


def test_reports_phrase_positions_and_adds_notice_labels(spark):
    cases = {
        "Released UNDER the\nMIT-License. CC BY-NC, cc by nc": (
            11,
            3,
            1,
            8,
            *["cc-by-nc,mit"] * 2,
            1.0,
        ),
        "Apache License, Version 2.0": (5, 1, 0, 0, "apache-2", "apache-2", 1.0),
        "the license: under MIT": (4, 0, None, None, "", "mit", 1.0),
        "under the MİT license, under the mit licenseé": (
            8,
            0,
            None,
            None,
            "",
            "mit",
            1.0,
        ),
        "GNU General Public License, version 3": (6, 0, None, None, "", "gpl-3", 1.0),
        "GNU Lesser General Public License, version 3": (
            7,
            0,
            None,
            None,
            "",
            "lgpl-3",
            1.0,
        ),
        "free and unencumbered code released into the public domain": (
            (9, 0, None, None, "", "unlicense", 8 / 9)
        ),
        "a public version of the license": (6, 0, None, None, "", "", 0.0),
    }
    assert scan(spark, list(cases)) == cases


def test_counts_phrase_once_regardless_of_block_alignment(spark):
    texts = {f"{'word ' * n}under the MIT license": n for n in [*range(32), 300_000]}
    result = scan(spark, list(texts))
    assert result == {
        text: (n + 4, 1, n, n, "mit", "mit", 1.0) for text, n in texts.items()
    }


def test_reports_all_separate_notices_from_same_license_family(spark):
    gpl = "GNU General Public License version 2"
    agpl = "GNU Affero General Public License version 3"
    format_cc_notice = (
        "Creative Commons Attribution-{} 4.0 International License".format
    )
    cases = {}
    for gap in ("word " * n for n in (0, 10, 25, 200)):
        cases[f"{gpl} {gap}{agpl}"] = "agpl-3,gpl-2"
        cases[
            f"{format_cc_notice('NonCommercial')} {gap}{format_cc_notice('ShareAlike')}"
        ] = "cc-by-nc,cc-by-sa"
    for gap in ("word " * n for n in (25, 200)):
        cases[f"version 2 of the GNU General Public License {gap}{agpl}"] = (
            "agpl-3,gpl-2"
        )
    assert {text: row[5] for text, row in scan(spark, list(cases)).items()} == cases


def test_notice_split_across_blocks_does_not_match_related_license(spark):
    texts = [
        f"{'word ' * n}GNU Lesser General Public License, version 2.1"
        for n in range(45)
    ]
    assert {row[5] for row in scan(spark, texts).values()} == {"lgpl-2.1"}


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "cc by nc", "cc by nc", "under the mit license"]
    result = scan(
        spark, texts, [None] * len(texts), score=texts, words=texts, row=texts
    )
    assert result.pop("cc by nc") == (3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)
    assert result.pop("under the mit license") == (4, 1, 0, 0, "mit", "mit", 1.0)
    word_counts = {
        text: len(re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode()))
        for text in result
    }
    assert result == {
        text: (n, 0, None, None, "", "", 0.0) for text, n in word_counts.items()
    }


def test_handles_empty_tables_and_plan_has_no_python_udfs_or_cross_joins(spark):
    assert scan(spark, []) == {}
    scanned = scan_licenses(
        documents(spark, ["cc by nc"]), build_template_table(spark).limit(0)
    )
    assert scanned.select("n_words", "labels").collect() == [(3, "")]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(scanned)
    )
