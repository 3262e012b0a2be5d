"""Tests that compare iterative graph queries with directly computed solutions."""

import itertools
import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from tapehouse.operators.comentions import (
    compute_comention_centrality,
    find_comention_groups,
)
from tapehouse.operators.currencies import find_conversion_routes
from tapehouse.plans import news
from tapehouse.sources.dataset import Dataset
from tests.building import make_post, make_posts_df, quote, make_quotes_df, rows

TICKERS = [
    "".join(pair) for pair in itertools.product(string.ascii_uppercase, repeat=2)
]


def make_posts_mentioning(spark, ticker_groups):
    titles = [" ".join(f"${ticker}" for ticker in group) for group in ticker_groups]
    return make_posts_df(
        spark, *[make_post(str(n), 0, title=title) for n, title in enumerate(titles)]
    )


def assert_matches_page_rank(result_df, articles_df):
    mentions = defaultdict(set)
    for article_id, *texts in rows(articles_df, "id", "title", "description"):
        if article_id:
            mentions[article_id] |= set(
                re.findall(r"\$([A-Z]+)", " ".join(filter(None, texts)))
            )
    edges = [
        pair for group in mentions.values() for pair in itertools.permutations(group, 2)
    ]
    tickers = sorted({src for src, _ in edges})
    weights = np.zeros((len(tickers), len(tickers)))
    for src, dst in edges:
        weights[tickers.index(src), tickers.index(dst)] += 1
    coefficients = np.eye(len(tickers)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(tickers), 0.15 / len(tickers)))
    actual = rows(result_df)
    assert [row[:3] for row in actual] == list(
        zip(tickers, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in actual] == pytest.approx(list(scores), rel=1e-9)


def test_centrality_matches_exact_page_rank(spark, sample_dir):
    result_df = news.comention_centrality(spark, sample_dir)
    assert_matches_page_rank(result_df, Dataset(spark, sample_dir).news())


def test_centrality_matches_page_rank_without_pair_expansion_of_wide_articles(spark):
    rng = random.Random(6)
    small_groups = [rng.sample(TICKERS[:200], rng.randint(1, 4)) for _ in range(150)]
    articles_df = make_posts_mentioning(
        spark, [TICKERS[:150], TICKERS[100:170], TICKERS[300:320], *small_groups]
    )
    assert_matches_page_rank(
        compute_comention_centrality(articles_df.union(articles_df)), articles_df
    )


def test_centrality_is_empty_without_edges(spark):
    assert compute_comention_centrality(
        make_posts_mentioning(spark, [["AA"], []])
    ).isEmpty()


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(7).sample(TICKERS[:400], 400)
    groups_df = find_comention_groups(
        make_posts_mentioning(spark, [*itertools.pairwise(chain), ["ZZ"]])
    )
    assert rows(groups_df, "group_id", "group_size") == [("AA", 400)] * 400 + [
        ("ZZ", 1)
    ]


def test_conversion_routes_prefer_fewest_hops_then_best_rate(spark):
    quotes = [
        ("USD", "A", 2.0),
        ("A", "USD", 0.125),
        ("B", "USD", 0.25),
        ("A", "B", 64.0),
        ("A", "C", 3.0),
        ("B", "C", 2.0),
        ("C", "D", 2.0),
        ("E", "D", 4.0),
        ("X", "Y", 1.0),
    ]
    rates_df = make_quotes_df(
        spark, *[quote(base, target, 0, rate) for base, target, rate in quotes]
    )
    assert rows(find_conversion_routes(rates_df), "currency", "hops", "rate") == [
        ("A", 1, 2.0),
        ("B", 1, 4.0),
        ("C", 2, 8.0),
        ("D", 3, 16.0),
        ("E", 4, 4.0),
        ("USD", 0, 1.0),
        ("X", None, None),
        ("Y", None, None),
    ]
