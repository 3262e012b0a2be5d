"""Tests for sentiment scoring with inlined and joined lexicons."""

import pytest

from tapehouse import schemas
from tapehouse.feeds import NEWS
from tapehouse.jobs.monitors import rescored_news
from tapehouse.models.lexicon import get_tuned_lexicons_table
from tapehouse.operators.sentiment import score_sentiment
from tapehouse.sources.dataset import Dataset
from tests.building import Inbox, make_df, make_post, make_posts_df, rows
from tests.comparing import assert_same_table

SCORE_COLUMNS = ("matched_words", "sentiment_polarity", "sentiment_subjectivity")


@pytest.fixture
def lexicon(spark):
    return make_df(spark, schemas.LEXICON, [("good", 0.5, 0.5), ("bad", -0.75, 0.75)])


@pytest.mark.parametrize("inline_limit", [0, 10], ids=["joined", "inlined"])
def test_modifiers_apply_to_next_word(spark, lexicon, inline_limit):
    cases = {
        ("Good quarter", None): (1, 0.5, 0.5),
        ("good", "bad"): (2, -0.125, 0.625),
        ("not", "good"): (1, -0.25, 0.5),
        ("very bad", ""): (1, -1.0, 1.0),
        ("NOT, very... good", None): (1, -0.375, 0.75),
        ("very not good", None): (1, -0.25, 0.5),
        ("not very very good", None): (1, 0.75, 0.75),
        ("goods aren't good's", None): (0, 0.0, 0.0),
        (None, None): (0, 0.0, 0.0),
    }
    articles = make_posts_df(
        spark,
        *[
            make_post("a", 0, 0.9, title=title, description=desc)
            for title, desc in cases
        ],
    )
    scored = score_sentiment(articles, lexicon, inline_limit=inline_limit)
    assert {
        row[:2]: row[2:] for row in rows(scored, "title", "description", *SCORE_COLUMNS)
    } == cases


def test_joined_and_inlined_lexicons_produce_same_scores(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    joined = score_sentiment(data.news(), data.lexicon(), inline_limit=0)
    assert_same_table(
        joined.toArrow(), score_sentiment(data.news(), data.lexicon()).toArrow()
    )


def test_empty_lexicon_produces_neutral_scores(spark, lexicon):
    scored = score_sentiment(
        make_posts_df(spark, make_post("a", 0, title="good")), lexicon.limit(0)
    )
    assert rows(scored, *SCORE_COLUMNS) == [(0, 0.0, 0.0)]


@pytest.mark.parametrize("other_words", [0, 5000])
def test_stream_scoring_supports_small_and_large_lexicons(
    spark, lake, lexicon, other_words
):
    extra_words_df = make_df(
        spark, schemas.LEXICON, [(f"word{n}", -1.0, 1.0) for n in range(other_words)]
    )
    get_tuned_lexicons_table(lake).replace(extra_words_df.union(lexicon))
    inbox = Inbox(lake, "news", NEWS.silver_schema)
    inbox.add(make_post("a", 0, 0.9, title="not bad"))
    scored = rescored_news(lake, inbox.stream()).drain()
    actual = rows(
        scored, "sentiment_polarity", "general_polarity", "general_subjectivity"
    )
    assert actual == [(0.9, 0.375, 0.75)]
