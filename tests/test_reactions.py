"""Tests for news reactions on high-frequency tickers. All articles and prices are synthetic."""

import math
import random
from datetime import timedelta

import pytest

from tapehouse.feeds import NEWS, STOCKS
from tapehouse.jobs import monitors
from tapehouse.streaming import packs
from tapehouse.streaming.reactions import (
    combine_summaries,
    join_news_to_bars,
    with_avg_close,
)
from tests.building import Inbox, at, bar, bars, make_post, make_posts_df, rows

OUTPUT_COLUMNS = ("id", "bar_count", "avg_close", "min_close", "max_close")


def test_join_avoids_per_bar_fanout_on_hot_ticker(spark):
    bars_df = bars(spark, *[bar("A", n / 32, 1.0) for n in range(240 * 32)])
    news_df = make_posts_df(
        spark, *[make_post(str(n), n * 5.3, title="$A") for n in range(20)]
    )
    joined = join_news_to_bars(news_df, bars_df)
    assert rows(combine_summaries(joined), "bar_count") == [(120 * 32,)] * 20
    assert joined.count() <= 20 * 2


@pytest.mark.parametrize(
    "reach, start, per_packing",
    [(120, 0, packs.BYTES_PER_PACKING), (77, -at(0).timestamp() - 200, 1)],
    ids=["usual", "around the epoch, in several packings"],
)
def test_packed_summaries_match_naive_range_join(
    spark, monkeypatch, reach, start, per_packing
):
    monkeypatch.setattr(packs, "BYTES_PER_PACKING", per_packing)
    rng = random.Random(7)
    bar_counts = {"A": 12, "B": 110, "C": 900, "D": 30_000}
    polls = [
        (ticker, start + rng.randrange(360 * 16) / 16, float(rng.randrange(1, 10**6)))
        for ticker, count in bar_counts.items()
        for _ in range(count)
    ]
    polls += [("C", start + 130 + n / 64, 5.0) for n in range(200)] * 60
    seconds = [
        -reach,
        0,
        3.75,
        120,
        131,
        240,
        360,
        *(rng.randrange(5760) / 16 for _ in range(20)),
    ]
    mentions = [
        (f"{t}{n}", t, start + s) for t in bar_counts for n, s in enumerate(seconds)
    ]
    expected = []
    for post_id, ticker, second in mentions:
        if closes := [
            c for t, s, c in polls if t == ticker and second <= s < second + reach
        ]:
            count = len(closes)
            expected.append(
                (post_id, count, sum(closes) / count, min(closes), max(closes))
            )
    news_df = make_posts_df(
        spark,
        *[make_post(post_id, second, title=f"${t}") for post_id, t, second in mentions],
    )
    joined = join_news_to_bars(
        news_df, bars(spark, *[bar(*p) for p in polls]), timedelta(seconds=reach)
    )
    assert rows(with_avg_close(combine_summaries(joined)), *OUTPUT_COLUMNS) == sorted(
        expected
    )


def test_close_overflow_affects_only_preceding_mentions(spark):
    bars_df = bars(
        spark, *[bar("A", n, 1e308 if 30 <= n < 40 else 2.0) for n in range(240)]
    )
    news_df = make_posts_df(
        spark, make_post("before", 0, title="$A"), make_post("past", 40, title="$A")
    )
    summaries = with_avg_close(combine_summaries(join_news_to_bars(news_df, bars_df)))
    assert rows(summaries, "id", "avg_close") == [("before", math.inf), ("past", 2.0)]


def test_packed_bars_accumulate_across_batches_until_watermark_passes_block(
    spark, lake
):
    news_inbox = Inbox(lake, "news", NEWS.silver_schema)
    bar_inbox = Inbox(lake, "bars", STOCKS.silver_schema)
    job = monitors.news_reactions(lake, news_inbox.stream(), bar_inbox.stream())
    bar_inbox.add(*[bar("A", n, 1.0) for n in range(0, 301, 2)])
    news_inbox.add(make_post("x", 100, title="$A"), make_post("clock", 300, title="$B"))
    assert rows(job.drain(), "id", "bar_count") == [("x", 60)]
    assert (
        spark.read.load(
            lake.checkpoint(job.table), "statestore", joinSide="right"
        ).count()
        == 3
    )
    bar_inbox.add(*[bar("A", n, 1.0) for n in range(101, 240, 2)])
    news_inbox.add(make_post("y", 200, title="$A"))
    assert rows(job.drain(), "id", "bar_count") == [("x", 60 + 50), ("y", 51 + 20)]
    bar_inbox.add(bar("A", 179, 1.0))
    assert rows(job.drain(), "id", "bar_count") == [("x", 110), ("y", 71)]
