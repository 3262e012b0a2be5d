"""Tests for ties, nulls and boundary conditions, using inputs small enough to verify by hand."""

import json
import math
from datetime import date

import pytest
from tapehouse.operators import checks, currencies, freshness, market, news, prices
from tests.building import (
    at,
    bar,
    bars,
    make_df,
    make_post,
    make_posts_df,
    quote,
    make_quotes_df,
    responses,
    rows,
)

SECONDS_PER_DAY = 86_400
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def test_latest_articles_are_ranked_by_latest_publish_time_then_id(spark):
    articles_df = make_posts_df(
        spark,
        make_post("b", 0, published_at="2024-01-01T09:00:00+09:00", title="older"),
        make_post("b", 0, published_at=" 2024-01-01T01:00:00Z ", title="z"),
        make_post("b", 0, published_at="2024-01-01T01:00:00", title="Z"),
        make_post("b", 0, published_at="2024-01-01T01:00:00"),
        make_post("a", 0, published_at="2024-01-01T02:00:00+01:00"),
        make_post("A", 0, published_at="2024-02-30T00:00:00Z", title="impossible"),
        make_post("c", 0),
        make_post(None, 0, published_at="2030-01-01T00:00:00Z"),
    )
    assert rows(news.get_latest_articles(articles_df, count=3)) == [
        (1, "a", at(3600), None),
        (2, "b", at(3600), "Z"),
        (3, "A", None, "impossible"),
    ]


def test_candles_deduplicate_to_latest_poll_per_minute(spark):
    def make_ohlcv_bar(second, low, close, volume, **overrides):
        return bar(
            "A",
            second,
            close,
            open=low + 1,
            high=close + 1,
            low=low,
            volume=volume,
            **overrides,
        )

    bars_df = bars(
        spark,
        make_ohlcv_bar(0, 1.0, 99.0, 5.0),
        make_ohlcv_bar(59, 7.0, 10.0, 100.0),
        make_ohlcv_bar(299, 2.0, 50.0, 1.0),
        make_ohlcv_bar(299, 8.0, 20.0, 300.0, ingested_at=at(999)),
        make_ohlcv_bar(120, 1.0, 99.0, -1.0),
        make_ohlcv_bar(300, 3.0, 5.0, 0.0),
    )
    assert rows(prices.resample_to_candles(bars_df.union(bars_df))) == [
        ("A", at(0), 8.0, 21.0, 7.0, 20.0, 400.0, 17.5, 2),
        ("A", at(300), 4.0, 6.0, 3.0, 5.0, 0.0, None, 1),
    ]


def test_daily_summary_compares_with_previous_available_day(spark):
    closes = [
        (0, 2.0),
        (0, 3.0),
        (SECONDS_PER_DAY - 1, 1.0),
        (SECONDS_PER_DAY - 1, 4.0),
        (SECONDS_PER_DAY, 0.0),
        (2 * SECONDS_PER_DAY, 5.0),
    ]
    assert rows(
        prices.build_daily_summary(bars(spark, *[bar("A", *close) for close in closes]))
    ) == [
        ("A", FIRST, 2, 3.0, 4.0, 1.0, 4.0, None, None),
        ("A", THIRD, 1, 5.0, 5.0, 5.0, 5.0, 4.0, 0.25),
    ]


def test_top_movers_break_ties_by_ticker_and_exclude_unchanged_prices(spark):
    last_closes = {"b": 6.0, "B": 6.0, "C": 5.0, "D": 4.0, "E": 1.0, "F": 3.0}
    bar_rows = [
        bar(t, *poll)
        for t, last_close in last_closes.items()
        for poll in [(0, 2.0), (0, 4.0), (9, last_close)]
    ]
    assert rows(
        prices.find_top_movers(bars(spark, *bar_rows), 2),
        "side",
        "position",
        "ticker",
        "change",
    ) == [
        ("gainer", 1, "B", 0.5),
        ("gainer", 2, "b", 0.5),
        ("loser", 1, "E", -0.75),
        ("loser", 2, "F", -0.25),
    ]


def test_beta_includes_own_ticker_in_market_return(spark):
    volatile_bars = [bar("A", 300 * step, 1.0 + step % 2) for step in range(11)]
    flat_bars = [bar("B", 300 * step, 7.0) for step in range(11)]
    short_history_bars = [
        bar("C", SECONDS_PER_DAY + 300 * step, 1.0 + step) for step in range(10)
    ]
    assert rows(
        market.compute_market_beta(
            bars(spark, *volatile_bars, *flat_bars, *short_history_bars)
        )
    ) == [
        ("A", 10, pytest.approx(2), pytest.approx(1)),
        ("B", 10, 0.0, None),
    ]


def test_volume_spike_requires_six_prior_windows_and_over_three_times_median(spark):
    def make_volume_series(ticker, volumes, last_step=12):
        steps = [*range(len(volumes) - 1), last_step]
        return [
            bar(ticker, 300 * step, 1.0, volume=v) for step, v in zip(steps, volumes)
        ]

    baseline = [1.0, 2.0, 3.0, 5.0, 6.0, 900.0]
    bar_rows = [
        *make_volume_series("A", [*baseline, 13.0]),
        *make_volume_series("exactly", [*baseline, 12.0]),
    ]
    bar_rows += [
        *make_volume_series("expired", [*baseline, 99.0], 13),
        *make_volume_series("idle", [0.0] * 6 + [9.0]),
    ]
    articles_df = make_posts_df(
        spark,
        make_post("x", 3600, 0.5),
        make_post("y", 3601, math.nan),
        make_post("z", 3900, -1.0),
    )
    assert rows(prices.detect_volume_spikes(bars(spark, *bar_rows), articles_df)) == [
        ("A", at(3600), 13, 4, 3.25, 0.5)
    ]


def test_trending_terms_compare_distinct_article_counts_with_previous_day(spark):
    titles = [
        ("a", 0, "Gold rally"),
        ("b", SECONDS_PER_DAY, "GOLD gold rally, oil"),
        ("b", SECONDS_PER_DAY + 1, "gold"),
        ("c", SECONDS_PER_DAY, "gold2bond"),
        ("d", SECONDS_PER_DAY, "bond"),
        ("e", 3 * SECONDS_PER_DAY, "after a day without news"),
    ]
    articles_df = make_posts_df(
        spark,
        *[
            make_post(article_id, second, title=title)
            for article_id, second, title in titles
        ],
    )
    assert rows(news.find_trending_terms(articles_df)) == [
        (SECOND, 1, "bond", 2, 0, 2),
        (SECOND, 2, "gold", 2, 1, 1),
    ]


def test_cross_rates_require_both_legs_in_same_window(spark):
    legs = [
        ("EUR", 0, 0.25),
        ("EUR", 299, 0.75),
        ("JPY", 9, 100.0),
        ("GBP", 300, 1.0),
        ("CHF", 0, 0.0),
    ]
    quotes_df = make_quotes_df(
        spark, *[quote("USD", *leg) for leg in legs], quote("EUR", "JPY", 5, 250.0)
    )
    assert rows(currencies.compute_cross_rates(quotes_df)) == [
        (at(0), "EUR", "JPY", 200.0, 250.0, 1.25),
        (at(0), "JPY", "EUR", 0.005, None, None),
    ]


def test_outlier_detection_uses_per_pair_dispersion_and_always_flags_non_positive_rates(
    spark,
):
    rates_by_target = {
        "calm": [1.0, 1.0001, 1.0002, 1.0003, 1.02],
        "lively": [0.97, 0.99, 1.0, 1.02, 1.04],
        "all zero": [0.0, -1.0],
    }
    quote_rows = [
        quote("USD", target, 0, rate)
        for target, rates in rates_by_target.items()
        for rate in rates
    ]
    assert rows(
        currencies.find_outlier_quotes(make_quotes_df(spark, *quote_rows)),
        "target",
        "rate",
        "median_rate",
    ) == [
        ("all zero", -1.0, None),
        ("all zero", 0.0, None),
        ("calm", 1.02, 1.0002),
    ]


def test_relationship_check_ignores_nulls_and_requires_exact_match(spark):
    child_df = make_df(spark, "code string", [("a",), ("A",), ("A",), ("",), (None,)])
    parent_df = make_df(spark, "name string", [("a",), ("a",), (None,)])
    assert rows(checks.check_relationships(child_df, "code", parent_df, "name")) == [
        ("", 1),
        ("A", 2),
    ]


def test_window_closes_when_two_minute_watermark_from_prior_arrivals_reaches_its_end(
    spark,
):
    arrivals = [(0, 1.0, 1), (419, 9.0, 2), (420, 9.0, 3), (10, 3.0, 3), (20, 8.0, 4)]
    bar_rows = [
        bar("A", event_second, close, ingested_at=at(ingestion_second))
        for event_second, close, ingestion_second in arrivals
    ]
    assert rows(freshness.measure_late_data_drift(bars(spark, *bar_rows))) == [
        ("A", at(0), 3, 1, 2.0, 4.0, -0.5)
    ]


def test_backtest_trades_only_on_already_ingested_news(spark):
    bar_rows = [
        bar("A", 300 * step, close) for step, close in enumerate([4.0, 2.0, 3.0, 6.0])
    ]
    articles = [
        make_post("in time", 10, -0.5, ingested_at=at(299)),
        make_post("too late", 20, 1.0, ingested_at=at(300)),
        make_post("wrong", 300, -0.25),
    ]
    backtest_df = market.backtest_sentiment_strategy(
        bars(spark, *bar_rows), make_posts_df(spark, *articles)
    )
    assert rows(backtest_df) == [("A", FIRST, 3, 2, 1, 1.5 * 0.5, 1.5)]
