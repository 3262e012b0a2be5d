"""Tests for state retention and eviction in the streaming monitors across micro-batches."""

import itertools
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.jobs import monitors
from tapehouse.plans import live
from tapehouse.sources.dataset import Dataset
from tapehouse.streaming.reactions import with_avg_close
from tapehouse.streaming.replay import DailyReplaySource, backfill, replay
from tapehouse.streaming.runner import StreamJob
from tests.building import Inbox, at, bar, bars, make_post, quote, rows
from tests.comparing import assert_matches_sql

# Bars for each of four ingestion days. Every bar with a close of 9 must be dropped.
DAILY_BARS = [
    [
        bar("A", 0, float("nan")),
        bar("A", 0, 1.0),
        *[bar(None, 600, 2.0)] * 2,
        bar("A", None, 9.0),
    ],
    [bar(None, 600, 9.0), bar("B", 480, 9.0), bar("B", 481, 9.0), bar("B", 481, None)],
    [bar("A", None, 9.0)],
    [bar("A", 0, 9.0), bar("B", 481, 9.0), bar("", 600, 3.0), bar("A", 9000, 4.0)],
]
ON_TIME_BARS = [
    (None, at(600), 2.0),
    ("", at(600), 3.0),
    ("A", at(0), 1.0),
    ("A", at(9000), 4.0),
    ("B", at(481), None),
]


@pytest.fixture
def stocks(lake):
    return Inbox(lake, "stocks", STOCKS.silver_schema)


@pytest.fixture
def news(lake):
    return Inbox(lake, "news", NEWS.silver_schema)


def make_event_time_source(lake, name, source):
    timestamped_df = source.read_stream().filter(col("event_time").isNotNull())
    return DailyReplaySource(lake, name, timestamped_df, arrival="event_time")


def append_daily_bars(lake, *days):
    for day in days:
        batch = [
            record | {"ingested_at": at(day * 86_400)} for record in DAILY_BARS[day]
        ]
        lake.silver(STOCKS).append(bars(lake.spark, *batch), day)


def on_time_bars(lake):
    on_time_df = live.stream_late_row_drop(lake.spark, lake.root, lake.root)
    return rows(on_time_df, "ticker", "event_time", "close")


def test_article_is_reemitted_only_after_gap_exceeds_horizon(spark, lake, news):
    job = monitors.resurfacing_articles(lake, news.stream(), timedelta(seconds=1000))
    for seconds in ([0, 900], [1900], [1950, 2951], [2952, 9000]):
        news.add(
            *[make_post("a", second) for second in seconds],
            make_post(f"once {seconds}", seconds[0]),
        )
        job.run()
    emitted_df = job.drain().filter(col("id") == "a")
    assert rows(emitted_df, "event_time") == [(at(0),), (at(2951),), (at(9000),)]
    state = spark.read.format("statestore").load(lake.checkpoint(job.table))
    assert set(rows(state, "key.id")) == {("a",)}


def test_burst_spans_batches_and_gaps_equal_to_limit(lake, news):
    job = monitors.news_bursts(lake, news.stream())
    for second in (0, 900, 900):
        news.add(make_post("a", second, title="$AB up, $AB down"))
        job.run()
    news.add(make_post("b", 900 + 17 * 60 - 0.001, title="$CD"))
    assert job.drain().isEmpty()
    news.add(make_post("c", 900 + 17 * 60, title="$EF"))
    assert rows(job.drain()) == [("AB", at(0), at(900), 2)]


def test_older_quote_does_not_overwrite_newer_quote(lake, crash_at):
    rates = Inbox(lake, "rates", FX.silver_schema)
    job = monitors.latest_rates(lake, rates.stream())
    rates.add(quote("USD", "EUR", 60, 0.9), quote("USD", "GBP", 60, 0.7))
    job.run()
    rates.add(
        quote("USD", "EUR", 30, 0.5, ingested_at=at(999)), quote("EUR", "USD", 90, 1.1)
    )
    with crash_at("latest_rates"):
        job.run()
    assert rows(job.drain(), "target", "rate") == [
        ("EUR", 0.9),
        ("GBP", 0.7),
        ("USD", 1.1),
    ]


def test_price_jump_alerts_once_despite_state_write_failure(lake, stocks, crash_at):
    job = monitors.price_jumps(lake, stocks.stream())
    stocks.add(bar("A", 10, 100.0), bar("A", 20, 102.0))
    job.run()
    late_bars = [bar("A", second, 500.0, ingested_at=at(25)) for second in (15, 20)]
    stocks.add(*late_bars, bar("A", 30, 51.0))
    with crash_at("state"):
        job.run()
    assert rows(job.drain()) == [("A", at(30), 51.0, at(20), 102.0, 0.5)]


def test_reactions_update_until_final_then_state_is_evicted(
    spark, lake, stocks, news, crash_at
):
    job = monitors.news_reactions(lake, news.stream(), stocks.stream())

    def collect_summaries():
        return rows(with_avg_close(job.drain()), "id", "bar_count", "avg_close")

    stocks.add(bar("A", 99, 7.0), bar("A", 100, 1.0))
    assert collect_summaries() == []
    news.add(make_post("x", 100, title="$A"))
    assert collect_summaries() == [("x", 1, 1.0)]
    stocks.add(bar("A", 219.999, 3.0), bar("A", 220, 7.0), bar("A", 5000, 7.0))
    news.add(make_post("x", 100, title="$A"), make_post("y", 5000, title="$B"))
    with crash_at("news_reactions"):
        job.run()
    assert collect_summaries() == [("x", 2, 2.0)]
    stocks.add(bar("A", 101, 7.0))
    news.add(make_post("x", 100, title="$A"))
    assert collect_summaries() == [("x", 2, 2.0)]
    for side, time_column in [
        ("left", "value.news_time"),
        ("right", "value.event_time"),
    ]:
        state = spark.read.load(lake.checkpoint(job.table), "statestore", joinSide=side)
        assert set(rows(state, time_column)) == {(at(5000),)}


def test_reactions_on_ordered_stream_are_independent_of_batch_boundaries(
    spark, lake, odd_dir
):
    data = Dataset(spark, odd_dir)
    news_source = make_event_time_source(lake, "news", data.records(NEWS))
    bar_source = make_event_time_source(lake, "bars", data.records(STOCKS))
    job = monitors.news_reactions(lake, news_source.stream(), bar_source.stream())
    summaries = with_avg_close(backfill(job, news_source, bar_source))
    assert_matches_sql(summaries, live.NEWS_REACTIONS_SQL, odd_dir)


@pytest.mark.parametrize(
    "monitor, statement",
    [
        (monitors.resurfacing_articles, live.RESURFACING_ARTICLES_SQL),
        (monitors.news_bursts, live.NEWS_BURSTS_SQL),
        (monitors.sliding_sentiment, live.SLIDING_SENTIMENT_SQL),
    ],
    ids=["resurfacing", "bursts", "sliding"],
)
def test_news_monitors_are_independent_of_batch_boundaries(
    spark, lake, odd_dir, monitor, statement
):
    news_source = make_event_time_source(
        lake, "news", Dataset(spark, odd_dir).records(NEWS)
    )
    assert_matches_sql(
        backfill(monitor(lake, news_source.stream()), news_source), statement, odd_dir
    )


def test_interrupted_backfill_resumes(spark, lake, odd_dir):
    def build_source_and_job():
        bar_source = DailyReplaySource(
            lake, "bars", Dataset(spark, odd_dir).records(STOCKS).read_stream()
        )
        return bar_source, monitors.stock_windows(lake, bar_source.stream())

    bar_source, job = build_source_and_job()
    for _ in itertools.islice(replay(bar_source), 2):
        job.run()
    bar_source, job = build_source_and_job()
    assert_matches_sql(
        backfill(job, bar_source), live.CLOSED_STOCK_WINDOWS_SQL, odd_dir
    )


def test_late_bars_from_all_days_are_dropped_in_single_stream_run(
    spark, lake, monkeypatch
):
    original_start = StreamJob.start
    started_paths = []

    def spy_start(job, every=None):
        started_paths.append(job.table.path)
        return original_start(job, every)

    monkeypatch.setattr(StreamJob, "start", spy_start)
    append_daily_bars(lake, 0, 1, 2, 3)
    assert on_time_bars(lake) == ON_TIME_BARS
    state = spark.read.format("statestore").load(
        lake.path("checkpoints/live/on_time_bars")
    )
    assert rows(state, "key.event_time") == [(at(9000),)]
    assert started_paths.count(lake.path("live/on_time_bars")) == 1


def test_on_time_bars_are_idempotent_after_crash_and_rerun(spark, lake, crash_at):
    append_daily_bars(lake, 0)
    on_time_bars(lake)
    append_daily_bars(lake, 1, 2, 3)
    with crash_at("live/on_time_bars"):
        on_time_bars(lake)
    for _ in range(2):
        assert on_time_bars(lake) == ON_TIME_BARS
    assert not spark.streams.active


def test_backfill_without_restart_rejects_multiple_sources(lake, stocks):
    bar_source = DailyReplaySource(lake, "bars", stocks.stream())
    with pytest.raises(ValueError, match="exactly one history"):
        backfill(
            monitors.on_time_bars(lake, bar_source.stream()),
            bar_source,
            bar_source,
            restart=False,
        )
