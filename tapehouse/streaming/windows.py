"""Windowed aggregations. ``append`` mode emits each window once, when the watermark closes it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    session_window,
    window,
)

from tapehouse.feeds import ALLOWED_LATENESS, WINDOW_DURATION
from tapehouse.functions.columns import is_finite
from tapehouse.functions.times import MINUTE, to_interval_string
from tapehouse.operators.news import extract_ticker_mentions
from tapehouse.operators.picking import union_all
from tapehouse.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    PRICE_AVERAGES,
    SENTIMENT_AVERAGES,
    join_sentiment,
    build_mean_aggregates,
    window_start,
    with_window_end,
)
from tapehouse.streaming.lateness import WATERMARK_COLUMN, with_watermark

SENTIMENT_WINDOW = 30 * MINUTE
BURST_SESSION_GAP = 15 * MINUTE

# A sentiment row is about 50 bytes, so this caps the broadcast at roughly 10 MB.
MAX_BROADCAST_WINDOWS = 200_000

# Merge a hot ticker's mentions into sessions within each partition before the shuffle.
BURST_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def aggregate_tumbling_windows(
    watermarked_df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_size: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Aggregate ``with_watermark`` output by key and tumbling window, with bounds as top-level columns."""
    watermark_window = window(WATERMARK_COLUMN, to_interval_string(window_size))
    aggregated_df = watermarked_df.groupBy(
        watermark_window, *keys, window_start(window_size)
    ).agg(*aggregates)
    return with_window_end(aggregated_df.drop("window"), window_size)


def aggregate_price_and_news_windows(
    bars: DataFrame,
    news: DataFrame,
    window_size: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate both feeds in one stream. Each closed window has one row per ticker and one for news.

    A window closes for both feeds in the same micro-batch, so ``gold_rows`` can join them
    statelessly. A stream-stream join would store all of a window's tickers under one state key.
    """
    prices = bars.select("event_time", "ticker", *PRICE_AVERAGES.values())
    sentiment = news.select("event_time", *SENTIMENT_AVERAGES.values())
    combined_df = union_all(
        with_watermark(df, lateness).withColumn("is_news", lit(df is sentiment))
        for df in (prices, sentiment)
    )
    aggregates = build_mean_aggregates(PRICE_AVERAGES | SENTIMENT_AVERAGES)
    return aggregate_tumbling_windows(
        combined_df, ["is_news", "ticker"], aggregates, window_size
    )


def gold_rows(batch_df: DataFrame, news_row_count: int) -> DataFrame:
    """Build gold table rows from a cached micro-batch of ``aggregate_price_and_news_windows``."""
    sentiment = batch_df.filter(col("is_news"))
    if news_row_count <= MAX_BROADCAST_WINDOWS:
        sentiment = broadcast(sentiment)
    prices = batch_df.filter(~col("is_news")).select(
        "ticker", *WINDOW_BOUND_COLUMNS, *PRICE_AVERAGES
    )
    return join_sentiment(prices, sentiment)


def sliding_sentiment(
    news: DataFrame,
    window_size: timedelta = SENTIMENT_WINDOW,
    slide: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate market-wide news sentiment over sliding windows."""
    polarity = col("sentiment_polarity")
    return (
        with_watermark(news.filter(is_finite(polarity)), lateness)
        .groupBy(
            window(
                WATERMARK_COLUMN,
                to_interval_string(window_size),
                to_interval_string(slide),
            )
        )
        .agg(
            count("*").alias("article_count"),
            count_if(polarity > 0).alias("positive_count"),
            count_if(polarity < 0).alias("negative_count"),
            avg(polarity).alias("avg_sentiment"),
        )
        .select("window.*", "*")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        .drop("window")
    )


def news_bursts(
    news: DataFrame,
    session_gap: timedelta = BURST_SESSION_GAP,
    min_mentions: int = 2,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return closed session windows in which a ticker's mentions are at most ``session_gap`` apart."""
    mentions = with_watermark(extract_ticker_mentions(news), lateness)
    # Unlike ``distinct`` on a stream, an aggregation combines duplicates before the shuffle.
    unique_mentions = mentions.groupBy(*mentions.columns).agg(
        count("*").alias("copies")
    )
    return (
        unique_mentions.groupBy(
            "ticker", session_window(WATERMARK_COLUMN, to_interval_string(session_gap))
        )
        .agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            count("*").alias("sighting_count"),
        )
        .filter(col("sighting_count") >= min_mentions)
        .drop("session_window")
    )
