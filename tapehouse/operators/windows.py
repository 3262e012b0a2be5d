"""The gold layer: averages over epoch-aligned tumbling windows of event time."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tapehouse.feeds import FX, STOCKS, WINDOW_DURATION
from tapehouse.functions.columns import ColumnOrName, is_finite
from tapehouse.functions.times import DAY, HOUR, floor_time, shift_time

# Map each gold-layer average to its source column in the silver layer.
PRICE_AVERAGES = {"avg_close": "close", "avg_volume": "volume"}
SENTIMENT_AVERAGES = {
    "avg_sentiment": "sentiment_polarity",
    "avg_subjectivity": "sentiment_subjectivity",
}
RATE_AVERAGES = {"avg_rate": "rate"}

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
REPORTING_GRAINS = {"hour": HOUR, "day": DAY}


def window_start(duration: timedelta = WINDOW_DURATION) -> Column:
    """Return the start of the window that contains a record's ``event_time``."""
    return floor_time("event_time", duration).alias("window_start")


def with_window_end(
    windows_df: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Add ``window_end`` right after ``window_start``."""
    columns: list[ColumnOrName] = list(windows_df.columns)
    window_end = shift_time("window_start", duration).alias("window_end")
    columns.insert(columns.index("window_start") + 1, window_end)
    return windows_df.select(columns)


def build_mean_aggregates(averages: Mapping[str, str]) -> list[Column]:
    """Build a mean aggregate for each source column, aliased to its output name."""
    return [avg(source_col).alias(name) for name, source_col in averages.items()]


def aggregate_tumbling_windows(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    duration: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Aggregate per key and window, with bounds as top-level columns. Ignores null event times."""
    timestamped_df = df.filter(col("event_time").isNotNull())
    return with_window_end(
        timestamped_df.groupBy(*keys, window_start(duration)).agg(*measures), duration
    )


def stock_windows(
    bars_df: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute mean close and volume per ticker and window. Null tickers form their own group."""
    return aggregate_tumbling_windows(
        bars_df, STOCKS.entity, build_mean_aggregates(PRICE_AVERAGES), duration
    )


def aggregate_sentiment_windows(
    news_df: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute the market-wide article count and mean sentiment scores per window."""
    measures = [
        count("*").alias("article_count"),
        *build_mean_aggregates(SENTIMENT_AVERAGES),
    ]
    return aggregate_tumbling_windows(news_df, [], measures, duration)


def fx_windows(rates_df: DataFrame, duration: timedelta = WINDOW_DURATION) -> DataFrame:
    """Compute the mean rate per directed currency pair and window."""
    return aggregate_tumbling_windows(
        rates_df, FX.entity, build_mean_aggregates(RATE_AVERAGES), duration
    )


def compute_market_sentiment(
    news_df: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute ``avg_sentiment`` per window from finite scores only, for statistics and models."""
    scored_df = news_df.filter(is_finite("sentiment_polarity"))
    return aggregate_sentiment_windows(scored_df, duration).select(
        "window_start", "avg_sentiment"
    )


def join_sentiment(prices_df: DataFrame, sentiment_df: DataFrame) -> DataFrame:
    """Left join market sentiment to each ticker's windows, leaving nulls where there was no news.

    Both sides are aggregated first, so the join is many-to-one and never pairs bars with articles.
    """
    averages_df = sentiment_df.select("window_start", *SENTIMENT_AVERAGES)
    joined_df = prices_df.join(averages_df, "window_start", "left")
    return joined_df.select(*prices_df.columns, *SENTIMENT_AVERAGES)


def build_price_sentiment_windows(
    bars_df: DataFrame, news_df: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Build the gold table from the full history."""
    return join_sentiment(
        stock_windows(bars_df, duration), aggregate_sentiment_windows(news_df, duration)
    )


def totals(averages: Mapping[str, str]) -> list[Column]:
    """Build the sum and count aggregates for each average. Unlike averages, these are additive."""
    aggregates = [count("*").alias("row_count")]
    for source_col in averages.values():
        aggregates += [
            F.sum(source_col).alias(f"{source_col}_sum"),
            count(source_col).alias(f"{source_col}_count"),
        ]
    return aggregates


def sum_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the partial aggregates from ``totals`` per key."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def compute_means_from_totals(averages: Mapping[str, str]) -> list[Column]:
    """Compute averages from the ``totals`` sums and counts, giving null where the count is zero."""
    return [
        try_divide(f"{source_col}_sum", f"{source_col}_count").alias(name)
        for name, source_col in averages.items()
    ]


def build_rollups(bars_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Compute hourly and daily averages over records, rolling hours up to days in the same scan."""
    valid_bars_df = bars_df.filter(col("ticker").isNotNull())
    prices_df = _aggregate_by_grain(
        valid_bars_df, STOCKS.entity, PRICE_AVERAGES, "bar_count"
    )
    sentiment_df = _aggregate_by_grain(news_df, [], SENTIMENT_AVERAGES, "article_count")
    return prices_df.join(sentiment_df, ["grain", "period_start"], "left").select(
        *prices_df.columns,
        coalesce("article_count", lit(0)).alias("article_count"),
        *SENTIMENT_AVERAGES,
    )


def _aggregate_by_grain(
    df: DataFrame, keys: Sequence[str], averages: Mapping[str, str], count_col: str
) -> DataFrame:
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for grain, duration in REPORTING_GRAINS.items()
    ]
    hourly_df = aggregate_tumbling_windows(df, keys, totals(averages), HOUR)
    exploded_df = hourly_df.select("*", inline(array(*periods))).drop(
        *WINDOW_BOUND_COLUMNS
    )
    period_keys = ["grain", *keys, "period_start"]
    return sum_totals(exploded_df, period_keys).select(
        *period_keys,
        col("row_count").alias(count_col),
        *compute_means_from_totals(averages),
    )
