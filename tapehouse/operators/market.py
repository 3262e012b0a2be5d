"""Per-ticker risk metrics and their relationship to market returns and news sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    product,
    signum,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
)

from tapehouse.feeds import WINDOW_DURATION
from tapehouse.functions.statistics import correlation, slope
from tapehouse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
    to_utc_date,
)
from tapehouse.operators.picking import get_first_per_key
from tapehouse.operators.prices import (
    POLL_KEY,
    filter_priced_bars,
    series,
    compute_window_returns,
)
from tapehouse.operators.sequences import (
    highest,
    running_product,
    with_running_aggregates,
    total,
)
from tapehouse.operators.windows import compute_market_sentiment, window_start
from tapehouse.sources.workspace import materialize

SENTIMENT_LAG_MINUTES = (-5, 0, 5, 10, 15)
INDEX_BASE = 100


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and the min and max log return per ticker and day."""
    log_return = log(col("price") / col("previous_price"))
    return (
        compute_window_returns(bars)
        .withColumn("log_return", log_return)
        .groupBy("ticker", to_utc_date("window_start").alias("trade_day"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.min("log_return").alias("worst_return"),
            F.max("log_return").alias("best_return"),
        )
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown across all polls in its history.

    Only polls in the few windows that could contain the peak or trough need to be sorted.
    """
    priced_bars = filter_priced_bars(bars).select(*POLL_KEY, "close", window_start())
    polls = (
        priced_bars.join(
            materialize(_find_drawdown_candidate_windows(priced_bars)),
            ["ticker", "window_start"],
            "left_semi",
        )
        .groupBy(*POLL_KEY)
        .agg(F.max("close").alias("price"))
    )
    # Break ties on peak price by the earliest event time.
    peak_sort_key = struct("price", (-unix_micros("event_time")).alias("earliness"))
    hour_bucket = floor_time("event_time", HOUR)
    drawdowns = with_running_aggregates(
        polls, ["ticker"], hour_bucket, ["event_time"], peak=highest(peak_sort_key)
    ).select(
        "ticker",
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        col("peak.price").alias("peak_price"),
        col("event_time").alias("trough_time"),
        col("price").alias("trough_price"),
        (col("price") / col("peak.price")).alias("remaining"),
    )
    max_drawdowns = get_first_per_key(
        drawdowns, ["ticker"], ["remaining", "trough_time"]
    )
    return max_drawdowns.withColumn("drawdown", 1 - col("remaining")).drop("remaining")


def compute_breadth_index(bars: DataFrame) -> DataFrame:
    """Count advancers and decliners per window and compound an equal-weighted index."""
    price = col("price")
    previous_price = col("previous_price")
    breadth = (
        compute_window_returns(bars)
        .groupBy("window_start")
        .agg(
            count_if(price > previous_price).alias("advancers"),
            count_if(price < previous_price).alias("decliners"),
            count_if(price == previous_price).alias("unchanged"),
            (1 + avg("window_return")).alias("growth"),
        )
    )
    cumulative = with_running_aggregates(
        breadth,
        [],
        to_utc_date("window_start"),
        ["window_start"],
        index_level=running_product("growth"),
        advance_decline_line=total(col("advancers") - col("decliners")),
    )
    return cumulative.withColumn("index_level", INDEX_BASE * col("index_level"))


def compute_market_beta(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Regress each ticker's returns on the equal-weighted market return."""
    returns = materialize(
        compute_window_returns(bars).select("ticker", "window_start", "window_return")
    )
    market_returns = returns.groupBy("window_start").agg(
        avg("window_return").alias("market_return")
    )
    return (
        returns.join(market_returns, "window_start")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            slope("window_return", "market_return").alias("beta"),
            correlation("window_return", "market_return").alias("correlation"),
        )
        .filter(col("return_count") >= min_returns)
    )


def compute_sentiment_lead_lag(
    bars: DataFrame,
    news: DataFrame,
    lag_minutes: Sequence[int] = SENTIMENT_LAG_MINUTES,
    min_pairs: int = 10,
) -> DataFrame:
    """Compute the correlation and slope of each ticker's returns on lagged market sentiment."""
    lag_micros = col("lag_minutes").cast("bigint") * to_micros(MINUTE)
    lagged_sentiment = (
        compute_market_sentiment(news)
        .withColumn("lag_minutes", explode(lit(list(lag_minutes))))
        .withColumn(
            "window_start", timestamp_micros(unix_micros("window_start") + lag_micros)
        )
    )
    return (
        compute_window_returns(bars)
        .join(lagged_sentiment, "window_start")
        .groupBy("ticker", "lag_minutes")
        .agg(
            count("*").alias("pair_count"),
            correlation("window_return", "avg_sentiment").alias("correlation"),
            slope("window_return", "avg_sentiment").alias("slope"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def backtest_sentiment_strategy(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Backtest a sentiment strategy against a long-only baseline, per ticker and day.

    The position is the sign of the previous window's mean polarity. Only articles ingested before
    that window ended are used, which avoids look-ahead bias.
    """
    on_time_news = news.filter(
        col("ingested_at")
        < shift_time(floor_time("event_time", WINDOW_DURATION), WINDOW_DURATION)
    )
    positions = compute_market_sentiment(on_time_news).select(
        shift_time("window_start", WINDOW_DURATION).alias("window_start"),
        signum("avg_sentiment").alias("position"),
    )
    position = coalesce("position", lit(0.0))
    window_return = col("window_return")
    return (
        compute_window_returns(bars)
        .join(positions, "window_start", "left")
        .groupBy("ticker", to_utc_date("window_start").alias("trade_day"))
        .agg(
            count("*").alias("window_count"),
            count_if(position != 0).alias("traded_count"),
            count_if(position * window_return > 0).alias("hit_count"),
            product(1 + position * window_return).alias("strategy_growth"),
            product(1 + window_return).alias("long_growth"),
        )
    )


def _find_drawdown_candidate_windows(priced_bars: DataFrame) -> DataFrame:
    """Return the windows that set a new high or could contain a ticker's max drawdown trough.

    In a window without a new high, the drawdown from the prior peak is bounded by the window's
    highest and lowest closes. These bounds are used to prune the other windows.
    """
    low = col("low")
    high = col("high")
    peak = col("earlier_peak")
    preceding_rows = series().rowsBetween(Window.unboundedPreceding, -1)
    return (
        priced_bars.groupBy("ticker", "window_start")
        .agg(F.min("close").alias("low"), F.max("close").alias("high"))
        .withColumn("earlier_peak", F.max(high).over(preceding_rows))
        .withColumn("certain", F.min(high / peak).over(Window.partitionBy("ticker")))
        .filter(peak.isNull() | (high > peak) | (low / peak <= col("certain")))
        .select("ticker", "window_start")
    )
