"""Queries on stock prices: time series, daily marts, risk and market statistics.

A ticker's price in a window is its latest finite, positive close. Returns are relative to the
immediately preceding window, so a window that follows a polling gap has no return.
"""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import market, prices, trends
from tapehouse.plans import sql
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse

TRADING_DAYS = f"""{sql.PRICED_BARS},
days AS (
    SELECT ticker, event_time::DATE AS trade_day, count(DISTINCT event_time) AS poll_count,
        first(close ORDER BY event_time, close DESC) AS first_close,
        first(close ORDER BY event_time DESC, close DESC) AS last_close,
        min(close) AS min_close, max(close) AS max_close
    FROM priced GROUP BY ALL
)"""


def latest_bars(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return the latest ``count`` bars per ticker, for a quote board.

    Bars are ranked by poll time, not ingestion time. The latest correction of each poll is kept.
    """
    return prices.latest_bars(Dataset(spark, data_dir).bars(), count)


LATEST_BARS_SQL = f"""
WITH {sql.BARS}
SELECT DISTINCT ON (ticker) ticker, event_time, open, high, low, close, volume
FROM bars WHERE ticker IS NOT NULL AND event_time IS NOT NULL
ORDER BY event_time DESC, {sql.LATEST_CORRECTION_FIRST}
"""


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to five-minute OHLCV candles with VWAP, for charts.

    Several polls can report the same minute, so only the latest valid bar per minute is used.
    """
    return prices.resample_to_candles(Dataset(spark, data_dir).bars())


CANDLES_SQL = f"""
WITH {sql.PRICED_BARS},
minutes AS (
    SELECT DISTINCT ON (ticker, date_trunc('minute', event_time)) * FROM priced
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND least(open, high, low) > 0
        AND isfinite(volume) AND volume >= 0
    ORDER BY event_time DESC, {sql.LATEST_CORRECTION_FIRST}
)
SELECT ticker, window_start, arg_min(open, event_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, event_time) AS close, sum(volume) AS volume,
    sum(close * volume) / nullif(sum(volume), 0) AS vwap, count(*)::INT AS minute_count
FROM minutes GROUP BY ticker, window_start
"""


def daily_ticker_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the daily price mart, partitioned by day.

    The mart contains each ticker's first, last, minimum and maximum close, and its return since
    the previous day with data.
    """
    summary_df = prices.build_daily_summary(Dataset(spark, data_dir).bars())
    return (
        Lakehouse.at(spark, root)
        .publish("marts/daily_prices", summary_df, ("trade_day",))
        .read()
    )


DAILY_SUMMARY_SQL = f"""
WITH {TRADING_DAYS}
SELECT *, lag(last_close) OVER (PARTITION BY ticker ORDER BY trade_day) AS previous_close,
    last_close / previous_close - 1 AS day_return
FROM days
"""


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` gainers and losers by return from first to last close."""
    return prices.find_top_movers(Dataset(spark, data_dir).bars(), count)


TOP_MOVERS_SQL = f"""
WITH {TRADING_DAYS},
moves AS (
    SELECT *, last_close / first_close - 1 AS change, if(change > 0, 'gainer', 'loser') AS side
    FROM days WHERE change <> 0
)
SELECT trade_day, side,
    row_number() OVER (PARTITION BY trade_day, side ORDER BY abs(change) DESC, ticker)::INT
        AS position,
    ticker, first_close, last_close, change
FROM moves QUALIFY position <= 10
"""


def returns_and_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute returns and 30- and 120-minute simple moving averages of the price.

    Window frames are time-based, so morning averages never include the previous evening's prices.
    """
    return prices.compute_moving_averages(Dataset(spark, data_dir).bars())


MOVING_AVERAGES_SQL = f"""
WITH {sql.WINDOW_PRICES}
SELECT p.ticker, p.window_start, p.price,
    p.price / max(b.price) FILTER (p.window_start - b.window_start = INTERVAL 5 MINUTE) - 1
        AS window_return,
    avg(b.price) FILTER (p.window_start - b.window_start < INTERVAL 30 MINUTE) AS sma_30m,
    avg(b.price) AS sma_120m, count(*)::INT AS windows_120m
FROM prices p JOIN prices b ON b.ticker = p.ticker
    AND b.window_start BETWEEN p.window_start - INTERVAL 115 MINUTE AND p.window_start
GROUP BY p.ticker, p.window_start, p.price
"""


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker to a regular five-minute grid, for tools that cannot handle gaps.

    Prices are forward-filled for up to an hour, and each row includes the age of its price.
    """
    return prices.forward_fill_prices(Dataset(spark, data_dir).bars())


GAP_FILLED_PRICES_SQL = f"""
WITH {sql.WINDOW_PRICES},
grid AS (
    SELECT ticker,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS mark
    FROM prices GROUP BY ticker
)
SELECT ticker, mark AS window_start, if(age_minutes <= 60, price, NULL) AS price, age_minutes,
    age_minutes BETWEEN 1 AND 60 AS is_filled
FROM (
    SELECT grid.*, price, date_diff('minute', window_start, mark) AS age_minutes
    FROM grid ASOF JOIN prices ON grid.ticker = prices.ticker AND mark >= window_start
)
"""


def exponential_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 12- and 26-window exponential moving averages (EMA) and their ratio.

    The ratio is the trend, and its 9-window EMA is the signal line. A trend crossing above the
    signal line indicates increasing momentum.
    """
    return trends.compute_trend_signals(Dataset(spark, data_dir).bars())


TREND_SIGNALS_SQL = f"""
WITH RECURSIVE {sql.WINDOW_PRICES},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start) AS step FROM prices
),
smoothed (ticker, window_start, price, step, ema_12, ema_26, signal) AS (
    SELECT *, price, price, 1::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT * REPLACE (signal + (fast / slow - signal) * 2 / 10 AS signal) FROM (
        SELECT steps.*, ema_12 + (steps.price - ema_12) * 2 / 13 AS fast,
            ema_26 + (steps.price - ema_26) * 2 / 27 AS slow, signal
        FROM smoothed
        JOIN steps ON steps.ticker = smoothed.ticker AND steps.step = smoothed.step + 1
    )
)
SELECT ticker, window_start, price, ema_12, ema_26, ema_12 / ema_26 AS trend, signal FROM smoothed
"""


def volume_spikes(
    spark: SparkSession, data_dir: str, min_ratio: float = 3.0
) -> DataFrame:
    """Return windows where volume exceeds ``min_ratio`` times the baseline, with market sentiment.

    The baseline is the ticker's median over the preceding hour, so one spike cannot mask the next.
    """
    data = Dataset(spark, data_dir)
    return prices.detect_volume_spikes(data.bars(), data.news(), min_ratio)


VOLUME_SPIKES_SQL = f"""
WITH {sql.BARS}, {sql.MARKET_SENTIMENT},
volumes AS (
    SELECT ticker, {sql.WINDOW_START} AS window_start, avg(volume) AS avg_volume
    FROM bars WHERE isfinite(volume) AND volume >= 0 GROUP BY ALL
),
compared AS (
    SELECT v.*, median(b.avg_volume) AS baseline
    FROM volumes v JOIN volumes b ON b.ticker = v.ticker
        AND b.window_start >= v.window_start - INTERVAL 1 HOUR AND b.window_start < v.window_start
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT compared.*, avg_volume / baseline AS spike_ratio, avg_sentiment
FROM compared LEFT JOIN mood USING (window_start) WHERE baseline > 0 AND spike_ratio > 3
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily realized volatility.

    Volatility is the square root of the sum of squared log returns and is not annualized.
    """
    return market.compute_realized_volatility(Dataset(spark, data_dir).bars())


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.WINDOW_RETURNS}
SELECT ticker, window_start::DATE AS trade_day, count(*) AS return_count,
    sqrt(sum(log_return * log_return)) AS volatility, min(log_return) AS worst_return,
    max(log_return) AS best_return
FROM (SELECT *, ln(price / previous_price) AS log_return FROM returns) GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown (largest peak-to-trough decline)."""
    return market.compute_max_drawdown(Dataset(spark, data_dir).bars())


MAX_DRAWDOWN_SQL = f"""
WITH {sql.PRICED_BARS},
polls AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY event_time) AS peak
    FROM (SELECT ticker, event_time, max(close) AS price FROM priced GROUP BY ALL)
),
troughs AS (SELECT DISTINCT ON (ticker) * FROM polls ORDER BY price / peak, event_time)
SELECT t.ticker, min(p.event_time) AS peak_time, t.peak AS peak_price, t.event_time AS trough_time,
    t.price AS trough_price, 1 - t.price / t.peak AS drawdown
FROM troughs t JOIN polls p ON p.ticker = t.ticker AND p.price = t.peak GROUP BY ALL
"""


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancer and decliner counts and an equal-weighted index (base 100) per window.

    The counts distinguish a broad market move from one driven by a few tickers.
    """
    return market.compute_breadth_index(Dataset(spark, data_dir).bars())


MARKET_BREADTH_SQL = f"""
WITH {sql.WINDOW_RETURNS}
SELECT *, 100 * product(growth) OVER (ORDER BY window_start) AS index_level,
    sum(advancers - decliners) OVER (ORDER BY window_start)::BIGINT AS advance_decline_line
FROM (
    SELECT window_start, count(*) FILTER (price > previous_price) AS advancers,
        count(*) FILTER (price < previous_price) AS decliners,
        count(*) FILTER (price = previous_price) AS unchanged, 1 + avg(window_return) AS growth
    FROM returns GROUP BY ALL
)
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta against the equal-weighted market for each ticker with at least ten returns.

    A beta above 1 amplifies market moves. The correlation measures the strength of the fit.
    """
    return market.compute_market_beta(Dataset(spark, data_dir).bars())


MARKET_BETA_SQL = f"""
WITH {sql.WINDOW_RETURNS}
SELECT ticker, count(*) AS return_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT ticker, window_return AS y, avg(window_return) OVER (PARTITION BY window_start) AS x
    FROM returns)
GROUP BY ticker HAVING return_count >= 10
"""


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between market sentiment and each ticker's returns.

    Returns are compared with sentiment at lags from -5 to 15 minutes. A correlation at a positive
    ``lag_minutes`` means that sentiment leads returns.
    """
    data = Dataset(spark, data_dir)
    return market.compute_sentiment_lead_lag(data.bars(), data.news())


SENTIMENT_LEAD_LAG_SQL = f"""
WITH {sql.WINDOW_RETURNS}, {sql.MARKET_SENTIMENT},
pairs AS (
    SELECT ticker, lag_minutes, window_return AS y, avg_sentiment AS x
    FROM (SELECT *, unnest([-5, 0, 5, 10, 15]) AS lag_minutes FROM returns) r
    JOIN mood ON mood.window_start = r.window_start - to_minutes(lag_minutes)
)
SELECT ticker, lag_minutes, count(*) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
FROM pairs GROUP BY ticker, lag_minutes HAVING pair_count >= 10
"""


def sentiment_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a market sentiment trading strategy per ticker and day.

    The strategy is long after a window of positive sentiment, short after a negative one and flat
    otherwise. It is benchmarked against an always-long position and ignores transaction costs.
    """
    data = Dataset(spark, data_dir)
    return market.backtest_sentiment_strategy(data.bars(), data.news())


SENTIMENT_BACKTEST_SQL = f"""
WITH {sql.WINDOW_RETURNS}, {sql.NEWS},
positions AS (
    SELECT {sql.WINDOW_START} + INTERVAL 5 MINUTE AS window_start,
        sign(avg(sentiment_polarity)) AS side
    FROM news WHERE isfinite(sentiment_polarity) AND ingested_at < window_start GROUP BY ALL
)
SELECT ticker, window_start::DATE AS trade_day, count(*) AS window_count,
    count(*) FILTER (side <> 0) AS traded_count,
    count(*) FILTER (side * window_return > 0) AS hit_count,
    product(1 + coalesce(side, 0) * window_return) AS strategy_growth,
    product(1 + window_return) AS long_growth
FROM returns LEFT JOIN positions USING (window_start) GROUP BY ALL
"""
