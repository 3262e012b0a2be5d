"""Price series and daily marts built from polled bars.

Most operators first reduce the bars to one price per ticker and time window. This aggregation runs
map-side and leaves at most 288 rows per ticker per day, regardless of polling frequency. Window
functions partitioned by ticker are applied only to such aggregated series.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tapehouse.feeds import STOCKS, WINDOW_DURATION
from tapehouse.functions.columns import all_of, is_nonnegative, is_positive
from tapehouse.functions.statistics import array_median
from tapehouse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    seconds_between,
    shift_time,
    to_utc_date,
)
from tapehouse.operators.picking import (
    get_last_per_key,
    drop_null_keys,
    get_top_n_per_key,
)
from tapehouse.operators.sequences import explode_time_range
from tapehouse.operators.windows import compute_market_sentiment, window_start

POLL_KEY = ("ticker", "event_time")
PRICE_COLUMNS = ("open", "high", "low", "close")

# Deduplication order for a poll: the row that sorts last is the final correction.
CORRECTION_ORDER = ("ingested_at", "close", "volume", "open", "high", "low")


def series() -> WindowSpec:
    """Return a window spec partitioned by ticker and ordered by ``window_start``."""
    return Window.partitionBy("ticker").orderBy(unix_micros("window_start"))


def trailing_window_spec(lookback: timedelta) -> WindowSpec:
    """Return a per-ticker range frame covering ``(window_start - lookback, window_start]``."""
    return series().rangeBetween(1 - to_micros(lookback), 0)


def get_adjacent_window_value(
    column: str, offset: int, window_size: timedelta = WINDOW_DURATION
) -> Column:
    """Return a column's value in the previous (-1) or next (1) window, or null if it is missing."""
    is_adjacent = lead("window_start", offset).over(series()) == shift_time(
        "window_start", window_size * offset
    )
    return when(is_adjacent, lead(column, offset).over(series()))


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a non-null ticker and event time and a valid, positive close."""
    return drop_null_keys(bars, *POLL_KEY).filter(is_positive("close"))


def compute_window_prices(
    bars: DataFrame, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Return the latest close per ticker and window as ``price``, using the highest on ties."""
    grouped = filter_priced_bars(bars).groupBy("ticker", window_start(window_size))
    return grouped.agg(_last_close().alias("price"))


def compute_window_volumes(
    bars: DataFrame, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute ``avg_volume`` per ticker and window, ignoring bars with an invalid volume."""
    valid_bars = drop_null_keys(bars, *POLL_KEY).filter(is_nonnegative("volume"))
    return valid_bars.groupBy("ticker", window_start(window_size)).agg(
        avg("volume").alias("avg_volume")
    )


def with_returns(
    prices: DataFrame, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Add ``previous_price`` and ``window_return``. Both are null after a gap."""
    return prices.withColumn(
        "previous_price", get_adjacent_window_value("price", -1, window_size)
    ).withColumn("window_return", col("price") / col("previous_price") - 1)


def compute_window_returns(
    bars: DataFrame, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute returns per ticker and window, dropping windows with no previous price."""
    return drop_null_keys(
        with_returns(compute_window_prices(bars, window_size), window_size),
        "previous_price",
    )


def latest_bars(bars: DataFrame, count: int = 1) -> DataFrame:
    """Return each ticker's latest ``count`` polls, keeping the final correction of each."""
    polls = drop_null_keys(bars, *POLL_KEY).select(*POLL_KEY, *CORRECTION_ORDER)
    if count == 1:
        latest = get_last_per_key(polls, ["ticker"], ["event_time", *CORRECTION_ORDER])
    else:
        deduplicated = get_last_per_key(polls, POLL_KEY, CORRECTION_ORDER)
        latest = get_top_n_per_key(
            deduplicated, ["ticker"], [desc("event_time")], count
        )
    return latest.select(*POLL_KEY, *STOCKS.numbers)


def resample_to_candles(
    bars: DataFrame, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Resample to OHLCV candles, using each minute's last poll to avoid double-counting volume."""
    is_valid = all_of(is_positive(name) for name in PRICE_COLUMNS) & is_nonnegative(
        "volume"
    )
    polls = drop_null_keys(bars, *POLL_KEY).filter(is_valid)
    minute_bars = get_last_per_key(
        polls.select(
            *POLL_KEY,
            *CORRECTION_ORDER,
            floor_time("event_time", MINUTE).alias("minute")
        ),
        ["ticker", "minute"],
        ["event_time", *CORRECTION_ORDER],
    )
    return minute_bars.groupBy("ticker", window_start(window_size)).agg(
        min_by("open", "minute").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "minute").alias("close"),
        F.sum("volume").alias("volume"),
        try_divide(F.sum(col("close") * col("volume")), F.sum("volume")).alias("vwap"),
        F.count("*").cast("int").alias("minute_count"),
    )


def build_daily_summary(bars: DataFrame) -> DataFrame:
    """Summarize closes per ticker and day, with the return since its previous day with data."""
    polls = (
        filter_priced_bars(bars)
        .groupBy(*POLL_KEY)
        .agg(F.min("close").alias("lowest"), F.max("close").alias("highest"))
    )
    daily_stats = polls.groupBy(
        "ticker", to_utc_date("event_time").alias("trade_day")
    ).agg(
        F.count("*").alias("poll_count"),
        min_by("highest", "event_time").alias("first_close"),
        max_by("highest", "event_time").alias("last_close"),
        F.min("lowest").alias("min_close"),
        F.max("highest").alias("max_close"),
    )
    previous_close = lag("last_close").over(
        Window.partitionBy("ticker").orderBy("trade_day")
    )
    return daily_stats.withColumn("previous_close", previous_close).withColumn(
        "day_return", col("last_close") / col("previous_close") - 1
    )


def find_top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` gainers and losers by return from first to last close."""
    first_close = F.min(struct("event_time", (-col("close")).alias("rank"), "close"))[
        "close"
    ]
    change = col("change")
    daily_changes = (
        filter_priced_bars(bars)
        .groupBy("ticker", to_utc_date("event_time").alias("trade_day"))
        .agg(first_close.alias("first_close"), _last_close().alias("last_close"))
        .withColumn("change", col("last_close") / col("first_close") - 1)
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    )
    ranked = get_top_n_per_key(
        daily_changes, ["trade_day", "side"], [F.abs(change).desc(), "ticker"], count
    )
    return ranked.select(
        "trade_day", "side", "position", "ticker", "first_close", "last_close", "change"
    )


def compute_moving_averages(bars: DataFrame) -> DataFrame:
    """Compute window returns and simple moving averages. Frames are time-based, not row-based."""
    window_30m = trailing_window_spec(30 * MINUTE)
    window_120m = trailing_window_spec(2 * HOUR)
    return with_returns(compute_window_prices(bars)).select(
        "ticker",
        "window_start",
        "price",
        "window_return",
        avg("price").over(window_30m).alias("sma_30m"),
        avg("price").over(window_120m).alias("sma_120m"),
        F.count("*").over(window_120m).cast("int").alias("windows_120m"),
    )


def forward_fill_prices(
    bars: DataFrame, max_age: timedelta = HOUR, window_size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Return every window from a ticker's first to last price, forward-filled up to ``max_age``."""
    prices = compute_window_prices(bars, window_size).select(
        "ticker",
        "price",
        col("window_start").alias("priced_at"),
        lead("window_start").over(series()).alias("next_priced_at"),
    )
    age_seconds = seconds_between("priced_at", "window_start")
    is_recent = age_seconds <= max_age.total_seconds()
    return explode_time_range(
        prices, "priced_at", "next_priced_at", window_size, "window_start"
    ).select(
        "ticker",
        "window_start",
        when(is_recent, col("price")).alias("price"),
        (age_seconds / MINUTE.total_seconds()).cast("bigint").alias("age_minutes"),
        (is_recent & (age_seconds > 0)).alias("is_filled"),
    )


def detect_volume_spikes(
    bars: DataFrame,
    news: DataFrame,
    min_ratio: float = 3.0,
    lookback: timedelta = HOUR,
    min_windows: int = 6,
) -> DataFrame:
    """Find windows whose volume exceeds ``min_ratio`` times the ticker's trailing median.

    Each spike is joined with the market sentiment for its window.
    """
    trailing_volumes = collect_list("avg_volume").over(
        series().rangeBetween(-to_micros(lookback), -1)
    )
    spikes = (
        compute_window_volumes(bars)
        .withColumn("recent", trailing_volumes)
        .filter(size("recent") >= min_windows)
        .withColumn("baseline", array_median(col("recent")))
        .withColumn("spike_ratio", try_divide("avg_volume", "baseline"))
        .filter(col("spike_ratio") > min_ratio)
    )
    return spikes.join(compute_market_sentiment(news), "window_start", "left").select(
        "ticker",
        "window_start",
        "avg_volume",
        "baseline",
        "spike_ratio",
        "avg_sentiment",
    )


def _last_close() -> Column:
    return F.max(struct("event_time", "close"))["close"]
