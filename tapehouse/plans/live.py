"""Queries that replay stored data through the streaming monitors, all at once or day by day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.functions.times import DAY
from tapehouse.jobs import layers, monitors
from tapehouse.plans import sql
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import Table
from tapehouse.streaming.reactions import with_avg_close
from tapehouse.streaming.replay import DailyReplaySource, backfill

# For each ingestion date in ``arrivals``, the maximum event time across all earlier dates.
EVENT_TIME_HIGH_WATERMARKS = """
fronts AS (
    SELECT ingested_at::DATE AS day, coalesce(max(max(event_time)) OVER (
        ORDER BY ingested_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity') AS front
    FROM arrivals GROUP BY ingested_at::DATE
)"""
IN_OPEN_WINDOW = f"JOIN fronts ON day = ingested_at::DATE WHERE {sql.WINDOW_START} + INTERVAL 7 MINUTE > front"


def stream_late_row_drop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate bars across daily batches and drop those behind the watermark.

    A bar is late if it is at least two minutes behind the latest event time of earlier batches.
    Dropping late bars lets the stream evict old keys from state without emitting duplicates.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    bars = _create_daily_deliveries(
        lake, "on_time_bars", data.records(STOCKS), "ticker", "close", "volume"
    )
    return backfill(monitors.on_time_bars(lake, bars.stream()), bars, restart=False)


ON_TIME_BARS_SQL = f"""
WITH {sql.BARS}, arrivals AS (FROM bars), {EVENT_TIME_HIGH_WATERMARKS}
SELECT DISTINCT ON (ticker, event_time) ticker, event_time, close, volume, ingested_at
FROM bars JOIN fronts ON day = ingested_at::DATE WHERE event_time + INTERVAL 2 MINUTE > front
ORDER BY ingested_at, close NULLS FIRST, volume NULLS FIRST
"""


def stream_first_seen_articles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit only the first occurrence of each article, deduplicating across daily restarts.

    IDs are never evicted, so state grows with the number of articles.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    news = _create_daily_deliveries(
        lake, "new_articles", data.records(NEWS), "id", "title", "sentiment_polarity"
    )
    return backfill(monitors.new_articles(lake, news.stream()), news)


NEW_ARTICLES_SQL = f"""
WITH {sql.NEWS}
SELECT DISTINCT ON (id) id, title, sentiment_polarity, event_time, ingested_at
FROM news WHERE id <> ''
ORDER BY ingested_at, event_time NULLS FIRST, title NULLS FIRST, sentiment_polarity NULLS FIRST
"""


def stream_first_seen_horizon(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state_ttl: timedelta = DAY,
) -> DataFrame:
    """Emit each article when first seen, and again if it reappears after a gap over ``state_ttl``.

    Inactive IDs are evicted to bound the state. Each occurrence resets the TTL, so an article that
    keeps reappearing stays suppressed.
    """
    news = Dataset(spark, data_dir).records(NEWS).read_stream()
    return monitors.resurfacing_articles(
        Lakehouse.at(spark, root), news, state_ttl
    ).drain()


RESURFACING_ARTICLES_SQL = f"""
WITH {sql.NEWS},
sightings AS (
    SELECT DISTINCT ON (id, event_time) id, event_time, title FROM news
    WHERE id <> '' AND event_time IS NOT NULL ORDER BY ingested_at, title NULLS FIRST
)
SELECT * FROM sightings
QUALIFY coalesce(
    lag(event_time) OVER (PARTITION BY id ORDER BY event_time) + INTERVAL 24 HOUR < event_time, true
)
"""


def stream_stock_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit five-minute averages per ticker as daily batches advance the watermark.

    Unlike gold, this table does not wait for the news feed. Bars for closed windows are dropped.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    bars = _create_daily_deliveries(
        lake, "stock_windows", data.records(STOCKS), "ticker", "close", "volume"
    )
    return backfill(monitors.stock_windows(lake, bars.stream()), bars)


CLOSED_STOCK_WINDOWS_SQL = f"""
WITH {sql.BARS}, arrivals AS (FROM bars), {EVENT_TIME_HIGH_WATERMARKS}
SELECT ticker, {sql.WINDOW_BOUNDS}, count(*) AS bar_count, avg(close) AS avg_close,
    avg(volume) AS avg_volume
FROM bars {IN_OPEN_WINDOW} AND window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM bars)
GROUP BY ALL
"""


def stream_fx_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build FX gold by appending the average rate per (base, target) pair as each window closes."""
    rates = Dataset(spark, data_dir).records(FX).read_stream()
    return monitors.fx_windows(Lakehouse.at(spark, root), rates).drain()


CLOSED_FX_WINDOWS_SQL = f"""
WITH {sql.RATES}
SELECT base, target, {sql.WINDOW_BOUNDS}, avg(rate) AS avg_rate
FROM rates WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM rates) GROUP BY ALL
"""


def stream_gold_idle_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    watermark_policy: layers.WatermarkPolicy = "faster",
) -> DataFrame:
    """Build gold from daily batches, closing windows on the faster feed's watermark by default.

    An idle feed cannot stall output, but the slower feed's records for closed windows are dropped.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    bars = _create_daily_deliveries(
        lake, "gold_bars", data.records(STOCKS), "ticker", "close", "volume"
    )
    news = _create_daily_deliveries(
        lake, "gold_news", data.records(NEWS), *NEWS.numbers
    )
    job = layers.build_gold_job(
        lake, bars.stream(), news.stream(), close_by=watermark_policy
    )
    return backfill(job, bars, news)


GOLD_BY_FASTER_FEED_SQL = f"""
WITH {sql.BARS}, {sql.NEWS}, arrivals AS (FROM bars UNION ALL BY NAME FROM news), {EVENT_TIME_HIGH_WATERMARKS},
counted_bars AS (FROM bars {IN_OPEN_WINDOW}),
counted_news AS (FROM news {IN_OPEN_WINDOW}),
{sql.GOLD}
SELECT * EXCLUDE (bar_count) FROM gold
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM arrivals)
"""


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute market-wide sentiment over 30-minute windows that slide every five minutes.

    Five-minute windows often contain only a few articles, so the longer window reduces noise.
    """
    news = Dataset(spark, data_dir).records(NEWS).read_stream()
    return monitors.sliding_sentiment(Lakehouse.at(spark, root), news).drain()


SLIDING_SENTIMENT_SQL = f"""
WITH {sql.NEWS}, used AS (FROM news WHERE isfinite(sentiment_polarity))
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS article_count,
    count(*) FILTER (sentiment_polarity > 0) AS positive_count,
    count(*) FILTER (sentiment_polarity < 0) AS negative_count,
    avg(sentiment_polarity) AS avg_sentiment
FROM (SELECT *, {sql.WINDOW_START} - to_minutes(unnest(range(0, 30, 5))) AS window_start FROM used)
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM used) GROUP BY ALL
"""


def stream_latest_rates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a serving table of the latest rate per currency pair, updated with each batch.

    The latest quote is determined by event (poll) time, not ingestion time.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    rates = _create_daily_deliveries(lake, "latest_rates", data.records(FX), *FX.fields)
    return backfill(monitors.latest_rates(lake, rates.stream()), rates)


LATEST_RATES_SQL = f"""
WITH {sql.QUOTES}
SELECT DISTINCT ON (base, target) base, target, rate, event_time, ingested_at
FROM quotes ORDER BY event_time DESC, ingested_at DESC, rate DESC
"""


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit an alert when a ticker moves more than 2% from its last known price.

    The last price is kept in state across batches. Duplicate and out-of-order bars never alert.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    bars = _create_daily_deliveries(
        lake, "price_jumps", data.records(STOCKS), "ticker", "close"
    )
    return backfill(monitors.price_jumps(lake, bars.stream()), bars)


PRICE_JUMPS_SQL = f"""
WITH {sql.PRICED_BARS},
accepted AS (
    SELECT * FROM priced QUALIFY event_time > coalesce(max(event_time) OVER (
        PARTITION BY ticker ORDER BY ingested_at, event_time, close
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT ticker, event_time, close, lag(event_time) OVER history AS previous_time,
    lag(close) OVER history AS previous_close, close / previous_close AS price_ratio
FROM accepted WINDOW history AS (PARTITION BY ticker ORDER BY event_time)
QUALIFY price_ratio > 1.02 OR price_ratio < 0.98
"""


def stream_news_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect completed bursts of news coverage, which may indicate a company event.

    A burst is a session of two or more mentions of one ticker, with no gap over 15 minutes.
    """
    news = Dataset(spark, data_dir).records(NEWS).read_stream()
    return monitors.news_bursts(Lakehouse.at(spark, root), news).drain()


NEWS_BURSTS_SQL = f"""
WITH {sql.MENTIONS},
pauses AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 15 MINUTE AS after_pause
    FROM mentions WINDOW history AS (PARTITION BY ticker ORDER BY event_time)
),
bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY event_time) AS burst
    FROM pauses
)
SELECT ticker, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(*) AS sighting_count
FROM bursts GROUP BY ticker, burst
HAVING sighting_count >= 2
    AND burst_end + INTERVAL 17 MINUTE <= (SELECT max(event_time) FROM mentions)
"""


def stream_news_bar_join(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate each mentioned ticker's closing prices over the two minutes after an article.

    Returns one row per article occurrence and ticker with bars in that interval, regardless of
    which feed arrived first.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    news, bars = (data.records(feed).read_stream() for feed in (NEWS, STOCKS))
    return with_avg_close(monitors.news_reactions(lake, news, bars).drain())


NEWS_REACTIONS_SQL = f"""
WITH {sql.MENTIONS}, {sql.PRICED_BARS}
SELECT id, m.event_time AS news_time, m.ticker, count(*) AS bar_count, avg(close) AS avg_close,
    min(close) AS min_close, max(close) AS max_close
FROM mentions m JOIN priced b ON b.ticker = m.ticker
    AND b.event_time >= m.event_time AND b.event_time < m.event_time + INTERVAL 2 MINUTE
GROUP BY ALL
"""


def _create_daily_deliveries(
    lake: Lakehouse, name: str, records: Table, *columns: str
) -> DailyReplaySource:
    history = records.read_stream().select(*columns, "event_time", "ingested_at")
    return DailyReplaySource(lake, name, history)
