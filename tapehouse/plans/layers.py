"""Streaming and batch queries that build the bronze, silver and gold layers."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tapehouse.feeds import (
    FEEDS,
    FX,
    ALLOWED_LATENESS,
    NEWS,
    STOCKS,
    TOPICS,
    WINDOW_DURATION,
    Feed,
)
from tapehouse.jobs import layers, maintenance
from tapehouse.jobs.feeds import build_feed_jobs
from tapehouse.operators import windows
from tapehouse.operators.messages import add_audit_timestamp
from tapehouse.operators.repairs import apply_repairs
from tapehouse.plans import sql
from tapehouse.plans.feeds import PUBLISHED_NEWS
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.topics import FolderBroker
from tapehouse.streaming.runner import run_concurrently


def bronze_ingest_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Stream raw messages from the subscribed topics into bronze and add an ingestion timestamp.

    Nothing is parsed or dropped, so all downstream layers can be rebuilt from bronze.
    """
    broker = FolderBroker(Dataset(spark, data_dir).messages())
    return layers.build_bronze_job(Lakehouse.at(spark, root), broker, topics).drain()


# All columns except the ingestion timestamp.
SUBSCRIBED_MESSAGES_SQL = (
    f"WITH {sql.MESSAGES} SELECT * FROM messages WHERE topic IN {sql.TOPICS}"
)


def silver_stocks_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream stock messages into silver as typed bars, deduplicated by ticker and poll time.

    Keeps the earliest-sent message so that resends are not double-counted in gold. Accepts
    ``price`` as an alias for ``close``. Unparseable fields are null.
    """
    return _load_silver_records(
        Lakehouse.at(spark, root, table_format), Dataset(spark, data_dir), STOCKS
    )


SILVER_STOCKS_SQL = f"""
WITH {sql.SILVER}
SELECT ticker, open, high, low, close, volume, epoch_ms, event_time
FROM silver WHERE topic = 'stock-prices'
"""


def silver_news_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream news messages into silver as typed articles, deduplicated by ID and poll time.

    Keeps the earliest-sent message. The same ID at a different poll time is a separate record.
    """
    return _load_silver_records(
        Lakehouse.at(spark, root, table_format), Dataset(spark, data_dir), NEWS
    )


SILVER_NEWS_SQL = f"""
WITH {sql.SILVER}
SELECT id, title, description, content, author, source, url, image_url, published_at,
    sentiment_polarity, sentiment_subjectivity, epoch_ms, event_time
FROM silver WHERE topic = 'news-posts'
"""


def silver_fx_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream FX messages into silver as typed quotes, deduplicated by base, target and poll time.

    Keeps the earliest-sent message. Rates are stored as received, without plausibility checks.
    """
    return _load_silver_records(
        Lakehouse.at(spark, root, table_format), Dataset(spark, data_dir), FX
    )


SILVER_RATES_SQL = f"""
WITH {sql.SILVER}
SELECT base, target, rate, epoch_ms, event_time FROM silver WHERE topic = 'fx-rates'
"""


def silver_fanout_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the three silver tables concurrently and return a daily summary of each.

    Each feed has its own checkpoint and watermark, so a fast feed cannot make a slow feed's records
    late. If one stream fails, the others are stopped and its error is raised.
    """
    lake = Lakehouse.at(spark, root, table_format)
    run_concurrently(
        layers.build_silver_jobs(lake, Dataset(spark, data_dir).messages())
    )
    return layers.summarize_silver({feed: lake.silver(feed) for feed in FEEDS})


SILVER_BY_DAY = """
SELECT if(topic = 'stock-prices', 'stocks', replace(topic, '-', '_')) AS table_name,
    event_time::DATE AS event_day, count(*) AS row_count,
    count(DISTINCT entity) FILTER (list_count(entity) = len(entity)) AS entity_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM silver GROUP BY ALL
"""
SILVER_SUMMARY_SQL = f"WITH {sql.SILVER} {SILVER_BY_DAY}"


def silver_rebuild_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the three silver tables in batch and return a daily summary of each.

    Recovers data dropped by the streaming jobs: late messages are included, and quarantined
    messages are replayed with their repairs applied.
    """
    message_log = Dataset(spark, data_dir).messages()
    lake = Lakehouse.at(spark, root)
    maintenance.build_quarantine_job(lake, message_log.read_stream()).run()
    bronze = add_audit_timestamp(
        apply_repairs(message_log.read(), maintenance.build_repair_job(lake).drain())
    )
    silver_tables = {feed: layers.rebuild_silver(lake, feed, bronze) for feed in FEEDS}
    return layers.summarize_silver(silver_tables)


REBUILT_SILVER_SUMMARY_SQL = f"""
WITH {sql.REPAIRED},
silver AS (
    SELECT topic, entity, event_time FROM repaired
    UNION SELECT topic, entity, event_time
    FROM classified ANTI JOIN repaired USING (topic, msg_partition, msg_offset)
    WHERE topic IN {sql.TOPICS}
)
{SILVER_BY_DAY}
"""


def gold_price_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream bars and news into gold as per-ticker window averages with market-wide sentiment.

    Each window is appended once, when both feeds have passed its end by ``lateness``. Open windows
    remain in streaming state, so the latest windows are not in the table yet.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root, table_format)
    bars, news = (data.records(feed).read_stream() for feed in (STOCKS, NEWS))
    return layers.build_gold_job(lake, bars, news, window, lateness).drain()


CLOSED_GOLD_SQL = f"WITH {sql.GOLD_FROM_ALL_RECORDS} {sql.CLOSED_GOLD}"


def messages_to_gold_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Process topic messages through bronze, silver and gold, and return the closed gold windows.

    Each stage reads the previous stage's output and keeps its own checkpoint under ``root``.
    """
    lake = Lakehouse.at(spark, root, table_format)
    layers.run_stages(
        layers.build_layer_stages(
            lake, FolderBroker(Dataset(spark, data_dir).messages())
        )
    )
    return lake.gold().read()


GOLD_FROM_MESSAGES_SQL = f"""
WITH {sql.SILVER},
counted_bars AS (FROM silver WHERE topic = 'stock-prices'),
counted_news AS (FROM silver WHERE topic = 'news-posts'),
{sql.GOLD} {sql.CLOSED_GOLD}
"""


def responses_to_gold_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Process landed responses through the feed jobs, topics and all layers up to gold.

    Runs the pipeline end to end, as needed to replay archived poll responses.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root, table_format)
    broker = lake.topics()
    feed_jobs = build_feed_jobs(
        lake, data.responses().read_stream(), broker, data.lexicon()
    )
    layers.run_stages(chain([feed_jobs], layers.build_layer_stages(lake, broker)))
    return lake.gold().read()


GOLD_FROM_RESPONSES_SQL = f"""
WITH {PUBLISHED_NEWS},
counted_bars AS (
    SELECT DISTINCT ON (ticker, event_time)
        symbol AS ticker, date_trunc('millisecond', fetched_at) AS event_time, close, volume
    FROM validated WHERE feed = 'stock-prices' AND reject_reason IS NULL ORDER BY response_id
),
counted_news AS (SELECT *, date_trunc('millisecond', fetched_at) AS event_time FROM scored),
{sql.GOLD} {sql.CLOSED_GOLD}
"""


def price_sentiment_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Rebuild gold in batch as per-ticker average close and volume with market-wide sentiment.

    Unlike the streaming job, this includes late records and the latest windows. All tickers in a
    window share its sentiment, which is null if the window has no news.
    """
    data = Dataset(spark, data_dir)
    return layers.rebuild_gold(
        Lakehouse.at(spark, root), data.bars(), data.news(), window
    ).read()


FULL_GOLD_SQL = (
    f"WITH {sql.GOLD_FROM_ALL_RECORDS} SELECT * EXCLUDE (bar_count) FROM gold"
)


def stock_windows(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute gold's average close and volume per ticker and window, without sentiment."""
    return windows.stock_windows(Dataset(spark, data_dir).bars(), window)


STOCK_WINDOWS_SQL = f"""
WITH {sql.BARS}
SELECT ticker, {sql.WINDOW_BOUNDS}, avg(close) AS avg_close, avg(volume) AS avg_volume
FROM bars WHERE event_time IS NOT NULL GROUP BY ALL
"""


def sentiment_windows(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute the article count and average sentiment scores per window.

    Gold only has rows for windows with stock polls, whereas this also covers nights and weekends.
    """
    return windows.aggregate_sentiment_windows(Dataset(spark, data_dir).news(), window)


SENTIMENT_WINDOWS_SQL = f"""
WITH {sql.NEWS}
SELECT {sql.WINDOW_BOUNDS}, count(*) AS article_count, avg(sentiment_polarity) AS avg_sentiment,
    avg(sentiment_subjectivity) AS avg_subjectivity
FROM news WHERE event_time IS NOT NULL GROUP BY ALL
"""


def fx_windows(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute the average rate per currency pair and window, including late quotes."""
    return windows.fx_windows(Dataset(spark, data_dir).rates(), window)


FX_WINDOWS_SQL = f"""
WITH {sql.RATES}
SELECT base, target, {sql.WINDOW_BOUNDS}, avg(rate) AS avg_rate
FROM rates WHERE event_time IS NOT NULL GROUP BY ALL
"""


def gold_rollups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish hourly and daily price and sentiment rollups for reporting.

    Averages are computed from records, as averaging gold's averages would overweight sparse windows.
    """
    data = Dataset(spark, data_dir)
    rollups = windows.build_rollups(data.bars(), data.news())
    return Lakehouse.at(spark, root).publish("marts/gold_rollups", rollups).read()


GOLD_ROLLUPS_SQL = f"""
WITH {sql.BARS}, {sql.NEWS}
SELECT * REPLACE (coalesce(article_count, 0) AS article_count)
FROM (
    SELECT grain, ticker, date_trunc(grain, event_time) AS period_start, count(*) AS bar_count,
        avg(close) AS avg_close, avg(volume) AS avg_volume
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM bars)
    WHERE ticker IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT grain, date_trunc(grain, event_time) AS period_start, count(*) AS article_count,
        avg(sentiment_polarity) AS avg_sentiment, avg(sentiment_subjectivity) AS avg_subjectivity
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM news) GROUP BY ALL
) USING (grain, period_start)
"""


def _load_silver_records(lake: Lakehouse, data: Dataset, feed: Feed) -> DataFrame:
    [job] = layers.build_silver_jobs(lake, data.messages(), feeds=[feed])
    return job.drain().drop("ingested_at")
