"""Queries that backfill keyed tables with daily upserts and find gaps in the bar history.

Each backfill ends by reapplying its first batch to simulate a retry, which is a no-op.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.feeds import NEWS, STOCKS
from tapehouse.jobs.upserts import BarHistory, CorrectedBars, IncrementalGold
from tapehouse.operators.responses import minute_bars
from tapehouse.operators.sessions import missing_minutes
from tapehouse.plans import sql
from tapehouse.plans.feeds import BAR_NUMBERS, VALIDATED
from tapehouse.plans.warehouse import REPORT_TIME, REPORT_TIME_LITERAL
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.streaming.replay import DailyReplaySource, replay


def silver_corrections_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert bar corrections into a table with one row per ticker and poll time.

    The silver stream keeps the first record and cannot update it. This table keeps the most
    recently ingested record, however late it arrives, along with the first ingestion time.
    """
    lake = Lakehouse.at(spark, root)
    bars_df = Dataset(spark, data_dir).records(STOCKS).read_stream().drop("epoch_ms")
    return _backfill(
        CorrectedBars(lake), DailyReplaySource(lake, "corrections", bars_df)
    )


CORRECTED_BARS_SQL = f"""
WITH {sql.BARS}
SELECT DISTINCT ON (ticker, event_time)
    ticker, event_time, open, high, low, close, volume, ingested_at,
    min(ingested_at) OVER (PARTITION BY ticker, event_time) AS first_ingested_at
FROM bars WHERE ticker IS NOT NULL AND event_time IS NOT NULL ORDER BY {sql.LATEST_CORRECTION_FIRST}
"""


def gold_incremental_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally upsert the gold windows affected by each batch, including late data.

    The result matches a full rebuild without rereading earlier batches. A late article updates
    the sentiment of all tickers in its window.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    time_cols = ("event_time", "ingested_at")
    bars_df = (
        data.records(STOCKS)
        .read_stream()
        .select("ticker", "close", "volume", *time_cols)
    )
    news_df = data.records(NEWS).read_stream().select(*NEWS.numbers, *time_cols)
    return _backfill(
        IncrementalGold(lake),
        DailyReplaySource(lake, "restated_bars", bars_df),
        DailyReplaySource(lake, "restated_news", news_df),
    )


RESTATED_GOLD_SQL = f"WITH {sql.GOLD_FROM_ALL_RECORDS} SELECT * FROM gold"


def bar_history_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each ticker's one-minute bar history, keeping the latest poll where polls overlap.

    The stock feed emits only the latest bar of a response, often incomplete, stamped with the poll
    time. This table uses every bar in the response, keyed by the bar's own timestamp.
    """
    lake = Lakehouse.at(spark, root)
    bars_df = minute_bars(Dataset(spark, data_dir).responses().read_stream())
    return _backfill(
        BarHistory(lake), DailyReplaySource(lake, "minute_bars", bars_df, "fetched_at")
    )


BAR_HISTORY_SQL = rf"""
WITH {VALIDATED},
reported AS (
    SELECT *, try_strptime(item ->> 'datetime', '%Y-%m-%d %H:%M:%S') AS bar_time, {BAR_NUMBERS}
    FROM items
    WHERE feed = 'stock-prices'
        AND regexp_full_match(item ->> 'datetime', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT DISTINCT ON (ticker, bar_time)
    symbol AS ticker, bar_time, open, high, low, close, volume, fetched_at AS last_fetched_at,
    count(DISTINCT response_id) OVER (PARTITION BY symbol, bar_time) AS poll_count
FROM reported
WHERE symbol IS NOT NULL AND bar_time IS NOT NULL
    AND list_count([open, high, low, close, volume]) = 5
ORDER BY fetched_at DESC, response_id DESC, position
"""


def missing_session_minutes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Write each listed ticker's missing trading minutes as time ranges to backfill.

    The exchange calendar and listings distinguish outages from market closures and delistings.
    A listed ticker that was never polled is reported as missing entire sessions.
    """
    data = Dataset(spark, data_dir)
    gaps_df = missing_minutes(
        minute_bars(data.responses().read()), data.calendar(), data.listings(), now
    )
    return Lakehouse.at(spark, root).publish("feeds/backfill_requests", gaps_df).read()


MISSING_MINUTES_SQL = f"""
WITH minutes AS (
    SELECT * FROM (
        SELECT *, trade_day + to_minutes(unnest(range(1440))) AS minute FROM exchange_calendar
    )
    WHERE epoch_us(minute) >= epoch_us(opens_at) AND epoch_us(minute) < epoch_us(closes_at)
        AND minute < {REPORT_TIME_LITERAL}
),
absent AS (
    SELECT ticker, minute FROM ticker_listings JOIN minutes
        ON trade_day >= coalesce(listed_on, '-infinity')
        AND trade_day < coalesce(delisted_on, 'infinity')
    WHERE ticker IS NOT NULL
    EXCEPT SELECT ticker, date_trunc('minute', bar_time) FROM ({BAR_HISTORY_SQL})
)
SELECT ticker, minute::DATE AS trade_day, min(minute) AS gap_start,
    max(minute) + INTERVAL 1 MINUTE AS gap_end, count(*)::INT AS missing_minutes
FROM (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY ticker ORDER BY minute)) AS run
    FROM absent
) GROUP BY ticker, trade_day, run
"""


def _backfill(
    table: CorrectedBars | IncrementalGold | BarHistory, *sources: DailyReplaySource
) -> DataFrame:
    def apply_batch(batch_id: str) -> None:
        table.apply(batch_id, *[source.read(batch_id) for source in sources])

    for batch_id in replay(*sources):
        apply_batch(batch_id)
    for batch_id in sources[0].delivered()[:1]:
        apply_batch(batch_id)
    return table.read()
