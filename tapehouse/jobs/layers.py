"""Medallion layer jobs: bronze (raw messages), silver (clean records) and gold (window averages)."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    timestamp_millis,
    unix_millis,
)

from tapehouse.feeds import (
    FEEDS,
    ALLOWED_LATENESS,
    NEWS,
    STOCKS,
    TOPICS,
    WINDOW_DURATION,
    Feed,
)
from tapehouse.functions.times import TimeUnit, shift_time, to_utc_date
from tapehouse.operators.messages import (
    LOG_ORDER,
    decode,
    build_deduplicated_records,
    filter_by_topic,
    add_audit_timestamp,
)
from tapehouse.operators.picking import union_all
from tapehouse.operators.windows import build_price_sentiment_windows
from tapehouse.sources import files
from tapehouse.sources.lakehouse import GOLD_TABLE, Lakehouse
from tapehouse.sources.tables import Table
from tapehouse.sources.topics import Broker, StartingOffsets
from tapehouse.sources.workspace import cached
from tapehouse.streaming.dedup import deduplicate_events
from tapehouse.streaming.runner import (
    StreamJob,
    foreach_batch_job,
    file_sink_job,
    run_concurrently,
)
from tapehouse.streaming.windows import gold_rows, aggregate_price_and_news_windows

WatermarkPolicy = Literal["slower", "faster"]
WATERMARK_POLICIES = {"slower": "min", "faster": "max"}

# An initial backlog of this size or larger is not worth processing through the state store.
BACKFILL_THRESHOLD_BYTES = 256 * 1024 * 1024
BACKFILL_BATCH_ID = -1
RECENT_MESSAGES = 100


def build_bronze_job(
    lake: Lakehouse,
    broker: Broker,
    topics: Sequence[str] = TOPICS,
    starting: StartingOffsets = "earliest",
) -> StreamJob:
    """Build a job that appends the topics' raw messages to bronze with an ingestion timestamp.

    ``starting="latest"`` skips existing messages on the first run only.
    """
    table = lake.bronze()
    messages = add_audit_timestamp(broker.subscribe(topics, starting))
    marker_path = f"{lake.checkpoint(table)}/subscribed"
    if (
        starting == "latest"
        and not broker.can_seek
        and not files.exists(lake.spark, marker_path)
    ):
        # Run once with all rows filtered out to advance the checkpoint past the existing files.
        file_sink_job(lake, messages.filter(lit(False)), table).run()
    files.make_directory(lake.spark, marker_path)
    return file_sink_job(lake, messages, table)


def build_silver_job(
    lake: Lakehouse,
    feed: Feed,
    bronze: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    unit: TimeUnit = "s",
) -> StreamJob:
    """Build a job that parses a feed's messages and keeps the earliest per entity and event time.

    Records already written by ``backfill_silver`` are filtered out before reaching the state store.
    """
    table = lake.silver(feed)
    records = decode(bronze, feed, unit).select(*feed.silver_columns, *LOG_ORDER)
    if (high_watermark := _get_backfill_high_watermark(lake, feed)) is not None:
        records = records.filter(coalesce(col("epoch_ms") > high_watermark, lit(True)))
    deduplicated = deduplicate_events(records, feed.entity, LOG_ORDER, lateness)
    return foreach_batch_job(lake, deduplicated, table, table.append, mode="update")


def backfill_silver(
    lake: Lakehouse,
    feed: Feed,
    bronze: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    unit: TimeUnit = "s",
) -> None:
    """Backfill silver up to the lateness cutoff in one stateless batch, before streaming starts.

    The stream then holds only the keys it needs in state, and the result is the same as streaming
    the full backlog. The cutoff is estimated from the most recently sent messages, so it can only
    err on the early side, which just leaves more records to the stream. This is a no-op once either
    the backfill or the stream has started.
    """
    table = lake.silver(feed)
    if files.exists(lake.spark, lake.checkpoint(table)) or table.batches():
        return
    recent_messages = (
        filter_by_topic(bronze, feed)
        .orderBy(desc("msg_timestamp"))
        .limit(RECENT_MESSAGES)
    )
    cutoff_expr = unix_millis(shift_time(F.max("event_time"), -lateness))
    if (
        cutoff_ms := decode(recent_messages, feed, unit).agg(cutoff_expr).first()[0]
    ) is not None:
        is_within_cutoff = col("event_time") <= timestamp_millis(lit(cutoff_ms))
        table.append(
            build_deduplicated_records(bronze, feed, unit).filter(is_within_cutoff),
            BACKFILL_BATCH_ID,
        )


def build_silver_jobs(
    lake: Lakehouse,
    bronze: Table,
    lateness: timedelta = ALLOWED_LATENESS,
    unit: TimeUnit = "s",
    feeds: Sequence[Feed] = FEEDS,
    long_history: int = BACKFILL_THRESHOLD_BYTES,
) -> list[StreamJob]:
    """Build one silver job per feed, each with its own checkpoint and watermark.

    If bronze holds at least ``long_history`` bytes, ``backfill_silver`` runs first. Messages
    without an ``ingested_at`` column get one at read time.
    """

    def ensure_ingested_at(messages: DataFrame) -> DataFrame:
        return (
            messages
            if "ingested_at" in messages.columns
            else add_audit_timestamp(messages)
        )

    if files.get_size_bytes(lake.spark, bronze.path) >= long_history:
        for feed in feeds:
            backfill_silver(
                lake, feed, ensure_ingested_at(bronze.read()), lateness, unit
            )
    stream = ensure_ingested_at(bronze.read_stream())
    return [build_silver_job(lake, feed, stream, lateness, unit) for feed in feeds]


def rebuild_silver(
    lake: Lakehouse, feed: Feed, bronze: DataFrame, unit: TimeUnit = "s"
) -> Table:
    """Rebuild the batch version of a silver table, including late records."""
    return lake.publish(
        f"silver/{feed.table}_rebuilt", build_deduplicated_records(bronze, feed, unit)
    )


def build_gold_job(
    lake: Lakehouse,
    bars: DataFrame,
    news: DataFrame,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
    close_by: WatermarkPolicy = "slower",
) -> StreamJob:
    """Build a job that appends each window's prices and sentiment to gold once it closes.

    ``close_by`` selects which feed's watermark closes windows. ``"slower"`` loses no data, but an
    idle feed stalls the output. ``"faster"`` avoids stalls, but drops the other feed's late records.
    """
    table = lake.gold()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as closed_windows:
            is_news = col("is_news")
            price_count, news_count = closed_windows.agg(
                count_if(~is_news), count_if(is_news)
            ).first()
            # Most micro-batches do not close any windows.
            if price_count:
                table.append(gold_rows(closed_windows, news_count), batch_id)

    watermark_settings = {
        "spark.sql.streaming.multipleWatermarkPolicy": WATERMARK_POLICIES[close_by]
    }
    windows = aggregate_price_and_news_windows(bars, news, size, lateness)
    return foreach_batch_job(lake, windows, table, process_batch).with_settings(
        watermark_settings
    )


def rebuild_gold(
    lake: Lakehouse, bars: DataFrame, news: DataFrame, size: timedelta = WINDOW_DURATION
) -> Table:
    """Rebuild the batch version of gold, including late records and open windows."""
    return lake.publish(
        f"gold/{GOLD_TABLE}_rebuilt", build_price_sentiment_windows(bars, news, size)
    )


def build_layer_stages(
    lake: Lakehouse,
    broker: Broker,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> Iterator[list[StreamJob]]:
    """Lazily yield the bronze, silver and gold stages, each planned on the data stored so far."""
    yield [build_bronze_job(lake, broker)]
    yield build_silver_jobs(lake, lake.bronze(), lateness)
    bars, news = (lake.silver(feed).read_stream() for feed in (STOCKS, NEWS))
    yield [build_gold_job(lake, bars, news, size, lateness)]


def run_stages(
    stages: Iterable[Sequence[StreamJob]], every: timedelta | None = None
) -> None:
    """Process the backlog stage by stage, or run all stages continuously at interval ``every``."""
    if every is None:
        for stage in stages:
            run_concurrently(stage)
    else:
        run_concurrently([job for stage in stages for job in stage], every)


def summarize_silver(tables: Mapping[Feed, Table]) -> DataFrame:
    """Return the row count, entity count and event time range per silver table and event day."""
    return union_all(
        table.read()
        .groupBy(
            lit(feed.table).alias("table_name"),
            to_utc_date("event_time").alias("event_day"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct(*feed.entity).alias("entity_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        for feed, table in tables.items()
    )


def _get_backfill_high_watermark(lake: Lakehouse, feed: Feed) -> int | None:
    """The newest ``epoch_ms`` that was loaded in batch, noted before the stream adds to it."""
    table = lake.silver(feed)
    prefix = "history-until="
    if not files.exists(lake.spark, table.batch_path(BACKFILL_BATCH_ID)):
        return None
    checkpoint = lake.checkpoint(table)
    if not files.list_directory(lake.spark, checkpoint, prefix):
        max_epoch_ms = table.read().agg(coalesce(F.max("epoch_ms"), lit(-1))).first()[0]
        files.make_directory(lake.spark, f"{checkpoint}/{prefix}{max_epoch_ms}")
    return int(
        files.list_directory(lake.spark, checkpoint, prefix)[0].removeprefix(prefix)
    )
