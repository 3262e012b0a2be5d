"""Keyed tables that use upserts to incorporate late data and corrections.

Updates are idempotent per delivery ID, so it is safe to reapply a delivery or retry one that was
interrupted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tapehouse import schemas
from tapehouse.feeds import NEWS, STOCKS, WINDOW_DURATION, Feed
from tapehouse.functions.times import TimeUnit
from tapehouse.operators.messages import LOG_ORDER, decode
from tapehouse.operators.picking import get_first_per_key, drop_null_keys, union_all
from tapehouse.operators.prices import CORRECTION_ORDER, POLL_KEY
from tapehouse.operators.responses import minute_bars
from tapehouse.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    PRICE_AVERAGES,
    SENTIMENT_AVERAGES,
    sum_totals,
    join_sentiment,
    compute_means_from_totals,
    totals,
    aggregate_tumbling_windows,
)
from tapehouse.sources.keyed import partition_by_day
from tapehouse.sources.lakehouse import GOLD_TABLE, Lakehouse
from tapehouse.streaming.replay import DailyReplaySource, replay

_NUMERIC_FIELDS_DDL = ", ".join(f"{name} double" for name in STOCKS.numbers)


class CorrectedBars:
    """Table with one row per poll, where the latest ingested record fully replaces earlier ones."""

    def __init__(self, lake: Lakehouse):
        schema = (
            f"ticker string, event_time timestamp, {_NUMERIC_FIELDS_DDL}, ingested_at timestamp, "
            "first_ingested_at timestamp"
        )
        self.table = lake.merge_table(
            "silver/stocks_corrected", schema, POLL_KEY, partition_by_day("event_time")
        )

    def apply(self, delivery_id: str, bars: DataFrame) -> None:
        """Upsert a delivery, inserting new polls and updating existing ones."""
        changes = drop_null_keys(bars, *POLL_KEY).withColumn(
            "first_ingested_at", col("ingested_at")
        )
        self.table.merge(delivery_id, changes.select(self.table.columns), self._combine)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged = df.groupBy(*POLL_KEY).agg(
            F.max(struct(*CORRECTION_ORDER)).alias("winner"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        return merged.select(*POLL_KEY, "winner.*", "first_ingested_at")


class BarHistory:
    """Table with one row per ticker and trading minute, from the latest poll that reported it.

    A ledger tracks processed responses, so duplicates are ignored no matter when they arrive.
    """

    _KEY = ("ticker", "bar_time")

    def __init__(self, lake: Lakehouse):
        schema = (
            f"ticker string, bar_time timestamp, {_NUMERIC_FIELDS_DDL}, last_fetched_at timestamp, "
            "poll_count bigint, response_id bigint"
        )
        self.table = lake.merge_table(
            "silver/bar_history", schema, self._KEY, partition_by_day("bar_time")
        )
        self.counted = lake.merge_table(
            "silver/bar_history_responses",
            "response_id bigint, fetched_at timestamp",
            ["response_id", "fetched_at"],
            partition_by_day("fetched_at"),
        )

    def apply(self, delivery_id: str, bars: DataFrame) -> None:
        """Upsert the bars that ``minute_bars`` extracted from a delivery's responses."""
        new_bars = self.counted.claim(delivery_id, bars)
        deduplicated = get_first_per_key(
            new_bars, [*self._KEY, "response_id"], ["position"]
        )
        changes = deduplicated.withColumns(
            {"last_fetched_at": col("fetched_at"), "poll_count": lit(1)}
        )
        self.table.merge(delivery_id, changes.select(self.table.columns), self._combine)

    def read(self) -> DataFrame:
        return self.table.read().drop("response_id")

    def _combine(self, df: DataFrame) -> DataFrame:
        merged = df.groupBy(*self._KEY).agg(
            F.max(struct("last_fetched_at", "response_id", *STOCKS.numbers)).alias(
                "winner"
            ),
            F.sum("poll_count").alias("poll_count"),
        )
        return merged.select(*self._KEY, "winner.*", "poll_count")


class IncrementalGold:
    """Gold table that matches a full rebuild but recomputes only the rows each delivery affects.

    Averages cannot be updated incrementally, so a second table stores the underlying sums and
    counts. It also holds the news totals for windows that have no bars yet.
    """

    _KEY = ("is_news", "ticker", *WINDOW_BOUND_COLUMNS)
    _AVERAGES = PRICE_AVERAGES | SENTIMENT_AVERAGES

    def __init__(self, lake: Lakehouse, size: timedelta = WINDOW_DURATION):
        self.size = size
        totals_fields = [
            f"{name}_sum double, {name}_count bigint"
            for name in self._AVERAGES.values()
        ]
        totals_schema = (
            "is_news boolean, ticker string, window_start timestamp, window_end timestamp, "
            f"row_count bigint, {', '.join(totals_fields)}"
        )
        partitioning = partition_by_day("window_start")
        gold_schema = f"{schemas.GOLD}, bar_count bigint"
        self.totals = lake.merge_table(
            "gold/window_totals", totals_schema, self._KEY, partitioning
        )
        self.table = lake.merge_table(
            f"gold/{GOLD_TABLE}_restated",
            gold_schema,
            ["ticker", "window_start"],
            partitioning,
        )

    def apply(self, delivery_id: str, bars: DataFrame, news: DataFrame) -> None:
        """Merge a delivery into the totals and recompute the affected gold rows.

        A bar affects only its own row, while an article affects every row in its window.
        """
        if delivery_id in self.table.applied():
            return
        records = union_all(
            [
                bars.withColumn("is_news", lit(False)),
                news.withColumn("is_news", lit(True)),
            ]
        )
        aggregates = totals(self._AVERAGES)
        changes = aggregate_tumbling_windows(
            records, ["is_news", "ticker"], aggregates, self.size
        )
        self.totals.merge(delivery_id, changes, lambda df: sum_totals(df, self._KEY))
        self.table.upsert(
            delivery_id, self._restated(self.totals.written_by(delivery_id))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _restated(self, changed_totals: DataFrame) -> DataFrame:
        is_news = col("is_news")
        window_totals = self.totals.read(self.totals.parts_of(changed_totals))
        changed_news_windows = changed_totals.filter(is_news).select("window_start")
        affected_totals = (
            window_totals.filter(~is_news)
            .join(changed_news_windows, "window_start", "left_semi")
            .unionByName(
                changed_totals.filter(~is_news).join(
                    changed_news_windows, "window_start", "left_anti"
                )
            )
        )
        bar_count = col("row_count").alias("bar_count")
        prices = affected_totals.select(
            "ticker",
            *WINDOW_BOUND_COLUMNS,
            bar_count,
            *compute_means_from_totals(PRICE_AVERAGES),
        )
        sentiment = window_totals.filter(is_news).select(
            *WINDOW_BOUND_COLUMNS, *compute_means_from_totals(SENTIMENT_AVERAGES)
        )
        return join_sentiment(prices, sentiment)


def upsert_bar_history(lake: Lakehouse, responses: DataFrame) -> None:
    """Upsert the responses that have landed since the last run into the bar history."""
    bars_source = DailyReplaySource(
        lake, "minute_bars", minute_bars(responses), "fetched_at"
    )
    history = BarHistory(lake)
    for delivery_id in replay(bars_source):
        history.apply(delivery_id, bars_source.read(delivery_id))


def restate(lake: Lakehouse, bronze: DataFrame, unit: TimeUnit = "s") -> None:
    """Merge new bronze records, including late ones, into the corrected bars and gold tables.

    This can run at any time of day. Gold aggregates every input row, so records are deduplicated
    first, both within a delivery and against earlier deliveries.
    """

    def build_replay_source(feed: Feed) -> DailyReplaySource:
        columns = (*feed.entity, *feed.numbers, "event_time", "ingested_at", *LOG_ORDER)
        return DailyReplaySource(
            lake, feed.table, decode(bronze, feed, unit).select(*columns)
        )

    def deduplicate(feed: Feed, delivery_id: str, records: DataFrame) -> DataFrame:
        key_columns = [*feed.entity, "event_time"]
        table_name = f"gold/counted_{feed.table}"
        schema = records.select(key_columns).schema
        ledger = lake.merge_table(
            table_name, schema, key_columns, partition_by_day("event_time")
        )
        return get_first_per_key(
            ledger.claim(delivery_id, records), key_columns, LOG_ORDER
        )

    bars_source = build_replay_source(STOCKS)
    news_source = build_replay_source(NEWS)
    corrected_bars = CorrectedBars(lake)
    gold = IncrementalGold(lake)
    for delivery_id in replay(bars_source, news_source):
        corrected_bars.apply(delivery_id, bars_source.read(delivery_id))
        gold.apply(
            delivery_id,
            deduplicate(STOCKS, delivery_id, bars_source.read(delivery_id)),
            deduplicate(NEWS, delivery_id, news_source.read(delivery_id)),
        )
