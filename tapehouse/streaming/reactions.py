"""Stream-stream join of ticker mentions in the news to the price bars that follow them."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, timestamp_micros

from tapehouse.feeds import ALLOWED_LATENESS
from tapehouse.functions.times import MINUTE, to_micros, shift_time
from tapehouse.operators.news import extract_ticker_mentions
from tapehouse.operators.prices import POLL_KEY, filter_priced_bars
from tapehouse.streaming.lateness import WATERMARK_COLUMN, with_watermark
from tapehouse.streaming.packs import PACK_KEYS, pack_rows

REACTION_WINDOW = 2 * MINUTE

MENTION_KEYS = ("id", "news_time", "ticker")
# Maps each summary column to the function that merges its partial aggregates.
_SUMMARY_AGGREGATIONS = {
    "bar_count": F.sum,
    "close_sum": F.sum,
    "min_close": F.min,
    "max_close": F.max,
}
_MATCH_SCHEMA = (
    "id string, moment bigint, ticker string, "
    "bar_count bigint, close_sum double, min_close double, max_close double"
)


def join_news_to_bars(
    news: DataFrame,
    bars: DataFrame,
    window_size: timedelta = REACTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return partial summaries of the bars from each mention's time until ``window_size`` later.

    A match is emitted as soon as both sides have arrived. The streams are joined as packs, in time
    blocks of length ``window_size``. A mention's window covers the end of one block and the start
    of the next, so running aggregates can summarize it without joining it to every bar.

    Spark drops rows that are ``lateness`` behind the slower feed and evicts state that can no
    longer match. A bar is considered late only if the latest bar in its pack is late.
    """
    mentions = with_watermark(extract_ticker_mentions(news), lateness).distinct()
    mention_packs = (
        pack_rows(mentions, "sightings", "id", window_size)
        .withColumnsRenamed({"event_time": "news_time", WATERMARK_COLUMN: "news_clock"})
        .withColumn("block", explode(array("block", shift_time("block", window_size))))
    )
    bar_packs = pack_rows(
        filter_priced_bars(bars).select(*POLL_KEY, "close"),
        "polls",
        "close",
        window_size,
    )
    # Spark uses the bounds on the watermark columns to decide when to evict a pack from state.
    range_conditions = [
        (col(bar_time) > col(news_time) - lit(window_size))
        & (col(bar_time) < col(news_time) + lit(2 * window_size))
        for bar_time, news_time in [
            ("event_time", "news_time"),
            (WATERMARK_COLUMN, "news_clock"),
        ]
    ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _summarize_matches(batch, to_micros(window_size))

    return (
        mention_packs.join(with_watermark(bar_packs, lateness), list(PACK_KEYS))
        .where(range_conditions[0] & range_conditions[1])
        .select(
            "sightings",
            "polls",
            (col("block") > col("news_time")).alias("is_next_block"),
        )
        .mapInArrow(summarize_partition, _MATCH_SCHEMA)
        .withColumn("news_time", timestamp_micros("moment"))
        .select(*MENTION_KEYS, *_SUMMARY_AGGREGATIONS)
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per mention."""
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in _SUMMARY_AGGREGATIONS.items()
    ]
    return summaries.groupBy(*MENTION_KEYS).agg(*aggregates)


def with_avg_close(summaries: DataFrame) -> DataFrame:
    """Replace ``close_sum`` with ``avg_close`` for reporting."""
    avg_close = (col("close_sum") / col("bar_count")).alias("avg_close")
    return summaries.select(
        *MENTION_KEYS, "bar_count", avg_close, "min_close", "max_close"
    )


def _summarize_matches(
    pack_pairs: pa.RecordBatch, window_micros: int
) -> pa.RecordBatch:
    """Summarize each mention's matching bars per pair of packs, omitting unmatched mentions.

    Timestamps are negated in a mention's own block, so in either block the matching bars are those
    whose sort key (``place``) is at most the mention's.
    """
    mentions = pack_pairs["sightings"].flatten()
    bars = pack_pairs["polls"].flatten()
    tickers = mentions.field("ticker").unique()
    is_next_block = pack_pairs["is_next_block"].to_numpy(zero_copy_only=False)

    def build_join_keys(column: str, offset_micros: int) -> pd.DataFrame:
        items = pack_pairs[column].flatten()
        pair_index = pack_pairs[column].value_parent_indices().to_numpy()
        ticker_index = (
            pc.index_in(items.field("ticker"), tickers)
            .fill_null(len(tickers))
            .to_numpy()
        )
        event_micros = items.field("moment").to_numpy()
        sort_key = np.where(
            is_next_block[pair_index], event_micros + offset_micros, -event_micros
        )
        return pd.DataFrame(
            {
                "series": pair_index * (len(tickers) + 1) + ticker_index,
                "place": sort_key,
            }
        )

    mention_keys = (
        build_join_keys("sightings", window_micros - 1)
        .sort_values("place")
        .reset_index()
    )
    closes = build_join_keys("polls", 0).assign(close=bars.field("close").to_numpy())
    closes = closes[closes["series"].isin(mention_keys["series"])].sort_values("place")
    grouped_closes = closes.groupby("series", sort=False)["close"]
    running_stats = closes.assign(
        bar_count=grouped_closes.cumcount() + 1,
        # Close prices are finite and positive, so pandas' sum can only be NaN after an overflow.
        close_sum=grouped_closes.cumsum().fillna(np.inf),
        min_close=grouped_closes.cummin(),
        max_close=grouped_closes.cummax(),
    )
    summaries = pd.merge_asof(
        mention_keys, running_stats, on="place", by="series"
    ).dropna(subset="bar_count")
    summaries = summaries.astype({"bar_count": "int64"})
    matched_mentions = mentions.take(summaries["index"].to_numpy())
    return pa.record_batch(
        {name: matched_mentions.field(name) for name in ("id", "moment", "ticker")}
        | {name: summaries[name].to_numpy() for name in _SUMMARY_AGGREGATIONS}
    )
