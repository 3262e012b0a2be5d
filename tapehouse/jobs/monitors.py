"""Streaming jobs that read silver records and maintain live tables alongside gold."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tapehouse.feeds import FX, ALLOWED_LATENESS, NEWS, STOCKS, WINDOW_DURATION
from tapehouse.functions.times import DAY
from tapehouse.models.lexicon import load_lexicon, add_general_scores
from tapehouse.operators.currencies import filter_valid_quotes
from tapehouse.operators.picking import get_last_per_key, drop_null_keys
from tapehouse.operators.windows import (
    PRICE_AVERAGES,
    RATE_AVERAGES,
    build_mean_aggregates,
)
from tapehouse.sources.keyed import partition_by_day
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import write_noop
from tapehouse.streaming import dedup, reactions, windows
from tapehouse.streaming.carried import create_stateful_job
from tapehouse.streaming.lateness import with_watermark
from tapehouse.streaming.price_jumps import PriceJumpDetector
from tapehouse.streaming.runner import (
    StreamJob,
    append_job,
    foreach_batch_job,
    update_job,
)


def on_time_bars(
    lake: Lakehouse, bars: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Keep the first arrival of each poll, dropping records that exceed the allowed lateness."""
    polls = drop_null_keys(bars, "event_time").select(
        "ticker", "event_time", "close", "volume", "ingested_at"
    )
    order_by = ["ingested_at", "close", "volume"]
    deduplicated = dedup.deduplicate_events(polls, STOCKS.entity, order_by, lateness)
    return update_job(lake, deduplicated, "live/on_time_bars")


def new_articles(lake: Lakehouse, news: DataFrame) -> StreamJob:
    """Deduplicate articles by ID with no time limit, keeping the first arrival."""
    articles = news.filter(col("id") != "").select(
        "id", "title", "sentiment_polarity", "event_time", "ingested_at"
    )
    order_by = ["ingested_at", "event_time", "title", "sentiment_polarity"]
    deduplicated = dedup.deduplicate_stream(articles, ["id"], order_by)
    return update_job(lake, deduplicated, "live/new_articles")


def resurfacing_articles(
    lake: Lakehouse, news: DataFrame, horizon: timedelta = DAY
) -> StreamJob:
    """Emit each article when first seen, and when it reappears after more than ``horizon``."""
    articles = news.filter(col("id") != "").select(
        "id", "event_time", "title", "ingested_at"
    )
    deduplicated = dedup.first_event_after_gap(
        articles, ["id"], ["ingested_at", "title"], horizon
    )
    return update_job(
        lake, deduplicated.drop("ingested_at"), "live/resurfacing_articles"
    )


def rescored_news(lake: Lakehouse, news: DataFrame) -> StreamJob:
    """Score each article with the lakehouse's general sentiment lexicon, keeping the feed's scores."""
    score_fields_ddl = "general_polarity double, general_subjectivity double"
    table = lake.append_table(
        "live/rescored_news", f"{NEWS.silver_schema}, {score_fields_ddl}"
    )
    lexicon = load_lexicon(lake)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(add_general_scores(batch, lexicon), batch_id)

    return foreach_batch_job(lake, news, table, score_batch)


def stock_windows(
    lake: Lakehouse,
    bars: DataFrame,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Emit each ticker's averages as windows close, without waiting for the news feed."""
    aggregates = [count("*").alias("bar_count"), *build_mean_aggregates(PRICE_AVERAGES)]
    averages = windows.aggregate_tumbling_windows(
        with_watermark(bars, lateness), STOCKS.entity, aggregates, size
    )
    return append_job(lake, averages, "gold/stock_windows")


def fx_windows(
    lake: Lakehouse,
    rates: DataFrame,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Emit each currency pair's average rate as windows close."""
    aggregates = build_mean_aggregates(RATE_AVERAGES)
    averages = windows.aggregate_tumbling_windows(
        with_watermark(rates, lateness), FX.entity, aggregates, size
    )
    return append_job(lake, averages, "gold/fx_windows")


def sliding_sentiment(
    lake: Lakehouse,
    news: DataFrame,
    size: timedelta = windows.SENTIMENT_WINDOW,
    slide: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Aggregate market sentiment over sliding windows of length ``size``, one every ``slide``."""
    sentiment = windows.sliding_sentiment(news, size, slide, lateness)
    return append_job(lake, sentiment, "live/sliding_sentiment")


def news_bursts(
    lake: Lakehouse,
    news: DataFrame,
    max_pause: timedelta = windows.BURST_SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Emit each burst of articles about a ticker once its session window closes."""
    bursts = windows.news_bursts(news, max_pause, lateness=lateness)
    return append_job(lake, bursts, "live/news_bursts").with_settings(
        windows.BURST_SETTINGS
    )


def latest_rates(lake: Lakehouse, rates: DataFrame) -> StreamJob:
    """Maintain a serving table of each pair's latest rate. Older quotes never overwrite newer ones."""
    quotes = filter_valid_quotes(rates).select(
        *FX.entity, "rate", "event_time", "ingested_at"
    )
    table = lake.snapshot_table("live/latest_rates", quotes.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        combined = table.read(batch_id - 1).unionByName(batch)
        table.replace(
            get_last_per_key(
                combined, FX.entity, ["event_time", "ingested_at", "rate"]
            ),
            batch_id,
        )

    return foreach_batch_job(lake, quotes, table, upsert_batch)


def price_jumps(
    lake: Lakehouse,
    bars: DataFrame,
    low_ratio: float = PriceJumpDetector.low_ratio,
    high_ratio: float = PriceJumpDetector.high_ratio,
) -> StreamJob:
    """Emit an alert when the ratio of a ticker's price to its last known price is out of bounds."""
    close_prices = bars.select("ticker", "event_time", "ingested_at", "close")
    return create_stateful_job(
        lake, close_prices, "live/price_jumps", PriceJumpDetector(low_ratio, high_ratio)
    )


def news_reactions(
    lake: Lakehouse,
    news: DataFrame,
    bars: DataFrame,
    reach: timedelta = reactions.REACTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Summarize the polls within ``reach`` after each article, per mentioned ticker.

    Each micro-batch's matches are merged into the stored summaries, so the table also includes the
    latest articles, with partial results from the polls matched so far.
    """
    matches = reactions.join_news_to_bars(news, bars, reach, lateness)
    table = lake.merge_table(
        "live/news_reactions",
        matches.schema,
        reactions.MENTION_KEYS,
        partition_by_day("news_time"),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.applied():
            write_noop(batch)
        table.merge(
            str(batch_id),
            reactions.combine_summaries(batch),
            reactions.combine_summaries,
        )

    return foreach_batch_job(lake, matches, table, merge_batch)


# Maps each monitor name to its job builder and the silver feeds it reads.
MONITORS = {
    "on-time-bars": (on_time_bars, [STOCKS]),
    "new-articles": (new_articles, [NEWS]),
    "resurfacing-articles": (resurfacing_articles, [NEWS]),
    "rescored-news": (rescored_news, [NEWS]),
    "stock-windows": (stock_windows, [STOCKS]),
    "fx-windows": (fx_windows, [FX]),
    "sliding-sentiment": (sliding_sentiment, [NEWS]),
    "news-bursts": (news_bursts, [NEWS]),
    "latest-rates": (latest_rates, [FX]),
    "price-jumps": (price_jumps, [STOCKS]),
    "news-reactions": (news_reactions, [NEWS, STOCKS]),
}
