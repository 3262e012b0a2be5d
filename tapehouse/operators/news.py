"""Reports on news articles, outlets and ticker mentions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    unix_date,
    unix_micros,
    when,
)

from tapehouse.functions.columns import finite_or_null
from tapehouse.functions.text import extract_tickers, outlet, words
from tapehouse.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    iso_to_timestamp,
    seconds_between,
    shift_time,
    to_utc_date,
)
from tapehouse.operators.asof import asof_join
from tapehouse.operators.picking import (
    get_first_per_key,
    drop_null_keys,
    get_top_n_per_key,
)
from tapehouse.operators.prices import POLL_KEY, filter_priced_bars
from tapehouse.operators.quantiles import compute_exact_percentiles
from tapehouse.sources.workspace import materialize


def get_first_seen_articles(news: DataFrame, *columns: str) -> DataFrame:
    """Return each article's earliest row with the given columns, which also break ties in order."""
    order_by = ["event_time", "ingested_at", *columns]
    return get_first_per_key(
        drop_null_keys(news, "id", "event_time").select("id", *order_by),
        ["id"],
        order_by,
    )


def extract_ticker_mentions(news: DataFrame) -> DataFrame:
    """Explode each news row into one row per mentioned ticker.

    Rows with a null id or event time are dropped. Supports streaming DataFrames.
    """
    return drop_null_keys(news, "id", "event_time").select(
        "id", "event_time", explode(extract_tickers()).alias("ticker")
    )


def get_latest_articles(news: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` most recently published articles. Undated articles sort last."""
    parsed = drop_null_keys(news, "id").select(
        "id", iso_to_timestamp("published_at").alias("published_at"), "title"
    )
    dedup_order = {
        "is_undated": col("published_at").isNull(),
        "age": -unix_micros("published_at"),
        "is_untitled": col("title").isNull(),
    }
    articles = get_first_per_key(
        parsed.withColumns(dedup_order), ["id"], [*dedup_order, "title"]
    )
    order_by = [desc_nulls_last("published_at"), asc("id")]
    latest = articles.orderBy(*order_by).limit(count)
    return get_top_n_per_key(latest, [], order_by, count).select(
        "position", *parsed.columns
    )


def compute_ticker_sentiment(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute hourly article sentiment per mentioned ticker, joined with its average close."""
    hour = floor_time("event_time", HOUR).alias("hour_start")
    hourly_sentiment = (
        get_first_seen_articles(news, "title", "description", "sentiment_polarity")
        .withColumn("ticker", explode(extract_tickers()))
        .groupBy("ticker", hour)
        .agg(
            F.count("*").alias("article_count"),
            avg(finite_or_null("sentiment_polarity")).alias("avg_sentiment"),
        )
    )
    hourly_closes = (
        filter_priced_bars(bars)
        .groupBy("ticker", hour)
        .agg(avg("close").alias("avg_close"))
    )
    return hourly_sentiment.join(hourly_closes, ["ticker", "hour_start"], "left")


def compute_price_impact(
    news: DataFrame, bars: DataFrame, horizon: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute a ticker's return over the ``horizon`` following each article that mentions it."""
    first_mentions = (
        extract_ticker_mentions(news)
        .groupBy("id", "ticker")
        .agg(F.min("event_time").alias("seen_at"))
    )
    lookups = first_mentions.withColumn(
        "event_time", explode(array("seen_at", shift_time("seen_at", horizon)))
    )
    closes = filter_priced_bars(bars).select(*POLL_KEY, "close")
    joined = asof_join(lookups, closes, ["ticker"], horizon, name="bar")
    close = col("bar.close")
    seen_at = col("seen_at")
    return (
        joined.groupBy(*first_mentions.columns)
        .agg(
            F.max(when(col("event_time") == seen_at, close)).alias("price_before"),
            F.max(when(col("bar.event_time") > seen_at, close)).alias("price_after"),
        )
        .withColumn("impact", col("price_after") / col("price_before") - 1)
    )


def build_outlet_profiles(news: DataFrame) -> DataFrame:
    """Compute each outlet's share of all articles and its sentiment metrics."""
    polarity = finite_or_null("sentiment_polarity")
    sentiment_aggs = {
        "positive_count": count_if(polarity > 0),
        "negative_count": count_if(polarity < 0),
        "neutral_count": count_if(polarity == 0),
        "avg_sentiment": avg(polarity),
        "avg_subjectivity": avg(finite_or_null("sentiment_subjectivity")),
    }
    outlets = (
        get_first_seen_articles(
            news, "source", "sentiment_polarity", "sentiment_subjectivity"
        )
        .groupBy(outlet().alias("outlet"))
        .agg(
            F.count("*").alias("article_count"),
            *[sentiment_aggs[name].alias(name) for name in sentiment_aggs],
        )
    )
    share = col("article_count") / outlets.agg(F.sum("article_count")).scalar()
    return outlets.select(
        "outlet", "article_count", share.alias("article_share"), *sentiment_aggs
    )


def compute_publication_lag(news: DataFrame) -> DataFrame:
    """Compute each outlet's exact median and p95 lag from publication to first seen, in seconds."""
    lag = seconds_between(iso_to_timestamp("published_at"), "event_time")
    articles = get_first_seen_articles(news, "source", "published_at")
    lag_counts = materialize(
        articles.groupBy(outlet().alias("outlet"), lag.alias("lag")).count()
    )
    count = col("count")
    outlets = lag_counts.groupBy("outlet").agg(
        F.sum(count).alias("article_count"),
        F.sum(when(col("lag").isNull(), count).otherwise(0)).alias("undated_count"),
        F.sum(when(col("lag") < 0, count).otherwise(0)).alias("future_count"),
    )
    percentiles = {"median_lag": 50, "p95_lag": 95}
    minute_bin = floor(col("lag") / MINUTE.total_seconds())
    lag_percentiles = compute_exact_percentiles(
        lag_counts, ["outlet"], "lag", percentiles, minute_bin
    )
    return outlets.join(lag_percentiles, "outlet", "left")


def find_trending_terms(
    news: DataFrame, count: int = 20, min_length: int = 4
) -> DataFrame:
    """Return each day's top ``count`` headline terms by day-over-day increase in article count."""
    headlines = drop_null_keys(news, "id", "title", "event_time").withColumn(
        "news_day", to_utc_date("event_time")
    )
    terms = array_distinct(words("title", f"[a-z]{{{min_length},}}"))
    term_counts = (
        headlines.select("news_day", "id", explode(terms).alias("term"))
        .groupBy("news_day", "term")
        .agg(count_distinct("id").alias("article_count"))
    )
    previous_day_window = (
        Window.partitionBy("term").orderBy(unix_date("news_day")).rangeBetween(-1, -1)
    )
    days_with_baseline = headlines.select(
        date_add("news_day", 1).alias("news_day")
    ).distinct()
    trending = (
        term_counts.withColumn(
            "previous_count",
            coalesce(F.sum("article_count").over(previous_day_window), lit(0)),
        )
        .withColumn("rise", col("article_count") - col("previous_count"))
        .filter(col("rise") > 0)
    )
    return (
        get_top_n_per_key(trending, ["news_day"], [desc("rise"), "term"], count)
        .join(days_with_baseline, "news_day", "left_semi")
        .select(
            "news_day", "position", "term", "article_count", "previous_count", "rise"
        )
    )
