"""Queries on news articles, outlets and ticker mentions."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import comentions, news
from tapehouse.plans import sql
from tapehouse.sources.dataset import Dataset


def newest_articles(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the ``count`` most recently published articles, for a front page.

    Timestamp formats vary by outlet, so they are parsed before sorting. Undated articles sort last.
    """
    return news.get_latest_articles(Dataset(spark, data_dir).news(), count)


NEWEST_ARTICLES_SQL = f"""
WITH dated AS (
    SELECT id, {sql.PUBLISHED_AT} AS published_at, title FROM news_posts WHERE id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY published_at DESC, id)::INT AS position, *
FROM (SELECT DISTINCT ON (id) * FROM dated ORDER BY published_at DESC, title)
QUALIFY position <= 20
"""


def ticker_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly news sentiment and average close per mentioned ticker (e.g. ``$ABCD``).

    Unlike the market-wide sentiment in the gold table, this is specific to each ticker. Articles
    are deduplicated by id, keeping the earliest version.
    """
    data = Dataset(spark, data_dir)
    return news.compute_ticker_sentiment(data.news(), data.bars())


TICKER_SENTIMENT_SQL = f"""
WITH {sql.NEWS}, {sql.PRICED_BARS},
articles AS (
    SELECT DISTINCT ON (id) * FROM news WHERE id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY event_time, ingested_at, title NULLS FIRST, description NULLS FIRST,
        sentiment_polarity NULLS FIRST
)
SELECT * FROM (
    SELECT ticker, date_trunc('hour', event_time) AS hour_start, count(*) AS article_count,
        avg(sentiment_polarity) FILTER (isfinite(sentiment_polarity)) AS avg_sentiment
    FROM (SELECT *, unnest({sql.MENTIONED_TICKERS}) AS ticker FROM articles) GROUP BY ALL
) LEFT JOIN (
    SELECT ticker, date_trunc('hour', event_time) AS hour_start, avg(close) AS avg_close
    FROM priced GROUP BY ALL
) USING (ticker, hour_start)
"""


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ticker's price change in the 30 minutes after each article that mentions it.

    Compares the last close in that period with the last close in the preceding 30 minutes. The
    impact is null if either period has no price.
    """
    data = Dataset(spark, data_dir)
    return news.compute_price_impact(data.news(), data.bars())


PRICE_IMPACT_SQL = f"""
WITH {sql.MENTIONS}, {sql.PRICED_BARS},
seen AS (SELECT id, ticker, min(event_time) AS seen_at FROM mentions GROUP BY ALL)
SELECT *, price_after / price_before - 1 AS impact FROM (
    SELECT seen.*,
        arg_max(close, (event_time, close)) FILTER (event_time <= seen_at) AS price_before,
        arg_max(close, (event_time, close)) FILTER (event_time > seen_at) AS price_after
    FROM seen LEFT JOIN priced ON priced.ticker = seen.ticker
        AND event_time BETWEEN seen_at - INTERVAL 30 MINUTE AND seen_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
"""


def source_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each news outlet's article share and sentiment statistics.

    Market sentiment is an unweighted mean, so a biased, high-volume outlet can skew it.
    """
    return news.build_outlet_profiles(Dataset(spark, data_dir).news())


OUTLET_PROFILES_SQL = f"""
WITH {sql.NEWS},
articles AS (
    SELECT DISTINCT ON (id) coalesce(nullif(source, ''), 'news') AS outlet,
        if(isfinite(sentiment_polarity), sentiment_polarity, NULL) AS polarity,
        if(isfinite(sentiment_subjectivity), sentiment_subjectivity, NULL) AS subjectivity
    FROM news WHERE id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY event_time, ingested_at, source NULLS FIRST, sentiment_polarity NULLS FIRST,
        sentiment_subjectivity NULLS FIRST
)
SELECT outlet, count(*) AS article_count,
    count(*) / (SELECT count(*) FROM articles) AS article_share,
    count(*) FILTER (polarity > 0) AS positive_count,
    count(*) FILTER (polarity < 0) AS negative_count,
    count(*) FILTER (polarity = 0) AS neutral_count, avg(polarity) AS avg_sentiment,
    avg(subjectivity) AS avg_subjectivity
FROM articles GROUP BY outlet
"""


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlet's exact median and p95 lag, in seconds, from publication to first poll.

    Windows are based on poll time, so this measures how far their sentiment lags the events.
    """
    return news.compute_publication_lag(Dataset(spark, data_dir).news())


PUBLICATION_LAG_SQL = f"""
WITH {sql.NEWS},
articles AS (
    SELECT DISTINCT ON (id) coalesce(nullif(source, ''), 'news') AS outlet,
        date_diff('microsecond', {sql.PUBLISHED_AT}, event_time) / 1e6 AS lag
    FROM news WHERE id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY event_time, ingested_at, source NULLS FIRST, published_at NULLS FIRST
)
SELECT outlet, count(*) AS article_count, count(*) - count(lag) AS undated_count,
    count(*) FILTER (lag < 0) AS future_count,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(count(lag) * 95 + 99) // 100] AS p95_lag
FROM articles GROUP BY outlet
"""


def trending_terms(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each day's top ``count`` headline terms by day-over-day increase in article count.

    Ranking by the increase filters out common words without a stop word list.
    """
    return news.find_trending_terms(Dataset(spark, data_dir).news(), count)


TRENDING_TERMS_SQL = f"""
WITH {sql.NEWS},
headlines AS (
    SELECT id, title, event_time::DATE AS news_day FROM news
    WHERE id IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL
),
usage AS (
    SELECT news_day, term, count(DISTINCT id) AS article_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[a-z]{{4,}}')) AS term FROM headlines)
    GROUP BY ALL
),
rises AS (
    SELECT u.*, coalesce(b.article_count, 0) AS previous_count,
        u.article_count - previous_count AS rise
    FROM usage u LEFT JOIN usage b ON b.term = u.term AND b.news_day = u.news_day - 1
)
SELECT news_day,
    row_number() OVER (PARTITION BY news_day ORDER BY rise DESC, term)::INT AS position,
    term, article_count, previous_count, rise
FROM rises WHERE rise > 0 AND news_day - 1 IN (SELECT news_day FROM headlines)
QUALIFY position <= 20
"""


def comention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the ticker co-mention graph.

    Components can indicate sectors and supply chains. Each uses its alphabetically first ticker as
    the group id.
    """
    return comentions.find_comention_groups(Dataset(spark, data_dir).news())


COMENTION_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT * FROM (
        SELECT id, unnest({sql.MENTIONED_TICKERS}) AS ticker FROM news_posts WHERE id <> ''
    )
),
links AS MATERIALIZED (
    SELECT DISTINCT a.ticker, b.ticker AS other FROM named a JOIN named b USING (id)
),
reach AS (
    FROM links
    UNION SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other
)
SELECT *
FROM (SELECT ticker, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
JOIN (SELECT ticker, count(*) AS article_count FROM named GROUP BY ALL) USING (ticker)
"""


def comention_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph.

    A ticker scores high if it is often mentioned with other high-scoring tickers. Scores sum to 1.
    """
    return comentions.compute_comention_centrality(Dataset(spark, data_dir).news())
