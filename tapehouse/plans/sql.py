"""Common table expressions shared by the SQL queries. All timestamps are UTC."""


def _build_utc_cte(name: str, table: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({col})) AS {col}" for col in timestamp_cols
    )
    return f"{name} AS (SELECT * REPLACE ({replacements}) FROM {table})"


def json_number(document: str, field: str) -> str:
    """Build SQL that extracts a JSON number field as a double, or null for any other type."""
    return (
        f"CASE WHEN json_type({document}, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN ({document} ->> '$.{field}')::DOUBLE END"
    )


def coerce_json_number(document: str, field: str) -> str:
    """Build SQL that casts a JSON number or numeric string to a finite double, or else null."""
    text = f"({document} ->> '$.{field}')"
    return (
        rf"CASE WHEN regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') "
        f"AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"
    )


def parse_iso_timestamp(column: str) -> str:
    """Build SQL that parses an ISO-8601 string as a timestamp, or null if it is invalid."""
    text = f"trim({column})"
    date_pattern = r"\d{4}-\d\d-\d\d"
    return rf"""make_timestamp(epoch_us(try_cast(CASE
        WHEN regexp_full_match({text}, '{date_pattern}[T ][\d:.]+(Z|[+-][\d:]+)') THEN {text}
        WHEN regexp_full_match({text}, '{date_pattern}[T ][\d:.]+') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date_pattern}') THEN {text} || 'T00:00:00Z'
    END AS TIMESTAMPTZ)))"""


def freshness_status(age: str) -> str:
    return f"CASE WHEN {age} <= 1800 THEN 'pass' WHEN {age} <= 3600 THEN 'warn' ELSE 'error' END"


TOPICS = "('stock-prices', 'news-posts', 'fx-rates')"
WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"
WINDOW_BOUNDS = (
    f"{WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 5 MINUTE AS window_end"
)
MENTIONED_TICKERS = r"list_distinct(regexp_extract_all(concat_ws(' ', title, description), '\$([A-Z]+)', 1))"
ARTICLE_TEXT = "concat_ws(' ', nullif(title, ''), nullif(description, ''))"
LATEST_CORRECTION_FIRST = (
    "ingested_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC"
)
TIMESTAMP_FROM_EPOCH_MS = """CASE WHEN epoch_ms BETWEEN -62135596800000 AND 253402300799999
    THEN make_timestamp(epoch_ms * 1000) END"""
PUBLISHED_AT = parse_iso_timestamp("published_at")

BARS = _build_utc_cte("bars", "stock_bars", "event_time", "ingested_at")
NEWS = _build_utc_cte("news", "news_posts", "event_time", "ingested_at")
RATES = _build_utc_cte("rates", "fx_rates", "event_time", "ingested_at")
MESSAGES = _build_utc_cte("messages", "topic_messages", "msg_timestamp")
RESPONSES = _build_utc_cte(
    "responses", "(SELECT DISTINCT * FROM feed_responses)", "fetched_at"
)

RECORDS = f"""{BARS}, {NEWS}, {RATES},
records AS (
    SELECT 'stock-prices' AS feed, event_time, ingested_at FROM bars
    UNION ALL SELECT 'news-posts', event_time, ingested_at FROM news
    UNION ALL SELECT 'fx-rates', event_time, ingested_at FROM rates
)"""

PRICED_BARS = f"""{BARS},
priced AS (
    SELECT *, {WINDOW_START} AS window_start FROM bars
    WHERE ticker IS NOT NULL AND event_time IS NOT NULL AND isfinite(close) AND close > 0
)"""

WINDOW_PRICES = f"""{PRICED_BARS},
prices AS (
    SELECT ticker, window_start, first(close ORDER BY event_time DESC, close DESC) AS price
    FROM priced GROUP BY ALL
)"""

WINDOW_RETURNS = f"""{WINDOW_PRICES},
returns AS (
    SELECT p.*, b.price AS previous_price, p.price / b.price - 1 AS window_return
    FROM prices p
    JOIN prices b ON b.ticker = p.ticker AND b.window_start = p.window_start - INTERVAL 5 MINUTE
)"""

MARKET_SENTIMENT = f"""{NEWS},
mood AS (
    SELECT {WINDOW_START} AS window_start, avg(sentiment_polarity) AS avg_sentiment
    FROM news WHERE isfinite(sentiment_polarity) GROUP BY ALL
)"""

QUOTES = f"""{RATES},
quotes AS (
    SELECT *, {WINDOW_START} AS window_start FROM rates
    WHERE base IS NOT NULL AND target IS NOT NULL AND event_time IS NOT NULL
        AND isfinite(rate) AND rate > 0
)"""

MENTIONS = f"""{NEWS},
mentions AS (
    SELECT DISTINCT * FROM (SELECT id, event_time, unnest({MENTIONED_TICKERS}) AS ticker FROM news)
    WHERE id IS NOT NULL AND event_time IS NOT NULL
)"""

PAYLOADS = f"""{MESSAGES},
payloads AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM messages)
)"""

DECODED = f"""{PAYLOADS},
decoded AS (
    SELECT *,
        payload ->> 'ticker' AS ticker,
        {json_number("payload", "open")} AS open,
        {json_number("payload", "high")} AS high,
        {json_number("payload", "low")} AS low,
        coalesce({json_number("payload", "close")}, {json_number("payload", "price")}) AS close,
        {json_number("payload", "volume")} AS volume,
        payload ->> 'id' AS id,
        payload ->> 'title' AS title,
        payload ->> 'description' AS description,
        payload ->> 'content' AS content,
        payload ->> 'author' AS author,
        payload ->> 'source' AS source,
        payload ->> 'url' AS url,
        payload ->> 'image_url' AS image_url,
        payload ->> 'published_at' AS published_at,
        {json_number("payload", "sentiment_polarity")} AS sentiment_polarity,
        {json_number("payload", "sentiment_subjectivity")} AS sentiment_subjectivity,
        payload ->> 'base' AS base,
        payload ->> 'target' AS target,
        {json_number("payload", "rate")} AS rate,
        {json_number("payload", "timestamp")} AS seconds,
        CASE WHEN seconds >= 0 AND seconds < 1e10
            THEN floor((payload ->> 'timestamp')::DECIMAL(30, 12) * 1000)::BIGINT END AS epoch_ms,
        make_timestamp(epoch_ms * 1000) AS event_time,
        CASE topic WHEN 'stock-prices' THEN [ticker] WHEN 'news-posts' THEN [id]
            ELSE [base, target] END AS entity,
        list_count(entity) = len(entity) AS has_entity
    FROM payloads
)"""

CLASSIFIED = f"""{DECODED},
classified AS (
    SELECT *,
        CASE WHEN topic NOT IN {TOPICS} THEN 'unknown_topic'
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            WHEN NOT has_entity THEN 'missing_key'
            WHEN epoch_ms IS NULL THEN 'bad_time'
            WHEN CASE topic WHEN 'stock-prices' THEN close WHEN 'fx-rates' THEN rate
                ELSE sentiment_polarity END IS NULL THEN 'bad_measure'
        END AS reason
    FROM decoded
)"""

REPAIRED = f"""{CLASSIFIED},
attempts AS (
    SELECT topic, msg_partition, msg_offset, reason,
        CASE topic WHEN 'stock-prices' THEN [coalesce(ticker, spare_key)]
            WHEN 'news-posts' THEN [coalesce(id, url)]
            ELSE [coalesce(base, spare_key), target] END AS entity,
        CASE topic WHEN 'news-posts' THEN {coerce_json_number("payload", "sentiment_polarity")}
            WHEN 'fx-rates' THEN {coerce_json_number("payload", "rate")}
            ELSE coalesce(
                {coerce_json_number("payload", "close")}, {coerce_json_number("payload", "price")}
            ) END AS measure,
        coalesce(
            event_time, if(abs(epoch(converted - msg_timestamp)) <= 30 * 86400, converted, NULL)
        ) AS event_time
    FROM (
        SELECT *, try(decode(msg_key)) AS spare_key,
            CASE WHEN seconds >= 0 AND seconds < 1e13
                THEN make_timestamp(floor(seconds)::BIGINT * 1000)
                ELSE date_trunc('millisecond', {parse_iso_timestamp("payload ->> 'timestamp'")})
            END AS converted
        FROM classified WHERE reason IN ('missing_key', 'bad_time', 'bad_measure')
    )
),
repaired AS (
    FROM attempts
    WHERE list_count(entity) = len(entity) AND measure IS NOT NULL AND event_time IS NOT NULL
)"""

SILVER = f"""{DECODED},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, entity, epoch_ms ORDER BY msg_timestamp, msg_partition, msg_offset
    ) AS copy_no
    FROM decoded WHERE topic IN {TOPICS}
),
silver AS (SELECT * FROM numbered WHERE copy_no = 1)"""

# The enclosing query must define ``counted_bars`` and ``counted_news``.
GOLD = f"""
gold AS (
    SELECT ticker, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        avg_close, avg_volume, avg_sentiment, avg_subjectivity, bar_count
    FROM (
        SELECT ticker, {WINDOW_START} AS window_start, avg(close) AS avg_close,
            avg(volume) AS avg_volume, count(*) AS bar_count
        FROM counted_bars WHERE event_time IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT {WINDOW_START} AS window_start, avg(sentiment_polarity) AS avg_sentiment,
            avg(sentiment_subjectivity) AS avg_subjectivity
        FROM counted_news GROUP BY ALL
    ) USING (window_start)
)"""

GOLD_FROM_ALL_RECORDS = (
    f"{BARS}, {NEWS}, counted_bars AS (FROM bars), counted_news AS (FROM news), {GOLD}"
)

CLOSED_GOLD = """
SELECT * EXCLUDE (bar_count) FROM gold
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted_bars)
    AND window_end + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM counted_news)
"""
