"""DDL schemas for the persisted tables. Silver schemas are defined by their feeds."""

RESPONSES = (
    "response_id bigint, feed string, symbol string, lang string, http_status int, "
    "fetched_at timestamp, body string"
)
REJECTED_RESPONSES = f"{RESPONSES}, reject_reason string"

MESSAGES = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_timestamp timestamp, timestamp_type int"
)
PUBLISHED = f"{MESSAGES}, response_id bigint, position int"
BRONZE = f"{MESSAGES}, ingested_at timestamp"
QUARANTINED = f"{MESSAGES}, reason string"

GOLD = (
    "ticker string, window_start timestamp, window_end timestamp, avg_close double, "
    "avg_volume double, avg_sentiment double, avg_subjectivity double"
)

LEXICON = "word string, polarity double, subjectivity double"
CALENDAR = "trade_day date, opens_at timestamp, closes_at timestamp"
LISTINGS = "listing_id bigint, ticker string, listed_on date, delisted_on date"
