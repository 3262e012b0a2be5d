"""Data quality audits for the raw message log, decoded bars and feed freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length

from tapehouse.feeds import FEEDS, ALLOWED_LATENESS, STOCKS
from tapehouse.jobs.maintenance import build_quarantine_job, build_repair_job
from tapehouse.operators import bar_audits, freshness, log_audits
from tapehouse.operators.messages import LOG_POSITION, decode
from tapehouse.operators.picking import union_all
from tapehouse.plans import sql
from tapehouse.plans.warehouse import REPORT_TIME, REPORT_TIME_LITERAL
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse


def quarantine_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine messages that silver cannot fully parse and return them with the reason.

    Silver silently parses these payloads to nulls. The quarantine table retains their raw bytes.
    """
    messages = Dataset(spark, data_dir).messages().read_stream()
    quarantined = build_quarantine_job(Lakehouse.at(spark, root), messages).drain()
    return quarantined.select(
        *LOG_POSITION, "reason", length("msg_value").alias("value_bytes")
    )


INVALID_MESSAGES_SQL = f"""
WITH {sql.CLASSIFIED}
SELECT topic, msg_partition, msg_offset, reason, octet_length(msg_value)::INT AS value_bytes
FROM classified WHERE reason IS NOT NULL
"""


def repair_quarantined_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair quarantined messages where possible and return the recovered records.

    Each row has the quarantine reason and the fields the silver parser decodes from the stored
    repair: entity (ticker, article or currency pair), measure (close, polarity or rate) and time.
    """
    lake = Lakehouse.at(spark, root)
    build_quarantine_job(lake, Dataset(spark, data_dir).messages().read_stream()).run()
    repaired = build_repair_job(lake).drain()
    return union_all(
        decode(repaired, feed).select(
            *LOG_POSITION,
            "reason",
            concat_ws("/", *feed.entity).alias("entity"),
            col(feed.measure).alias("measure"),
            "event_time",
        )
        for feed in FEEDS
    )


RECOVERED_RECORDS_SQL = f"""
WITH {sql.REPAIRED} SELECT * REPLACE (concat_ws('/', entity[1], entity[2]) AS entity) FROM repaired
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields and JSON types, with frequency and first/last seen times.

    Silver ignores new fields and nulls those whose type changed, so schema drift shows here first.
    """
    return log_audits.profile_payload_schema(Dataset(spark, data_dir).messages().read())


PAYLOAD_FIELDS_SQL = rf"""
WITH {sql.PAYLOADS},
fields AS (
    SELECT DISTINCT ON (topic, msg_partition, msg_offset, field.key)
        topic, msg_timestamp, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(field.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'float' ELSE lower(field.type) END AS json_type
    FROM payloads, json_each(payload) AS field ORDER BY field.id DESC
)
SELECT topic, field_name, json_type, count(*) AS message_count,
    count(*) / any_value(objects) AS share,
    min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM fields JOIN (SELECT topic, count(payload) AS objects FROM payloads GROUP BY ALL) USING (topic)
GROUP BY ALL
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the raw log, which indicate lost messages.

    The message timestamps around each gap give the time range to request again from the producer.
    """
    return log_audits.find_offset_gaps(Dataset(spark, data_dir).messages().read())


OFFSET_GAPS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER log - 1 AS last_missing, last_missing - msg_offset AS missing_count,
    msg_timestamp AS before_time, lead(msg_timestamp) OVER log AS after_time
FROM messages WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and retained bronze messages per topic and day.

    The counts sum to the total sent, which explains the lower row counts in downstream layers.
    """
    return log_audits.reconcile_message_counts(
        Dataset(spark, data_dir).messages().read()
    )


MESSAGE_RECONCILIATION_SQL = f"""
WITH {sql.SILVER}
SELECT topic, msg_timestamp::DATE AS send_day, count(*) AS message_count,
    count(*) FILTER (payload IS NULL) AS malformed_count,
    count(payload) FILTER (epoch_ms IS NULL) AS timeless_count,
    count(epoch_ms) FILTER (NOT has_entity) AS keyless_count,
    count(epoch_ms) FILTER (has_entity AND copy_no > 1) AS duplicate_count,
    count(epoch_ms) FILTER (has_entity AND copy_no = 1) AS kept_count
FROM numbered GROUP BY ALL
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly traffic and most frequent key of each topic partition.

    Each partition is read by a single task, so the busiest one limits ingestion throughput.
    """
    return log_audits.compute_partition_load(Dataset(spark, data_dir).messages().read())


PARTITION_LOAD_SQL = f"""
WITH {sql.MESSAGES},
hourly AS (SELECT *, date_trunc('hour', msg_timestamp) AS hour_start FROM messages),
top_keys AS (
    SELECT DISTINCT ON (topic, msg_partition, hour_start)
        topic, msg_partition, hour_start, msg_key AS top_key, count(*) AS top_key_count
    FROM hourly WHERE msg_key IS NOT NULL GROUP BY ALL ORDER BY top_key_count DESC, top_key
)
SELECT * REPLACE (coalesce(top_key_count, 0) AS top_key_count)
FROM (
    SELECT topic, msg_partition, hour_start, count(*) AS message_count,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS topic_share
    FROM hourly GROUP BY topic, msg_partition, hour_start
) LEFT JOIN top_keys USING (topic, msg_partition, hour_start)
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates per ticker and poll time, with their min and max close.

    Silver keeps the first record, so each conflict may be a correction lost to deduplication.
    """
    return bar_audits.conflicting_duplicates(Dataset(spark, data_dir).arrivals(STOCKS))


CONFLICTING_DUPLICATES_SQL = f"""
WITH {sql.BARS}
SELECT ticker, event_time, count(*) AS row_count,
    count(DISTINCT [open, high, low, close, volume]) AS version_count,
    min(close) AS min_close, max(close) AS max_close,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bars WHERE ticker IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL HAVING version_count > 1
"""


def bar_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and valid bars per ticker.

    Gold aggregates bars without validating them. A bar is invalid if it has a non-positive price,
    an open or close outside its low-high range, or a negative volume.
    """
    return bar_audits.summarize_bar_validity(Dataset(spark, data_dir).bars())


BAR_SANITY_SQL = """
SELECT ticker, count(*) AS row_count, count(*) FILTER (complete IS NOT TRUE) AS incomplete_count,
    count(*) FILTER (complete AND nonpositive) AS nonpositive_count,
    count(*) FILTER (complete AND off_range) AS range_count,
    count(*) FILTER (complete AND volume < 0) AS negative_volume_count,
    count(*) FILTER (complete AND NOT (nonpositive OR off_range OR volume < 0)) AS valid_count
FROM (
    SELECT ticker, volume, least(open, high, low, close) <= 0 AS nonpositive,
        isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
            AND isfinite(volume) AS complete,
        high < low OR least(open, close) < low OR greatest(open, close) > high AS off_range
    FROM stock_bars
) GROUP BY ticker
"""


def stale_bar_runs(spark: SparkSession, data_dir: str, min_polls: int = 3) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive polls returning the same bar for a ticker.

    Event time is the poll time, so a provider serving stale data still passes freshness checks.
    """
    return bar_audits.find_stale_runs(Dataset(spark, data_dir).bars(), min_polls)


STALE_RUNS_SQL = f"""
WITH {sql.BARS},
polls AS (
    SELECT DISTINCT ON (ticker, event_time)
        ticker, event_time, close, [open, high, low, close, volume] AS bar
    FROM bars WHERE ticker IS NOT NULL AND event_time IS NOT NULL
    ORDER BY ingested_at, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
        volume NULLS FIRST
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY event_time)
        - row_number() OVER (PARTITION BY ticker, bar ORDER BY event_time) AS run
    FROM polls
)
SELECT ticker, min(event_time) AS run_start, max(event_time) AS run_end,
    count(*) AS poll_count, close
FROM runs GROUP BY ticker, bar, run, close HAVING poll_count >= 3
"""


def ticker_silence_gaps(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find per-ticker polling gaps that exceed the freshness thresholds.

    Table-level checks pass while any ticker is polled. Gaps extending to ``now`` are marked open.
    """
    return freshness.find_polling_gaps(Dataset(spark, data_dir).bars(), now)


SILENCE_GAPS_SQL = f"""
WITH {sql.BARS},
polls AS (
    SELECT *, lead(event_time) OVER (PARTITION BY ticker ORDER BY event_time) AS next_poll
    FROM (SELECT DISTINCT ticker, event_time FROM bars)
    WHERE ticker IS NOT NULL AND event_time IS NOT NULL
)
SELECT ticker, event_time AS gap_start, coalesce(next_poll, {REPORT_TIME_LITERAL}) AS gap_end,
    date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds, next_poll IS NULL AS is_open,
    {sql.freshness_status("gap_seconds")} AS status
FROM polls WHERE gap_seconds > 1800
"""


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's freshness check at five-minute intervals.

    Each check uses only data ingested by then, showing how often the thresholds would alert.
    """
    return freshness.compute_freshness_history(Dataset(spark, data_dir).all_records())


FRESHNESS_HISTORY_SQL = f"""
WITH {sql.RECORDS},
checks AS (
    SELECT feed, unnest(generate_series(min(mark), max(mark), INTERVAL 5 MINUTE)) AS check_time
    FROM (
        SELECT feed, time_bucket(INTERVAL 5 MINUTE, ingested_at - INTERVAL 1 MICROSECOND)
            + INTERVAL 5 MINUTE AS mark
        FROM records
    ) GROUP BY feed
),
known AS (
    SELECT DISTINCT feed, ingested_at,
        max(event_time) OVER (PARTITION BY feed ORDER BY ingested_at) AS newest_time
    FROM records
)
SELECT checks.feed, check_time, newest_time,
    date_diff('microsecond', newest_time, check_time) / 1e6 AS age_seconds,
    {sql.freshness_status("age_seconds")} AS status
FROM checks ASOF JOIN known ON checks.feed = known.feed AND check_time >= ingested_at
"""


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per feed that watermark delays from 30 seconds to one hour would drop.

    A longer delay drops fewer records but increases gold latency and streaming state size.
    """
    data = Dataset(spark, data_dir)
    return freshness.audit_lateness({feed: data.arrivals(feed) for feed in FEEDS})


LATE_RECORDS_SQL = f"""
WITH {sql.RECORDS},
measured AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY feed ORDER BY epoch_us(ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM records WHERE event_time IS NOT NULL
)
SELECT *, late_count / nullif(row_count, 0) AS late_share FROM (
    SELECT feed, delay_seconds, count(event_time) AS row_count,
        count(*) FILTER (event_time + to_seconds(delay_seconds) <= front) AS late_count
    FROM (
        SELECT feed, unnest([30, 120, 600, 3600]) AS delay_seconds
        FROM (SELECT unnest(['stock-prices', 'news-posts', 'fx-rates']) AS feed)
    ) LEFT JOIN measured USING (feed) GROUP BY ALL
)
"""


def gold_late_data_drift(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find windows that received late bars after closing and measure the resulting error.

    ``drift`` is the relative error of the streamed average close and identifies windows worth
    restating. Assumes the watermark depends only on the stock feed and advances after each arrival.
    """
    return freshness.measure_late_data_drift(
        Dataset(spark, data_dir).arrivals(STOCKS), lateness=lateness
    )


LATE_DATA_DRIFT_SQL = f"""
WITH {sql.BARS},
measured AS (
    SELECT *, {sql.WINDOW_START} AS window_start,
        window_start + INTERVAL 7 MINUTE <= max(event_time) OVER (
            ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_late
    FROM bars WHERE event_time IS NOT NULL
)
SELECT ticker, window_start, count(*) AS bar_count, count(*) FILTER (is_late) AS late_count,
    avg(close) FILTER (is_late IS NOT TRUE) AS streamed_close, avg(close) AS complete_close,
    streamed_close / nullif(complete_close, 0) - 1 AS drift
FROM measured GROUP BY ticker, window_start HAVING late_count > 0
"""
