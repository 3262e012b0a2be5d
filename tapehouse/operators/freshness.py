"""Data freshness checks and late-arriving data metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tapehouse.feeds import ALLOWED_LATENESS, WINDOW_DURATION, Feed
from tapehouse.functions.times import (
    HOUR,
    ceil_time,
    floor_time,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from tapehouse.operators.picking import drop_null_keys, union_feeds, union_all
from tapehouse.operators.sequences import (
    explode_time_range,
    highest,
    with_running_aggregates,
)
from tapehouse.operators.windows import window_start
from tapehouse.sources.workspace import materialize

CANDIDATE_DELAY_SECONDS = (30, 120, 600, 3600)


@dataclass(frozen=True)
class FreshnessLimits:
    """Data age thresholds above which a freshness check reports a warning or an error."""

    warn: timedelta = timedelta(minutes=30)
    error: timedelta = timedelta(minutes=60)

    def status(self, age_column: str) -> Column:
        """Return the status for an age in seconds. A null age means no data, which is an error."""
        age = col(age_column)
        return (
            when(age.isNull() | (age > self.error.total_seconds()), "error")
            .when(age > self.warn.total_seconds(), "warn")
            .otherwise("pass")
        )


def check_table_freshness(
    df: DataFrame,
    time_column: str,
    now: datetime,
    limits: FreshnessLimits = FreshnessLimits(),
) -> DataFrame:
    """Return one row with the table's latest timestamp, its age and the freshness status."""
    return (
        df.agg(F.max(time_column).alias("newest_time"))
        .withColumn(
            "age_seconds", seconds_between("newest_time", timestamp_literal(now))
        )
        .withColumn("status", limits.status("age_seconds"))
    )


def compute_freshness_history(
    records_by_feed: Mapping[Feed, DataFrame],
    interval: timedelta = WINDOW_DURATION,
    limits: FreshnessLimits = FreshnessLimits(),
) -> DataFrame:
    """Compute point-in-time freshness at each interval, using only the records ingested by then.

    Records are first aggregated to one row per feed and interval, so later stages scale with the
    time range rather than the record count.
    """
    arrivals = (
        union_feeds(records_by_feed, "event_time", "ingested_at")
        .groupBy("feed", ceil_time("ingested_at", interval).alias("known_at"))
        .agg(F.max("event_time").alias("newest_time"))
    )
    feed_window = Window.partitionBy("feed").orderBy("known_at")
    validity_ranges = arrivals.withColumns(
        {
            "newest_time": F.max("newest_time").over(feed_window),
            "known_until": lead("known_at").over(feed_window),
        }
    )
    return (
        explode_time_range(
            validity_ranges, "known_at", "known_until", interval, "check_time"
        )
        .select("feed", "check_time", "newest_time")
        .withColumn("age_seconds", seconds_between("newest_time", "check_time"))
        .withColumn("status", limits.status("age_seconds"))
    )


def find_polling_gaps(
    bars: DataFrame, now: datetime, limits: FreshnessLimits = FreshnessLimits()
) -> DataFrame:
    """Find each ticker's polling gaps that exceed the warning threshold.

    No such gap fits within a time bucket of that length, so each bucket's first and last poll suffice.
    """
    bucket_bounds = (
        drop_null_keys(bars, "ticker", "event_time")
        .groupBy("ticker", floor_time("event_time", limits.warn))
        .agg(
            F.min("event_time").alias("first_poll"),
            F.max("event_time").alias("gap_start"),
        )
    )
    next_poll = lead("first_poll").over(
        Window.partitionBy("ticker").orderBy("first_poll")
    )
    gap_end = coalesce("next_poll", timestamp_literal(now))
    return (
        bucket_bounds.withColumn("next_poll", next_poll)
        .select(
            "ticker",
            "gap_start",
            gap_end.alias("gap_end"),
            seconds_between("gap_start", gap_end).alias("gap_seconds"),
            col("next_poll").isNull().alias("is_open"),
        )
        .filter(col("gap_seconds") > limits.warn.total_seconds())
        .withColumn("status", limits.status("gap_seconds"))
    )


def with_prior_max_event_time(
    records: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``front``, the maximum event time ingested strictly before each record.

    A streaming watermark lags this value, so it can identify records a stream would have dropped.
    """
    max_event_time = F.max("event_time").alias("newest")
    arrivals = materialize(records.groupBy(*keys, "ingested_at").agg(max_event_time))
    block = floor_time("ingested_at", HOUR)
    prior_max_times = with_running_aggregates(
        arrivals, keys, block, ["ingested_at"], inclusive=False, front=highest("newest")
    )
    return records.join(prior_max_times.drop("newest"), [*keys, "ingested_at"], "left")


def measure_late_data_drift(
    bars: DataFrame,
    window_duration: timedelta = WINDOW_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compare the mean close with and without late bars for windows that received bars after expiry."""
    window_expiry = shift_time(
        floor_time("event_time", window_duration), window_duration + lateness
    )
    is_late = coalesce(col("front") >= window_expiry, lit(False))
    return (
        with_prior_max_event_time(drop_null_keys(bars, "event_time"))
        .groupBy("ticker", window_start(window_duration))
        .agg(
            count("*").alias("bar_count"),
            count_if(is_late).alias("late_count"),
            avg(when(~is_late, col("close"))).alias("streamed_close"),
            avg("close").alias("complete_close"),
        )
        .filter(col("late_count") > 0)
        .withColumn("drift", try_divide("streamed_close", "complete_close") - 1)
    )


def audit_lateness(
    records_by_feed: Mapping[Feed, DataFrame],
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
) -> DataFrame:
    """Count the records per feed that each candidate watermark delay would drop."""
    events = drop_null_keys(
        union_feeds(records_by_feed, "event_time", "ingested_at"), "event_time"
    )
    event_lags = with_prior_max_event_time(events, ["feed"]).select(
        "feed", "event_time", seconds_between("event_time", "front").alias("behind")
    )
    # Add a placeholder row with a null event time per feed so that empty feeds appear in the report.
    topics = explode(lit([feed.topic for feed in records_by_feed])).alias("feed")
    all_feeds = union_all(
        [event_lags, events.sparkSession.range(0, 1, 1, 1).select(topics)]
    )
    delay_aggregates = [
        struct(
            lit(delay).alias("delay_seconds"),
            count("event_time").alias("row_count"),
            count_if(col("behind") >= delay).alias("late_count"),
        )
        for delay in delay_seconds
    ]
    return (
        all_feeds.groupBy("feed")
        .agg(array(*delay_aggregates).alias("delays"))
        .select("feed", inline("delays"))
        .withColumn("late_share", try_divide("late_count", "row_count"))
    )
