"""Detect gaps by comparing polled bars with the trading minutes of listed tickers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    greatest,
    inline,
    least,
    sequence,
    sort_array,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

from tapehouse.functions.times import (
    DAY,
    MINUTE,
    ceil_time,
    floor_time,
    timestamp_literal,
    to_micros,
    shift_time,
    to_utc_date,
)
from tapehouse.operators.picking import drop_null_keys


def missing_minutes(
    minute_bars_df: DataFrame,
    calendar_df: DataFrame,
    listings_df: DataFrame,
    now: datetime,
) -> DataFrame:
    """Find each run of minutes before ``now`` with no bar, per listed ticker and trading day.

    The expected minutes are never enumerated. A gap is the interval between two observed minutes,
    or between one and a session boundary. A ticker has at most 1,440 observed minutes per day.
    """
    sessions_df = _get_session_bounds(calendar_df, now)
    observed_df = minute_bars_df.groupBy(
        "ticker", to_utc_date("bar_time").alias("trade_day")
    ).agg(collect_set(floor_time("bar_time", MINUTE)).alias("held"))
    session_start = col("first_minute")
    session_end = col("end")
    in_session_minutes = F.filter(
        coalesce("held", array()),
        lambda minute: (minute >= session_start) & (minute < session_end),
    )
    gap_starts = array_prepend(
        transform("held", lambda minute: shift_time(minute, MINUTE)), session_start
    )
    gap_bounds = arrays_zip(
        gap_starts.alias("gap_start"),
        array_append("held", session_end).alias("gap_end"),
    )
    gap_minutes = (unix_micros("gap_end") - unix_micros("gap_start")) / to_micros(
        MINUTE
    )
    return (
        _get_listed_days(listings_df, sessions_df)
        .join(sessions_df, "trade_day")
        .join(observed_df, ["ticker", "trade_day"], "left")
        .withColumn("held", sort_array(in_session_minutes))
        .select("ticker", "trade_day", inline(gap_bounds))
        .filter(gap_minutes > 0)
        .withColumn("missing_minutes", gap_minutes.cast("int"))
    )


def _get_session_bounds(calendar_df: DataFrame, now: datetime) -> DataFrame:
    """Return each day's session start and exclusive end, for minutes starting before ``now``."""
    midnight = timestamp_micros(unix_date("trade_day").cast("bigint") * to_micros(DAY))
    sessions_df = drop_null_keys(calendar_df, "opens_at", "closes_at").select(
        "trade_day",
        ceil_time(greatest("opens_at", midnight), MINUTE).alias("first_minute"),
        ceil_time(
            least("closes_at", shift_time(midnight, DAY), timestamp_literal(now)),
            MINUTE,
        ).alias("end"),
    )
    return sessions_df.filter(col("first_minute") < col("end"))


def _get_listed_days(listings_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return the distinct days on which each ticker is listed, within the sessions' date range."""

    def get_date_bound(aggregate: Column) -> Column:
        return sessions_df.agg(aggregate).scalar()

    periods_df = drop_null_keys(listings_df, "ticker").select(
        "ticker",
        greatest("listed_on", get_date_bound(F.min("trade_day"))).alias("first_day"),
        least(date_sub("delisted_on", 1), get_date_bound(F.max("trade_day"))).alias(
            "last_day"
        ),
    )
    days = when(col("first_day") <= col("last_day"), sequence("first_day", "last_day"))
    return periods_df.select("ticker", explode(days).alias("trade_day")).distinct()
