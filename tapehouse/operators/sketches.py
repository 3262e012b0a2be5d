"""Approximate aggregates from mergeable sketches, for data too large to count exactly."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from tapehouse.feeds import Feed
from tapehouse.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    to_utc_date,
)
from tapehouse.operators.picking import drop_null_keys, union_feeds, union_all

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTERS_LOG2 = 14
LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def build_hourly_entity_sketches(
    records_by_feed: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the entities per feed and hour."""
    # Hash entities first because the sketch would skip empty strings.
    entities_df = union_all(
        drop_null_keys(df, *feed.entity, "event_time").select(
            lit(feed.topic).alias("feed"),
            "event_time",
            xxhash64(*feed.entity).alias("entity"),
        )
        for feed, df in records_by_feed.items()
    )
    return entities_df.groupBy(
        "feed", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("entity", REGISTERS_LOG2).alias("sketch"),
    )


def estimate_distinct_entities(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct entities per hour, per day and overall by merging the hourly sketches."""
    hour = col("hour_start")
    day = floor_time("hour_start", DAY)
    grains = {
        "hour": (hour, hour),
        "day": (day, day),
        "all": (lit(None).cast("timestamp"), day),
    }
    periods = [
        struct(lit(grain).alias("grain"), period.alias("period"), start.alias("start"))
        for grain, (period, start) in grains.items()
    ]
    return (
        sketches_df.select("feed", "row_count", "sketch", inline(array(*periods)))
        .groupBy("feed", "grain", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .drop("period")
    )


def estimate_ingest_lag_quantiles(
    records_by_feed: Mapping[Feed, DataFrame], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the poll-to-ingestion lag in seconds, per feed and ingestion day."""
    timestamped_df = drop_null_keys(
        union_feeds(records_by_feed, "event_time", "ingested_at"), "event_time"
    )
    lag = seconds_between("event_time", "ingested_at")
    quantiles = percentile_approx(
        lag, list(LAG_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return timestamped_df.groupBy(
        "feed", to_utc_date("ingested_at").alias("ingest_day")
    ).agg(
        count("*").alias("row_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
        F.max(lag).alias("max_lag"),
    )


def find_heavy_hitters(messages_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``min_share`` of a topic's keyed messages, none below half that.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the total. It
    is sized for an error of ``min_share / 8``, and the cutoff is halfway between the two limits.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(28 / min_share)
    frequent_keys = expr(f"approx_top_k(hex(msg_key), {top_k}, {num_counters})")
    return (
        drop_null_keys(messages_df, "msg_key")
        .groupBy("topic")
        .agg(frequent_keys.alias("frequent"), count("*").alias("topic_total"))
        .select(
            "topic",
            inline("frequent").alias("key_hex", "count_estimate"),
            "topic_total",
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("topic_total"))
    )
