"""Data quality audits of decoded stock bars: invalid values, conflicting duplicates and stale quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from tapehouse.feeds import STOCKS
from tapehouse.functions.columns import all_of, is_finite
from tapehouse.functions.times import HOUR, floor_time
from tapehouse.operators.picking import get_first_per_key, drop_null_keys
from tapehouse.operators.prices import POLL_KEY, PRICE_COLUMNS
from tapehouse.operators.sequences import collapse_runs


def summarize_bar_validity(bars: DataFrame) -> DataFrame:
    """Count incomplete bars, violations of each validation rule and valid bars per ticker."""
    is_complete = all_of(is_finite(name) for name in STOCKS.numbers)
    low, high = col("low"), col("high")
    violations = {
        "nonpositive_count": least(*PRICE_COLUMNS) <= 0,
        "range_count": ~(
            col("open").between(low, high) & col("close").between(low, high)
        ),
        "negative_volume_count": col("volume") < 0,
    }
    return bars.groupBy("ticker").agg(
        count("*").alias("row_count"),
        (count("*") - count_if(is_complete)).alias("incomplete_count"),
        *[
            count_if(is_complete & violation).alias(name)
            for name, violation in violations.items()
        ],
        count_if(
            is_complete & all_of(~violation for violation in violations.values())
        ).alias("valid_count"),
    )


def conflicting_duplicates(bars: DataFrame) -> DataFrame:
    """Find polls with conflicting duplicates, where keeping the first silently drops a correction."""
    versions = (
        drop_null_keys(bars, *POLL_KEY)
        .groupBy(*POLL_KEY, *STOCKS.numbers)
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    return (
        versions.groupBy(*POLL_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter(col("version_count") > 1)
    )


def find_stale_runs(bars: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of consecutive polls that returned identical bar values for a ticker."""
    order_by = ["ingested_at", *STOCKS.numbers]
    polls = get_first_per_key(
        drop_null_keys(bars, *POLL_KEY).select(*POLL_KEY, *order_by), POLL_KEY, order_by
    )
    block = floor_time("event_time", HOUR)
    runs = collapse_runs(
        polls, ["ticker"], block, ["event_time"], STOCKS.numbers, min_polls
    )
    return runs.select(
        "ticker", "run_start", "run_end", col("run_length").alias("poll_count"), "close"
    )
