"""Alerts on sudden price moves."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_seconds

from tapehouse.functions.times import MINUTE, floor_time
from tapehouse.operators.picking import get_first_per_key, get_last_per_key
from tapehouse.operators.prices import POLL_KEY, filter_priced_bars
from tapehouse.operators.sequences import highest, with_running_aggregates


@dataclass(frozen=True)
class PriceJumpDetector:
    """Compares each bar with its ticker's last known price, in arrival order.

    Only bars newer than all earlier arrivals are considered, so duplicates, corrections and
    out-of-order bars neither trigger alerts nor update the price. The state is one row per ticker.
    """

    low_ratio: float = 0.98
    high_ratio: float = 1.02

    state_schema: ClassVar[str] = "ticker string, event_time timestamp, close double"
    output_schema: ClassVar[str] = (
        f"{state_schema}, previous_time timestamp, previous_close double, price_ratio double"
    )

    def absorb(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a batch with the state, keeping the first row per poll.

        State rows have a null ``ingested_at``, so they sort first.
        """
        bars = filter_priced_bars(batch_df).select(*POLL_KEY, "ingested_at", "close")
        combined_df = state_df.unionByName(bars, allowMissingColumns=True)
        return get_first_per_key(combined_df, POLL_KEY, ["ingested_at", "close"])

    def output(self, merged_df: DataFrame) -> DataFrame:
        """Return in-order polls whose ratio to the last known price is outside the thresholds."""
        arrival_block = unix_seconds(floor_time("ingested_at", 10 * MINUTE))
        with_previous_df = with_running_aggregates(
            merged_df,
            ["ticker"],
            coalesce(arrival_block, lit(-(2**62))),
            ["ingested_at", "event_time"],
            inclusive=False,
            known=highest(struct("event_time", "close")),
        )
        return with_previous_df.select(
            *POLL_KEY,
            "close",
            col("known.event_time").alias("previous_time"),
            col("known.close").alias("previous_close"),
            (col("close") / col("known.close")).alias("price_ratio"),
        ).filter(
            (col("event_time") > col("previous_time"))
            & ~col("price_ratio").between(self.low_ratio, self.high_ratio)
        )

    def next_state(self, merged_df: DataFrame) -> DataFrame:
        """Return the latest poll for each ticker."""
        return get_last_per_key(merged_df, ["ticker"], ["event_time"])
