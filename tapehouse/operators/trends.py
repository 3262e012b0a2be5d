"""Exponential smoothing of price series."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    try_divide,
    when,
)

from tapehouse.operators.prices import series, compute_window_prices

# Within a block, the weights of the first and the last row differ by at most this power of ten.
_WEIGHT_RANGE_LOG10 = 60
# After decaying for this many blocks, even the largest double underflows to zero.
_MAX_LOOKBACK_BLOCKS = 11


def with_ema(df: DataFrame, source_col: str, span: int, output_col: str) -> DataFrame:
    """Add a column's exponential moving average per ticker, ordered by the 0-based ``step``.

    The EMA is seeded with the first value and uses a smoothing factor of ``2 / (span + 1)``.

    Unrolled, the recurrence is a running sum of values with growing weights, which a window
    function can compute. The weights would overflow in a long series, so they reset in each block,
    and each block adds the decayed contribution of the preceding blocks.
    """
    if span <= 1:
        return df.withColumn(output_col, col(source_col))
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(_WEIGHT_RANGE_LOG10 / -math.log10(decay))
    offset = col("step") % block_size
    weight = when(col("step") == 0, 1.0).otherwise(alpha)
    weighted = col(source_col) * weight / F.pow(decay, offset)

    block_window = Window.partitionBy("ticker", "_block").orderBy("step")
    prior_blocks_window = (
        Window.partitionBy("ticker")
        .orderBy("_block")
        .rangeBetween(-_MAX_LOOKBACK_BLOCKS, -1)
    )
    block_ends = collect_list(when(offset == block_size - 1, col("_local"))).over(
        prior_blocks_window
    )
    carryover = aggregate("_ends", lit(0.0), lambda acc, x: acc * decay**block_size + x)
    return (
        df.withColumn("_block", floor(col("step") / block_size))
        .withColumn("_local", F.sum(weighted).over(block_window) * F.pow(decay, offset))
        .withColumn("_ends", block_ends)
        .select(
            *df.columns,
            (col("_local") + carryover * F.pow(decay, offset + 1)).alias(output_col),
        )
    )


def compute_trend_signals(
    bars_df: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute each ticker's fast and slow price EMAs, their ratio, and an EMA of that ratio."""
    df = compute_window_prices(bars_df).withColumn(
        "step", row_number().over(series()) - 1
    )
    for span in (fast_span, slow_span):
        df = with_ema(df, "price", span, f"ema_{span}")
    df = df.withColumn("trend", try_divide(f"ema_{fast_span}", f"ema_{slow_span}"))
    return with_ema(df, "trend", signal_span, "signal").drop("step")
