"""As-of (point-in-time) join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tapehouse.functions.times import MINUTE, floor_time, shift_time
from tapehouse.operators.picking import to_sortable_struct, union_all

BLOCK_DURATION = 5 * MINUTE


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_age: timedelta,
    time_column: str = "event_time",
    name: str = "match",
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The match is added as the struct column ``name`` and is null if older than ``max_age``. Timestamp
    ties are broken by taking the greatest right row, compared in column order.

    To avoid a range join, the distinct timestamps of both sides are unioned and forward-filled in
    short time blocks, each seeded with the latest preceding row. The matches are then equi-joined
    back. This partitions the work by time even with one key or none, regardless of ``max_age``.
    """
    block = floor_time(time_column, BLOCK_DURATION).alias("_block")
    left_times = (
        left.select(*keys, time_column)
        .distinct()
        .select("*", block, lit(True).alias("_asked"))
    )
    latest = F.max(to_sortable_struct(right, keys, [time_column])).alias(name)
    candidates = right.groupBy(*keys, time_column).agg(latest).select("*", block)
    combined = union_all([left_times, candidates])
    seeded_blocks = union_all(
        [combined, _get_carry_forward_rows(combined, keys, name, max_age)]
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    matches = (
        seeded_blocks.withColumn(name, F.max(name).over(running_window))
        .filter(
            col("_asked")
            & (col(name)[time_column] >= shift_time(time_column, -max_age))
        )
        .select(*keys, time_column, name)
    )
    return left.join(matches, [*keys, time_column], "left").select(*left.columns, name)


def _get_carry_forward_rows(
    df: DataFrame, keys: Sequence[str], name: str, max_age: timedelta
) -> DataFrame:
    """Return the latest row preceding each block, computed from one aggregated row per block.

    Blocks are sorted within time spans longer than ``max_age``. Each window partition also includes
    the previous span for lookback.
    """
    span_duration = (max_age // BLOCK_DURATION + 1) * BLOCK_DURATION
    span_start = floor_time("_block", span_duration)
    span_window = Window.partitionBy(*keys, "_span").orderBy("_block")
    return (
        df.groupBy(*keys, "_block")
        .agg(F.max(name).alias(name))
        .withColumn(
            "_span", explode(array(span_start, shift_time(span_start, span_duration)))
        )
        .withColumn(
            name,
            F.max(name).over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(col("_span") == span_start)
        .drop("_span")
    )
