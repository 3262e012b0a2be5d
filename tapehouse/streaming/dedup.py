"""Deterministic stream deduplication. Write these streams in ``update`` mode.

``dropDuplicates`` keeps an arbitrary row within a micro-batch and shuffles every duplicate. An
aggregation picks the same row on every run and combines duplicates before the shuffle. Since it
emits a key in every batch that updates it, the state also tracks the first and last such batch, and
a row is emitted only when the two are equal.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when, window

from tapehouse.feeds import ALLOWED_LATENESS
from tapehouse.functions.times import floor_time, to_interval_string, shift_time
from tapehouse.operators.picking import drop_null_keys, to_sortable_struct
from tapehouse.streaming.lateness import WATERMARK_COLUMN, with_watermark


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by micro-batch and then by ``order_by``.

    State is retained indefinitely unless one of the key columns has a watermark.
    """
    return (
        _with_batch_timestamp(stream)
        .groupBy(*keys)
        .agg(
            F.min(to_sortable_struct(stream, keys, order_by)).alias("_first"),
            _first_seen_in_current_batch(lit(True)).alias("_is_new"),
        )
        .filter("_is_new")
        .select(*keys, "_first.*")
        .select(stream.columns)
    )


def deduplicate_events(
    stream: DataFrame,
    entity_keys: Sequence[str],
    order_by: Sequence[str],
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Keep the first row per entity and ``event_time``, treating nulls as equal.

    Rows behind the watermark are dropped, and state for keys that old is evicted. Rows with a null
    event time are never considered late.
    """
    keys = [*entity_keys, "event_time", WATERMARK_COLUMN]
    return deduplicate_stream(with_watermark(stream, lateness), keys, order_by).drop(
        WATERMARK_COLUMN
    )


def first_event_after_gap(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap: timedelta,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit a row whenever its key was not seen within ``gap`` before its ``event_time``.

    In each period of length ``gap``, only the first event can qualify, and only the last event of
    the previous period can suppress it. The state is therefore two values per key and pair of
    adjacent periods, and it expires once the later period has passed.
    """
    period_start = floor_time(WATERMARK_COLUMN, gap)
    windowed_df = _with_batch_timestamp(
        with_watermark(drop_null_keys(stream, "event_time"), lateness)
    ).withColumn(
        "_pair",
        window(WATERMARK_COLUMN, to_interval_string(2 * gap), to_interval_string(gap)),
    )
    in_later_period = period_start > col("_pair.start")
    sortable_row = to_sortable_struct(stream, keys, ["event_time", *order_by])
    gap_start = shift_time("_first.event_time", -gap)
    return (
        windowed_df.groupBy(*keys, "_pair")
        .agg(
            F.min(when(in_later_period, sortable_row)).alias("_first"),
            F.max(when(~in_later_period, col("event_time"))).alias("_last_before"),
            _first_seen_in_current_batch(in_later_period).alias("_is_new"),
        )
        .filter(col("_is_new") & coalesce(col("_last_before") < gap_start, lit(True)))
        .select(*keys, "_first.*")
        .select(stream.columns)
    )


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. In a stream, ``current_timestamp`` is stable across replays."""
    return stream.withColumn("_batch", current_timestamp())


def _first_seen_in_current_batch(condition: Column) -> Column:
    """Build an aggregate that is true if ``condition`` first matched in the group's latest batch."""
    return F.min(when(condition, col("_batch"))) == F.max("_batch")
