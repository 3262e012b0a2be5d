"""Watermarking for dropping late rows and evicting old streaming state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, when

from tapehouse.feeds import ALLOWED_LATENESS
from tapehouse.functions.times import to_interval_string

WATERMARK_COLUMN = "_clock"


def with_watermark(df: DataFrame, lateness: timedelta = ALLOWED_LATENESS) -> DataFrame:
    """Add ``WATERMARK_COLUMN``, whose watermark trails the latest ``event_time`` by ``lateness``.

    Spark's watermark starts at the epoch, so records at or before it would be late even in the
    initial backlog. The column therefore holds the event time, clamped to at least epoch + 1 ms.
    """
    min_time = timestamp_millis(lit(1))
    clamped_time = when(col("event_time") < min_time, min_time).otherwise(
        col("event_time")
    )
    return df.withColumn(WATERMARK_COLUMN, clamped_time).withWatermark(
        WATERMARK_COLUMN, to_interval_string(lateness)
    )
