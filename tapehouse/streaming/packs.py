"""Pack streaming rows into arrays, since per-row overhead dominates the cost of streaming state.

A pack holds rows from one time block and one ticker hash bucket. Packing is stateless and happens
as rows arrive, so the same block and bucket can have multiple packs.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, struct, unix_micros, xxhash64

from tapehouse.functions.times import floor_time
from tapehouse.sources.workspace import ship_library

PACK_KEYS = ("bucket", "block")
TICKER_BUCKETS = 16
BYTES_PER_PACKING = 16 * 2**20


def pack_rows(df: DataFrame, name: str, value: str, span: timedelta) -> DataFrame:
    """Pack each row's ticker, ``value`` and ``moment`` (epoch microseconds) into the array ``name``.

    ``event_time`` and all other columns come from the pack's latest row. Any watermark is preserved.
    """
    ship_library(df.sparkSession)
    target_bytes = BYTES_PER_PACKING

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches, target_bytes):
            yield from _pack_arrow_table(table, name).to_batches()

    bucketed_df = df.withColumns(
        {
            "bucket": pmod(xxhash64("ticker"), lit(TICKER_BUCKETS)),
            "block": floor_time("event_time", span),
            name: struct("ticker", value, unix_micros("event_time").alias("moment")),
        }
    ).drop("ticker", value)
    return bucketed_df.repartition(*PACK_KEYS).mapInArrow(
        pack_partition, bucketed_df.withColumn(name, array(name)).schema
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_bytes``, bounding memory use per task."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_arrow_table(table: pa.Table, name: str) -> pa.Table:
    sorted_table = table.sort_by(
        [(column, "ascending") for column in (*PACK_KEYS, "event_time")]
    )
    bucket, block = (sorted_table[column].to_numpy() for column in PACK_KEYS)
    is_last = np.append((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1]), True)
    offsets = pa.array(np.append(0, np.flatnonzero(is_last) + 1), pa.int32())
    packed_column = pa.ListArray.from_arrays(
        offsets, sorted_table[name].combine_chunks()
    )
    return (
        sorted_table.drop_columns(name)
        .filter(is_last)
        .append_column(name, packed_column)
    )
