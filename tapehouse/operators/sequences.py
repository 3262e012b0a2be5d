"""Skew-resistant calculations over each key's ordered history.

A window partitioned only by key would send all rows of a hot key to a single task. Instead, the
history is split into blocks, such as hours. Rows are sorted only within their block, and state from
earlier blocks is carried forward by a pass over one summary row per block.

``block`` must be non-decreasing in the sort order, and neither it nor the keys may be null. Callers
deduplicate rows first, so that duplicates cannot skew a block.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tapehouse.functions.columns import ColumnOrName
from tapehouse.functions.times import to_micros
from tapehouse.sources.workspace import materialize

_MAX_STEPS_PER_ARRAY = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def highest(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def total(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.sum, operator.add)


def running_product(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, product, operator.mul)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    *,
    inclusive: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, over the key's rows up to the current row.

    If ``inclusive`` is false, the current row is excluded and each key's first row gets null.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    frame_start = Window.unboundedPreceding
    prior_blocks_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(frame_start, -1)
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(frame_start, 0 if inclusive else -1)
    )

    block_summary_df = blocked_df.groupBy(*block_keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carryover_df = block_summary_df.select(
        *block_keys,
        *[
            spec.aggregate(name).over(prior_blocks_window).alias(name)
            for name, spec in aggregates.items()
        ],
    )

    def build_running_column(name: str, spec: RunningAggregate) -> Column:
        block_agg = spec.aggregate(spec.value).over(block_window)
        return coalesce(spec.combine(col(name), block_agg), col(name), block_agg).alias(
            name
        )

    joined_df = blocked_df.join(carryover_df, block_keys, "left")
    return joined_df.select(
        *df.columns,
        *[build_running_column(name, spec) for name, spec in aggregates.items()],
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    values: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Return one row per run of at least ``min_length`` consecutive rows with equal ``values``.

    Equality is null-safe. Besides the keys and values, the result has a 1-based ``run_no``,
    ``run_length``, and three values of the first ``order_by`` column: ``run_start``, ``run_end``
    and ``next_start`` (the start of the following run).
    """
    segments_df = materialize(
        _pieces(df.withColumn("_block", block), keys, order_by, values, min_length)
    )
    return (
        segments_df.join(
            _compute_block_offsets(segments_df, keys), [*keys, "_block"], "left"
        )
        .withColumn("next_start", coalesce("next_start", "_next_block_start"))
        .groupBy(
            *keys, (col("_runs_before") + col("_piece")).alias("run_no"), "_values"
        )
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            max_by("next_start", "_block").alias("next_start"),
        )
        .filter(col("run_length") >= min_length)
        .select(
            *keys,
            "run_no",
            "_values.*",
            "run_start",
            "run_end",
            "run_length",
            "next_start",
        )
    )


def explode_time_range(
    df: DataFrame, start: ColumnOrName, before: ColumnOrName, step: timedelta, name: str
) -> DataFrame:
    """Explode each row into one row per time step from ``start`` until ``before`` (exclusive).

    A row with a null ``before`` is emitted once. Long ranges are first split into chunks, which are
    distributed across tasks.
    """
    # Chunks are small until they are exploded, so AQE must not coalesce their partitions.
    step_micros = to_micros(step)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_micros = coalesce(unix_micros(before) - step_micros, unix_micros(start))
    chunk_starts = sequence(
        unix_micros(start), last_micros, lit(step_micros * _MAX_STEPS_PER_ARRAY)
    )
    chunk_end = least(
        last_micros, col("_chunk") + step_micros * (_MAX_STEPS_PER_ARRAY - 1)
    )
    return (
        df.withColumn("_chunk", explode(chunk_starts))
        .repartition(num_partitions, "_chunk", *df.columns)
        .withColumn("_mark", explode(sequence("_chunk", chunk_end, lit(step_micros))))
        .withColumn(name, timestamp_micros("_mark"))
        .drop("_chunk", "_mark")
    )


def _pieces(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Return each block's runs that reach ``min_length`` or may continue across a block boundary.

    Each run is derived from its first and last row, so all steps share one sort. Grouping by run
    would build a hash table of all runs in a task, and there can be as many runs as rows.
    """
    block = Window.partitionBy("_block", *keys).orderBy(*order_by)

    def get_run_start_value(name: str) -> Column:
        return when(col("_opens"), col(name)).otherwise(lag(name).over(block))

    flagged_df = blocked_df.withColumn("_values", struct(*values)).withColumns(
        {
            "_place": row_number().over(block),
            "_opens": ~col("_values").eqNullSafe(lag("_values").over(block)),
            "_closes": ~col("_values").eqNullSafe(lead("_values").over(block)),
            "next_start": lead(order_by[0]).over(block),
        }
    )
    run_bounds_df = flagged_df.filter(col("_opens") | col("_closes")).withColumns(
        {
            "_piece": count_if("_opens").over(
                block.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "run_start": get_run_start_value(order_by[0]),
            "run_end": col(order_by[0]),
            "run_length": (col("_place") - get_run_start_value("_place") + 1).cast(
                "bigint"
            ),
        }
    )
    at_block_boundary = (col("_piece") == 1) | col("next_start").isNull()
    return run_bounds_df.filter(
        col("_closes") & (at_block_boundary | (col("run_length") >= min_length))
    ).select(
        "_block",
        *keys,
        "_piece",
        "_values",
        "run_start",
        "run_end",
        "run_length",
        "next_start",
    )


def _compute_block_offsets(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute, per block, the number of runs that end before it and the start of the next block."""
    block_summary_df = segments_df.groupBy(*keys, "_block").agg(
        min_by("_values", "_piece").alias("opening"),
        max_by("_values", "_piece").alias("closing"),
        F.max("_piece").alias("pieces"),
        F.min("run_start").alias("start"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    continues_run = col("opening").eqNullSafe(lag("closing").over(key_window))
    return block_summary_df.withColumn(
        "new_runs", col("pieces") - continues_run.cast("int")
    ).select(
        *keys,
        "_block",
        (F.sum("new_runs").over(key_window) - col("pieces")).alias("_runs_before"),
        lead("start").over(key_window).alias("_next_block_start"),
    )
