"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, when


def compute_exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    bin_expr: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles per key, at the 1-based rank ``ceil(n * percent / 100)``.

    ``value_counts`` has one row per key and value, with its ``count``. A histogram over
    ``bin_expr``, which must be non-decreasing in the value, locates the bin containing each target
    rank. Only those bins are sorted, so no single task processes an entire group.
    """
    binned = value_counts.filter(col(value_column).isNotNull()).withColumn(
        "_bin", bin_expr
    )
    group_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_bin"))
                - col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
    )
    target_ranks = {
        name: expr(f"(_total * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }
    target_bins = histogram.filter(
        exists(
            array(*target_ranks.values()),
            lambda rank: (rank - col("_below")).between(1, col("_size")),
        )
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_column)
    ranked = binned.join(target_bins, [*keys, "_bin"]).withColumn(
        "_reached", col("_below") + F.sum("count").over(bin_window)
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(when(col("_reached") >= rank, col(value_column))).alias(name)
            for name, rank in target_ranks.items()
        ]
    )
