"""Row selection, join and union helpers. Map-side partial aggregation avoids hot-key skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from tapehouse.feeds import Feed
from tapehouse.functions.columns import ColumnOrName, all_of


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings and NaN are kept."""
    return df.filter(all_of(col(name).isNotNull() for name in columns))


def to_sortable_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order_by``, then by the rest.

    Within each field, null sorts first and NaN sorts last.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    return struct(*order_by, *other_columns)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted ascending by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.min)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted ascending by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.max)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``position``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns become typed nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(records_by_feed: Mapping[Feed, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns across feeds, adding each row's topic as ``feed``."""
    return union_all(
        df.select(lit(feed.topic).alias("feed"), *columns)
        for feed, df in records_by_feed.items()
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        agg_fn(to_sortable_struct(df, keys, order_by)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*").select(df.columns)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select([col(name).alias(f"_other_{name}") for name in keys])
    return left.join(
        right_keys, [col(name).eqNullSafe(col(f"_other_{name}")) for name in keys], how
    )
