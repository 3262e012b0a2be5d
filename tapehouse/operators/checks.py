"""Generic data quality checks for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tapehouse.functions.columns import all_of


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their counts. An empty result means the check passed."""
    counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return counts.filter(col(column).isNotNull() & (col("row_count") > 1))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``. An empty result means the check passed."""
    has_nulls = ~all_of(col(name).isNotNull() for name in columns)
    null_columns = array(*[when(col(name).isNull(), name) for name in columns])
    return (
        df.filter(has_nulls)
        .select(explode(null_columns).alias("column_name"), *df.columns)
        .filter(col("column_name").isNotNull())
    )


def check_relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Count rows per orphaned non-null foreign key ``value``. An empty result means the check passed."""
    counts = df.groupBy(col(column).alias("value")).agg(count("*").alias("row_count"))
    parent_keys = parent_df.select(col(parent_column).alias("value")).distinct()
    return counts.join(parent_keys, "value", "left_anti").filter(
        col("value").isNotNull()
    )


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Summarize the ``unique`` and ``not_null`` checks for a key column in a single pass."""
    counts = df.groupBy(col(column).alias("value")).agg(count("*").alias("copies"))
    is_null = col("value").isNull()
    row_count = col("copies")
    summary = counts.agg(
        coalesce(F.sum(row_count), lit(0)).alias("rows_tested"),
        count_if(~is_null & (row_count > 1)).alias("unique"),
        coalesce(F.sum(when(is_null, row_count)), lit(0)).alias("not_null"),
    )
    return summary.unpivot(
        "rows_tested", ["unique", "not_null"], "test_name", "failures"
    ).select(
        lit(column).alias("column_name"),
        "test_name",
        "rows_tested",
        "failures",
        when(col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
